"""Differences between two runs, and between two corpora."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log2

from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import bigram_counts
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.ranking import top_k


def diff_selections(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return the pairs selected in exactly one run. Both inputs must contain all scores, with a `selected` flag."""
    before = old_scores.selectExpr(
        *DECADE_PAIR_KEY, "npmi AS old_npmi", "selected AS was_selected"
    )
    after = new_scores.selectExpr(
        *DECADE_PAIR_KEY, "npmi AS new_npmi", "selected AS is_selected"
    )
    changed = before.join(after, DECADE_PAIR_KEY, "full").filter(
        "(was_selected IS TRUE) <> (is_selected IS TRUE)"
    )
    return changed.selectExpr(
        *DECADE_PAIR_KEY,
        "IF(is_selected, 'gained', 'lost') AS change",
        "old_npmi",
        "new_npmi",
    )


def union_corpora(main: DataFrame, fiction: DataFrame) -> DataFrame:
    """Union the main and fiction corpora, tagging each record's source with `is_fiction`."""
    columns = [*PAIR_KEY, "year", "occurrences"]
    return main.selectExpr(*columns, "false AS is_fiction").union(
        fiction.selectExpr(*columns, "true")
    )


def count_pooled_pairs(pooled_records: DataFrame) -> DataFrame:
    """Count pairs in the pooled records, in total (`c12`) and per corpus (`c12_main`, `c12_fiction`)."""
    return bigram_counts(
        pooled_records,
        expr("sum(IF(is_fiction, 0, occurrences)) AS c12_main"),
        expr("sum(IF(is_fiction, occurrences, 0)) AS c12_fiction"),
    )


def find_distinctive_pairs(
    counts: DataFrame, k: int = 20, min_count: int = 20
) -> DataFrame:
    """Return the `k` most overrepresented pairs per decade and corpus, from materialized `count_pooled_pairs` output.

    `log_ratio` is the log2 ratio of the relative frequencies. Add-0.5 smoothing keeps it finite for an absent pair.
    """
    corpus_sizes = counts.groupBy("decade").agg(
        F.sum("c12_main").alias("n_main"), F.sum("c12_fiction").alias("n_fiction")
    )
    frequent_pairs = DECADE_SCOPE.attach(
        counts.filter(col("c12") >= min_count),
        corpus_sizes.filter("n_main > 0 AND n_fiction > 0"),
    )
    fiction_freq, main_freq = (
        expr(f"(c12_{corpus} + 0.5D) / n_{corpus}") for corpus in ("fiction", "main")
    )
    distinctive_pairs = (
        frequent_pairs.withColumn("log_ratio", log2(fiction_freq / main_freq))
        .withColumn("lean", round_score("log_ratio"))
        .filter("lean <> 0")
        .withColumn("side", expr("IF(lean > 0, 'fiction', 'main')"))
    )
    top_pairs = top_k(
        distinctive_pairs, ["decade", "side"], [F.abs("lean").desc(), *PAIR_KEY], k
    )
    return top_pairs.select(
        "decade", "side", "rank", *PAIR_KEY, "c12_main", "c12_fiction", "log_ratio"
    )
