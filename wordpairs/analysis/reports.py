"""Summary reports for a pipeline run."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    octet_length,
    zeroifnull,
)

from wordpairs.functions.lines import book_count
from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY
from wordpairs.operators.ranking import top_k


def format_report(top_pairs: DataFrame) -> DataFrame:
    """Render ranked pairs as report lines, with each decade's heading at rank 0."""
    entry_sql = "concat(w1, ' ', w2, ' - NPMI: ', string(CAST(npmi AS DECIMAL(7, 6))))"
    lines = top_pairs.selectExpr(
        "decade",
        f"{entry_sql} AS entry",
        "explode(IF(rank = 1, array(0, 1), array(rank))) AS at",
    )
    return lines.selectExpr(
        "decade",
        "at AS rank",
        "IF(at = 0, concat('Decade: ', string(decade)), entry) AS line",
    )


def _key_bytes() -> Column:
    return octet_length(concat_ws(" ", *DECADE_PAIR_KEY))


def measure_stage_volumes(
    stages: Mapping[str, DataFrame], row_weights: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each named stage's row count and the total size in bytes of its `decade w1 w2` keys.

    `row_weights` maps each pre-aggregated stage to the column that holds its row count per key.
    """

    def measure_stage(stage: str) -> DataFrame:
        weight = (
            col(row_weights[stage]) if row_weights and stage in row_weights else lit(1)
        )
        return stages[stage].agg(
            lit(stage).alias("stage"),
            zeroifnull(F.sum(weight)).alias("n_rows"),
            zeroifnull(F.sum(weight * _key_bytes())).alias("key_bytes"),
        )

    return reduce(DataFrame.unionByName, map(measure_stage, stages))


def decade_profile(
    explained_pairs: DataFrame, words: DataFrame, flagged_scores: DataFrame
) -> DataFrame:
    """Summarise each decade's total counts, vocabulary size, and numbers of pruned and selected pairs.

    The inputs are the results of `explain_pairs`, `word_counts` and `with_threshold_flags`.
    """
    pruning_stats = explained_pairs.groupBy("decade").agg(
        F.sum("c12").alias("n"),
        count("*").alias("n_pairs"),
        expr("count_if(fate IN ('zero', 'singleton')) AS n_rare"),
        *(
            expr(f"count_if(fate = '{outcome}') AS n_{outcome}")
            for outcome in ("exclusive", "independent", "scored")
        ),
    )
    vocabulary_sizes = words.groupBy("decade").agg(count("*").alias("n_words"))
    selection_stats = flagged_scores.groupBy("decade").agg(
        count_if("selected").alias("n_kept"), F.max("npmi_sum").alias("npmi_sum")
    )
    return DECADE_SCOPE.attach(
        DECADE_SCOPE.attach(pruning_stats, vocabulary_sizes), selection_stats, "left"
    ).selectExpr(
        "decade",
        "n",
        "n_pairs",
        "n_words",
        "n_rare",
        "n_exclusive",
        "n_independent",
        "n_scored",
        "coalesce(n_kept, 0) AS n_selected",
        "npmi_sum",
    )


def dispersion_aggregates() -> list[Column]:
    """Return aggregates for `bigram_counts` that count the years and books in which a pair occurs.

    A decade's ten years fit in a bit mask, which avoids the extra shuffle of a distinct count.
    """
    return [
        expr(
            "bit_count(bit_or(IF(occurrences > 0, shiftleft(1, year % 10), 0))) AS n_years"
        ),
        F.sum(book_count()).alias("n_books"),
    ]


def filter_well_attested(
    pairs: DataFrame, min_count: int = 20, min_years: int = 3, min_books: int = 10
) -> DataFrame:
    """Keep pairs that meet the minimum occurrence, year and book counts. Requires the `dispersion_aggregates` columns."""
    return pairs.filter(
        (col("c12") >= min_count)
        & (col("n_years") >= min_years)
        & (col("n_books") >= min_books)
    )


def find_word_partners(collocations: DataFrame, k: int = 5) -> DataFrame:
    """Count the collocations each word starts and ends per decade, and list its top `k` partners on each side."""
    word_rows = explode_by_word(
        collocations.select(*DECADE_PAIR_KEY, (-round_score("npmi")).alias("weakness"))
    )
    word_key = ["word", "decade"]
    partner_counts = word_rows.groupBy(word_key).agg(
        expr("count_if(is_first) AS n_followers"),
        expr("count_if(NOT is_first) AS n_leaders"),
    )
    top_partners = top_k(word_rows, [*word_key, "is_first"], ["weakness", "partner"], k)
    partner_lists = top_partners.groupBy(word_key).agg(
        expr(
            "sort_array(collect_list(struct(rank, partner)) FILTER (WHERE is_first)).partner AS followers"
        ),
        expr(
            "sort_array(collect_list(struct(rank, partner)) FILTER (WHERE NOT is_first)).partner AS leaders"
        ),
    )
    return partner_counts.join(partner_lists, word_key)
