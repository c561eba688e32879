"""Distributional word clustering with the exchange algorithm (Kneser and Ney, 1993).

Each word is assigned to the class whose distribution of neighbouring classes best predicts its own. Words are
reassigned in batches, as in Uszkoreit and Brants (2008); only the small class bigram count matrix is collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    when,
)

from wordpairs.operators.counting import explode_by_word, with_totals, word_counts
from wordpairs.operators.joins import PAIR_KEY, PERIOD_SCOPE
from wordpairs.operators.ranking import top_k
from wordpairs.operators.scoring import with_npmi
from wordpairs.sources.scratch import cache_partitioned, materialize, release


def _join_word_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    w1_classes = classes.selectExpr("word AS w1", "word_class AS class1")
    w2_classes = classes.selectExpr("word AS w2", "word_class AS class2")
    return pairs.join(w1_classes, "w1").join(w2_classes, "w2")


def _seed_classes(pairs: DataFrame, n_classes: int, slice_size: int) -> DataFrame:
    """Assign initial classes: all words have `old_class` 0, and the most frequent ones each get their own class.

    Each word also gets `company`, its context counts before this assignment, and `slices`, the number of salt
    buckets needed to hold about `slice_size` of its pairs each.
    """
    size_aggs = F.sum("c12").alias("occurrences"), expr(
        f"int(count(*) DIV {slice_size} + 1) AS slices"
    )
    c1 = expr("sum(IF(is_first AND partner IS NOT NULL, c12, 0)) AS c1")
    c2 = expr("sum(IF(NOT is_first AND partner IS NOT NULL, c12, 0)) AS c2")
    words = materialize(
        explode_by_word(pairs).groupBy("word").agg(*size_aggs, c1, c2), "zstd"
    )
    seeds = lit(
        [
            row.word
            for row in words.orderBy(desc("occurrences"), "word").take(n_classes - 1)
        ]
    )
    word_class = array_position(seeds, col("word")).cast("int")
    zero_padding = ", 0" * (n_classes - 1)
    context_counts = expr(f"array(c1{zero_padding}, c2{zero_padding}) AS company")
    return words.select(
        "word",
        lit(0).alias("old_class"),
        word_class.alias("word_class"),
        "slices",
        context_counts,
    )


def _cache_endpoints_by_partner(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Cache both endpoints of each pair, partitioned by `partner` and salt `slice`, to avoid repeated shuffles."""
    skewed_words = broadcast(
        words.filter("slices > 1").selectExpr("word AS partner", "slices")
    )
    endpoints = explode_by_word(pairs).join(skewed_words, "partner", "left")
    endpoints = endpoints.selectExpr(
        "word",
        "partner",
        "is_first",
        "c12",
        "pmod(hash(word), coalesce(slices, 1)) AS slice",
    )
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cache_partitioned(endpoints.repartition(n_partitions, "partner", "slice"))


def _compute_count_deltas(
    endpoints: DataFrame, classes: DataFrame, n_classes: int
) -> DataFrame:
    """Return endpoints whose partner changed class, with the `company` indices that `lost` and `gained` `c12`."""
    reassigned = classes.filter("word_class != old_class").selectExpr(
        "word AS partner",
        "explode(sequence(0, slices - 1)) AS slice",
        "old_class",
        "word_class",
    )
    offset = f"IF(is_first, 0, {n_classes})"
    return endpoints.join(
        reassigned.hint("shuffle_hash"), ["partner", "slice"]
    ).selectExpr(
        "word",
        f"{offset} + old_class AS lost",
        f"{offset} + word_class AS gained",
        "c12",
    )


def _update_context_counts(
    endpoints: DataFrame, classes: DataFrame, n_classes: int
) -> DataFrame:
    """Materialize each word with its class and `company`: counts of following classes, then of preceding classes.

    `classes` holds the counts under each word's `old_class`, so only the pairs of reassigned words are shuffled.
    """
    counts_sql = ", ".join(
        f"sum(coalesce(company[{i}], IF(gained = {i}, c12, IF(lost = {i}, -c12, 0))))"
        for i in range(2 * n_classes)
    )
    passthrough_cols = (
        F.max(column).alias(column) for column in ("word_class", "slices")
    )
    words = (
        _compute_count_deltas(endpoints, classes, n_classes)
        .unionByName(classes, allowMissingColumns=True)
        .groupBy("word")
    )
    return materialize(
        words.agg(*passthrough_cols, expr(f"array({counts_sql}) AS company")), "zstd"
    )


def _compute_class_bigram_counts(
    context_counts: DataFrame, n_classes: int
) -> np.ndarray:
    bigram_counts = np.zeros((n_classes, n_classes))
    successors = context_counts.selectExpr(
        "word_class", f"posexplode(slice(company, 1, {n_classes})) AS (next_class, c12)"
    )
    for class1, class2, count in (
        successors.groupBy("word_class", "next_class").sum("c12").collect()
    ):
        bigram_counts[class1, class2] = count
    return bigram_counts


def mutual_information(counts: np.ndarray) -> float:
    """Compute the mutual information between adjacent words' classes, in nats, from the class bigram counts."""
    class1, class2 = np.nonzero(counts)
    joint = counts[class1, class2]
    expected = counts.sum(axis=1)[class1] * counts.sum(axis=0)[class2]
    return float(np.sum(joint / counts.sum() * np.log(joint * counts.sum() / expected)))


def _reassign_classes(
    words: DataFrame, bigram_counts: np.ndarray, iteration: int
) -> DataFrame:
    """Reassign words to their best classes, skipping a quarter of them per iteration to prevent oscillation."""
    n_classes = len(bigram_counts)
    # Per class, the log probability of each following class, then of each preceding class.
    smoothed_counts = np.hstack([bigram_counts, bigram_counts.T]) + 0.5
    log_probs = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))

    # Nested so that Spark serializes it by value and workers do not need this package installed.
    @arrow_udf("int")
    def predict_class(counts: pa.Array) -> pa.Array:
        log_likelihoods = np.einsum(
            "wn,cn->wc",
            counts.flatten().to_numpy().reshape(-1, 2 * n_classes),
            log_probs,
        )
        return pa.array(log_likelihoods.argmax(axis=1), pa.int32())

    is_skipped = pmod(F.hash("word"), lit(4)) == iteration % 4
    new_class = when(is_skipped, col("word_class")).otherwise(predict_class("company"))
    return words.select(
        "word",
        col("word_class").alias("old_class"),
        new_class.alias("word_class"),
        "slices",
        "company",
    )


def induce_classes(
    pairs: DataFrame,
    n_classes: int = 16,
    min_gain: float = 0.005,
    slice_size: int = 50_000,
) -> DataFrame:
    """Return each word in the materialized `all_time_counts` with a zero-based `word_class` and its `occurrences`.

    Every word is eligible for reassignment at least once in two consecutive iterations. Training stops when two
    iterations together improve on the best earlier `mutual_information` by at most `min_gain`. Mutual information
    is bounded by ln(`n_classes`), so training always terminates.
    """
    seeds = _seed_classes(pairs, n_classes, slice_size)
    endpoints = _cache_endpoints_by_partner(pairs, seeds)
    context_counts = _update_context_counts(endpoints, seeds, n_classes)
    bigram_counts = _compute_class_bigram_counts(context_counts, n_classes)
    mi_history = []
    while len(mi_history) <= 2 or mi_history[-1] - max(mi_history[:-2]) > min_gain:
        classes = materialize(
            _reassign_classes(context_counts, bigram_counts, len(mi_history)), "zstd"
        )
        release(context_counts)
        context_counts = _update_context_counts(endpoints, classes, n_classes)
        release(classes)
        bigram_counts = _compute_class_bigram_counts(context_counts, n_classes)
        mi_history.append(mutual_information(bigram_counts))
    endpoints.unpersist()
    occurrences = " + ".join(f"company[{i}]" for i in range(2 * n_classes))
    classes = materialize(
        context_counts.selectExpr(
            "word", "word_class", f"{occurrences} AS occurrences"
        ),
        "zstd",
    )
    release(context_counts)
    return classes


def score_class_patterns(
    pairs: DataFrame, classes: DataFrame, n_examples: int = 5
) -> DataFrame:
    """Score each observed class bigram as a collocation, and add each class's size and most frequent words."""
    bigram_counts = (
        _join_word_classes(pairs, classes)
        .groupBy("class1", "class2")
        .sum("c12")
        .toDF(*PAIR_KEY, "c12")
    )
    counts = materialize(bigram_counts.withColumn("period_start", lit(0)))
    patterns = with_npmi(
        with_totals(counts, word_counts(counts, PERIOD_SCOPE), PERIOD_SCOPE)
    )
    top_words = top_k(
        classes, ["word_class"], [desc("occurrences"), "word"], n_examples
    )
    examples = top_words.groupBy("word_class").agg(
        expr("sort_array(collect_list(struct(rank, word))).word")
    )
    summaries = classes.groupBy("word_class").count().join(examples, "word_class")
    return (
        patterns.selectExpr("w1 AS class1", "w2 AS class2", "c12", "npmi")
        .join(summaries.toDF("class1", "size1", "examples1"), "class1")
        .join(summaries.toDF("class2", "size2", "examples2"), "class2")
        .select(
            "class1",
            "class2",
            "c12",
            "npmi",
            "size1",
            "size2",
            "examples1",
            "examples2",
        )
    )


def with_class_patterns(
    classes: DataFrame, patterns: DataFrame, k: int = 3
) -> DataFrame:
    """Add to each word the top `k` `patterns` that start with its class, as `next_class`, `c12` and `npmi`."""
    top_patterns = top_k(patterns, ["class1"], [desc("npmi"), "class2"], k)
    pattern = "struct(rank, struct(class2 AS next_class, c12, npmi) AS pattern)"
    patterns_by_class = top_patterns.groupBy("class1").agg(
        expr(f"sort_array(collect_list({pattern})).pattern")
    )
    # Small enough to broadcast: one row per class.
    joined = classes.join(
        broadcast(patterns_by_class.toDF("word_class", "best")), "word_class", "left"
    )
    return joined.selectExpr(*classes.columns, "coalesce(best, array()) AS patterns")
