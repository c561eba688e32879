"""Pair counts and the three totals required for scoring.

`c12` counts a pair, `c1` its first word in first position, `c2` its second word in second position and
`n` all pairs. Totals for a frequent word or a whole decade are aggregated and joined back, because a
window function would send all of their pairs to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    substring_index,
)

from wordpairs.functions.periods import decade
from wordpairs.operators.joins import (
    DECADE_SCOPE,
    MAX_BROADCAST_ROWS,
    PAIR_KEY,
    Scope,
    join_aggregate,
)

# A word that appears in more than this fraction of rows is treated as a hot key and spread across tasks.
_HOT_WORD_SHARE = 0.001


def with_decade(ngrams: DataFrame) -> DataFrame:
    """Add the `decade` column. For example, 1999 maps to 1990."""
    return ngrams.withColumn("decade", decade())


def pair_counts(ngrams: DataFrame, scope: Scope, *extra_aggs: Column) -> DataFrame:
    """Sum `occurrences` into `c12` per scope and ordered pair, along with any `extra_aggs`."""
    return ngrams.groupBy(scope.key(*PAIR_KEY)).agg(
        F.sum("occurrences").alias("c12"), *extra_aggs
    )


def clean_pair_counts(clean_records: DataFrame, scope: Scope) -> DataFrame:
    """Compute `pair_counts` with a shorter grouping key. Clean words have no spaces, so both are packed into `w1`."""
    packed = clean_records.withColumns(
        {"w1": concat_ws(" ", *PAIR_KEY), "w2": lit(None).cast("string")}
    )
    word_columns = {
        "w1": substring_index("w1", " ", 1),
        "w2": substring_index("w1", " ", -1),
    }
    return pair_counts(packed, scope).withColumns(word_columns)


def bigram_counts(ngrams: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum yearly records per decade and ordered pair."""
    return pair_counts(with_decade(ngrams), DECADE_SCOPE, *extra_aggs)


def yearly_counts(ngrams: DataFrame) -> DataFrame:
    """Aggregate records to one row per pair and year, and add the decade."""
    return with_decade(
        ngrams.groupBy(*PAIR_KEY, "year").agg(F.sum("occurrences").alias("occurrences"))
    )


def all_time_counts(ngrams: DataFrame) -> DataFrame:
    """Sum records over all years, for every ordered pair that occurs at least once."""
    return (
        ngrams.filter("occurrences > 0")
        .groupBy(PAIR_KEY)
        .agg(F.sum("occurrences").alias("c12"))
    )


def decade_totals(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Compute the total count `n` per decade."""
    return counts.groupBy(scope.key()).agg(F.sum("c12").alias("n"))


def left_counts(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Compute the marginal count `c1` per decade and first word."""
    return counts.groupBy(scope.key("w1")).agg(F.sum("c12").alias("c1"))


def right_counts(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Compute the marginal count `c2` per decade and second word."""
    return counts.groupBy(scope.key("w2")).agg(F.sum("c12").alias("c2"))


def with_decade_total(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Add `n` to every pair."""
    return scope.attach(counts, decade_totals(counts, scope))


def with_left_count(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Add `c1` to every pair."""
    return join_aggregate(counts, left_counts(counts, scope), scope.key("w1")).select(
        *counts.columns, "c1"
    )


def with_right_count(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Add `c2` to every pair."""
    return join_aggregate(counts, right_counts(counts, scope), scope.key("w2")).select(
        *counts.columns, "c2"
    )


def explode_by_word(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two rows, each with a `word`, its `partner` and an `is_first` flag."""
    explode_sql = "inline(array(struct(w1 AS a, w2 AS b, true AS c), struct(w2 AS a, w1 AS b, false AS c)))"
    return pairs.selectExpr("*", f"{explode_sql} AS (word, partner, is_first)").drop(
        *PAIR_KEY
    )


def word_counts(counts: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Return one row per decade and word, with its count and number of co-occurring words in each position."""
    return (
        explode_by_word(counts)
        .groupBy(scope.key("word"))
        .agg(
            expr("sum(IF(is_first, c12, 0)) AS c1"),
            expr("sum(IF(is_first, 0, c12)) AS c2"),
            expr("count_if(is_first) AS n_followers"),
            expr("count_if(NOT is_first) AS n_leaders"),
        )
    )


def with_totals(
    counts: DataFrame, word_stats: DataFrame, scope: Scope = DECADE_SCOPE
) -> DataFrame:
    """Add `n`, `c1` and `c2` from the materialized result of `word_counts`.

    Both sides of each join are then plain scans, so adaptive query execution can split skewed partitions.
    """
    left_totals = word_stats.filter("n_followers > 0").selectExpr(
        *scope.key("word AS w1", "c1")
    )
    right_totals = word_stats.filter("n_leaders > 0").selectExpr(
        *scope.key("word AS w2", "c2")
    )
    totals = word_stats.groupBy(scope.key()).agg(F.sum("c1").alias("n"))
    joined = counts.join(left_totals, scope.key("w1")).join(
        right_totals, scope.key("w2")
    )
    return scope.attach(joined, totals).select(*counts.columns, "n", "c1", "c2")


def sum_with_totals(
    counts: DataFrame, scope: Scope = DECADE_SCOPE, summed: bool = False
) -> DataFrame:
    """Sum materialized partial counts (a few rows per pair) and add `n`, `c1` and `c2`, shuffling once per word column.

    This shuffles far less data than `with_totals` when the word table is not otherwise needed. Most words have few
    pairs, which are totaled within one task. The few hot words have their totals broadcast and their pairs salted
    by the other word. Which words are treated as hot does not affect the result.

    Set `summed` if the input already has one row per pair. It is then only sorted, with no extra hash aggregation.
    """
    counts = counts.select(scope.key(*PAIR_KEY, "c12"))
    frequent_items = counts.sparkSession.createDataFrame(
        counts.dropna(subset=PAIR_KEY).freqItems(PAIR_KEY, _HOT_WORD_SHARE).toArrow()
    )

    def repartition_with_salt(
        df: DataFrame, word_column: str, other_column: str
    ) -> DataFrame:
        hot_words = broadcast(
            frequent_items.select(
                explode(f"{word_column}_freqItems").alias(word_column)
            )
        )
        grouped = counts.join(hot_words, word_column, "left_semi").groupBy(
            scope.key(word_column)
        )
        totals = grouped.agg(F.sum("c12").alias("known"), count("*").alias("size"))
        top_totals = (
            totals.orderBy(desc("size"), *scope.key(word_column))
            .limit(MAX_BROADCAST_ROWS)
            .drop("size")
        )
        joined = df.join(broadcast(top_totals), scope.key(word_column), "left")
        return joined.withColumn(
            "salt", expr(f"IF(known IS NULL, 0, hash({other_column}))")
        ).repartition(word_column, "salt")

    def get_word_total(word_column: str) -> Column:
        return coalesce(
            "known",
            F.sum("c12").over(Window.partitionBy(word_column, "salt", *scope.columns)),
        )

    pairs = repartition_with_salt(counts, "w1", "w2")
    if not summed:
        pairs = pairs.groupBy(scope.key(*PAIR_KEY, "salt", "known")).agg(
            F.sum("c12").alias("c12")
        )
    with_c1 = pairs.select(*counts.columns, get_word_total("w1").alias("c1"))
    with_marginals = (
        repartition_with_salt(with_c1, "w2", "w1")
        .withColumn("c2", get_word_total("w2"))
        .dropna(subset=PAIR_KEY)
    )
    return scope.attach(with_marginals, decade_totals(counts, scope)).select(
        *counts.columns, "n", "c1", "c2"
    )


def distinct_decades(df: DataFrame) -> list[int]:
    """Collect the distinct decades in sorted order. There are at most a thousand."""
    return sorted(row.decade for row in df.select("decade").distinct().collect())
