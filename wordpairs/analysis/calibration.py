"""Threshold calibration: how many pairs each threshold selects, and how well the selection replicates."""

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from wordpairs.functions.measures import SCORE_TOLERANCE
from wordpairs.operators.counting import distinct_decades
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, Scope
from wordpairs.operators.ranking import with_rank
from wordpairs.operators.selection import DECIMAL_NUMBER, npmi_sum, effective_rel_npmi
from wordpairs.sources.scratch import materialize

_THRESHOLD_COLUMNS = ("min_npmi", "rel_min_npmi")
_THRESHOLD_TESTS = ((0, "n_absolute"), (1, "n_relative"))
# Scores lie between -1 and 1, which bounds the number of bins.
_BINS_PER_UNIT = 2048
_DECADE_BIN_SCOPE = Scope(("decade", "bin"), bounded=True)


def _summarize_decades(scores: DataFrame) -> DataFrame:
    return scores.groupBy("decade").agg(count("*").alias("n_scores"), npmi_sum())


def validate_settings(settings: DataFrame) -> DataFrame:
    """Add a `problem` column with the first validation error, or null if both threshold strings are finite numbers."""

    def validate_threshold(name: str) -> Column:
        is_finite = col(name).rlike(rf"\A{DECIMAL_NUMBER}\z") & (
            F.abs(col(name).try_cast("double")) < float("inf")
        )
        return when(is_finite, None).otherwise(f"{name} is not a finite decimal number")

    return settings.withColumn(
        "problem", coalesce(*map(validate_threshold, _THRESHOLD_COLUMNS))
    )


def _bucket_index_sql(thresholds: Sequence[float], offset: int = 0) -> str:
    """Build a SQL binary search that counts how many of the ascending `thresholds` are <= `value`."""
    if not thresholds:
        return str(offset)
    mid = len(thresholds) // 2
    upper_sql = _bucket_index_sql(thresholds[mid + 1 :], offset + mid + 1)
    lower_sql = _bucket_index_sql(thresholds[:mid], offset)
    return f"IF(value >= {thresholds[mid]!r}D, {upper_sql}, {lower_sql})"


def _count_passing(values: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the values meeting each threshold per decade, test and bucket. Only bucket counts are shuffled."""
    bucket_counts = values.groupBy(
        "decade", "test", expr(_bucket_index_sql(thresholds)).alias("reached")
    ).count()
    passed_threshold = explode(
        F.slice(lit(list(thresholds)).cast("array<double>"), 1, col("reached"))
    ).alias("value")
    return bucket_counts.select("decade", "test", passed_threshold, "count")


def evaluate_settings(
    scores: DataFrame, settings: DataFrame, batch_size: int = 256
) -> DataFrame:
    """Count the materialized scores that pass each valid setting's thresholds, per decade.

    Scores are bucketed by threshold, which avoids sorting them or comparing them with every setting.
    They are scanned once for every `batch_size` distinct thresholds.
    """
    summaries = materialize(_summarize_decades(scores))
    relative_scores = DECADE_SCOPE.attach(scores, summaries).withColumn(
        "rel_npmi", try_divide("npmi", "npmi_sum")
    )
    values = relative_scores.select(
        "decade", posexplode(array("npmi", effective_rel_npmi())).alias("test", "value")
    )
    thresholds_sql = f"posexplode(array(double(min_npmi) - {SCORE_TOLERANCE}, double(rel_min_npmi))) AS (test, value)"
    thresholds = (
        validate_settings(settings)
        .filter("problem IS NULL")
        .selectExpr("setting_id", thresholds_sql)
    )

    distinct_thresholds = (
        row.value for row in thresholds.select("value").distinct().toLocalIterator()
    )
    batch_counts = [
        _count_passing(values, batch)
        for batch in iter(lambda: sorted(islice(distinct_thresholds, batch_size)), [])
    ]
    counts = reduce(DataFrame.union, batch_counts or [_count_passing(values, [])])
    setting_counts = (
        thresholds.withColumn(
            "decade", explode(lit(distinct_decades(summaries)).cast("array<int>"))
        )
        .join(counts, ["decade", "test", "value"], "left")
        .groupBy("setting_id", "decade")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE test = {test}), 0) AS {name}")
                for test, name in _THRESHOLD_TESTS
            )
        )
    )
    # Both tests select the highest scores, unless a negative sum makes the relative test select the lowest.
    n_selected_sql = "IF(npmi_sum < 0, least(n_scores, n_absolute + n_relative), greatest(n_absolute, n_relative))"
    return DECADE_SCOPE.attach(setting_counts, summaries).selectExpr(
        *setting_counts.columns, f"{n_selected_sql} AS n_selected"
    )


def compute_top_percent_thresholds(
    scores: DataFrame, percents: Sequence[int] = (1, 5, 10, 25)
) -> DataFrame:
    """Compute the exact thresholds that select the given top percentages of each decade's materialized scores.

    A histogram locates the bin containing each target rank, and only those bins are sorted.
    """
    target_ranks = (
        _summarize_decades(scores)
        .withColumn("top_percent", explode(lit(list(percents))))
        .withColumn("k", expr("(n_scores * top_percent + 99) DIV 100"))
    )
    binned = scores.selectExpr(
        "decade",
        f"floor(npmi * {_BINS_PER_UNIT}) AS bin",
        "npmi",
        "hash(w1, w2) AS spread",
    )
    count_above = F.sum("count").over(
        Window.partitionBy("decade").orderBy(desc("bin"))
    ) - col("count")
    histogram = (
        binned.groupBy(_DECADE_BIN_SCOPE.key()).count().withColumn("above", count_above)
    )
    # Safe to broadcast: one row per decade and percentage.
    target_bins = histogram.join(broadcast(target_ranks), "decade").withColumn(
        "rank", expr("k - above")
    )
    target_bins = broadcast(materialize(target_bins.filter("rank BETWEEN 1 AND count")))
    ranked = with_rank(
        binned.join(target_bins, _DECADE_BIN_SCOPE.key(), "left_semi"),
        col("npmi"),
        ["spread"],
        _DECADE_BIN_SCOPE,
    )
    return ranked.join(target_bins, _DECADE_BIN_SCOPE.key("rank")).selectExpr(
        "decade",
        "top_percent",
        "n_scores",
        "k",
        "npmi AS min_npmi",
        "IF(npmi_sum > 0, npmi / npmi_sum, NULL) AS rel_min_npmi",
    )


def compute_replication_rates(split_scores: DataFrame) -> DataFrame:
    """Compute the fraction of each decade's even-year collocations that are also selected in its odd years.

    This needs no manual labels, and shows the count below which the thresholds mostly select noise. Pairs are
    bucketed by even-year count, from `min_count`, a power of ten, up to the next power of ten.
    """
    even_collocations = split_scores.filter("selected AND NOT odd_years").selectExpr(
        *DECADE_PAIR_KEY, "bigint(rpad('1', length(string(c12)), '0')) AS min_count"
    )
    odd_pairs = split_scores.filter("odd_years").select(*DECADE_PAIR_KEY, "selected")
    buckets = even_collocations.join(odd_pairs, DECADE_PAIR_KEY, "left").groupBy(
        "decade", "min_count"
    )
    return buckets.agg(
        count("*").alias("n_found"),
        count("selected").alias("n_scored_again"),
        count_if("selected").alias("n_found_again"),
        expr("count_if(selected) / count(*) AS replication"),
    )
