"""Time series analysis of pairs and words.

Windows are partitioned by pair or word, so partition size is bounded by the number of decades or years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    try_multiply,
    when,
)

from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import explode_by_word, distinct_decades
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.ranking import top_k
from wordpairs.sources.scratch import materialize


def _lag_one_decade(column: str, partition_cols: list[str]) -> Column:
    """Return the previous decade's value of `column`, or null if the partition has no row for that decade."""
    window = Window.partitionBy(partition_cols).orderBy("decade")
    return when(
        lag("decade").over(window) == col("decade") - 10, lag(column).over(window)
    )


def compute_lifespans(collocations: DataFrame) -> DataFrame:
    """Compute each collocation's first, last and peak decade, and its longest run of consecutive decades."""
    window = Window.partitionBy(PAIR_KEY).orderBy("decade")
    run_start = when(isnull(_lag_one_decade("decade", PAIR_KEY)), col("decade"))
    runs = collocations.withColumn("run_start", run_start).withColumn(
        "run_start", F.max("run_start").over(window)
    )
    lifespans = runs.groupBy(PAIR_KEY).agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        expr("int(count(*)) AS n_decades"),
        expr("int(max(decade - run_start) DIV 10 + 1) AS longest_run"),
        F.min(struct(-round_score("npmi"), "decade", "npmi")).alias("peak"),
    )
    return lifespans.selectExpr(
        "* EXCEPT (peak)", "peak.decade AS peak_decade", "peak.npmi AS peak_npmi"
    )


def find_top_score_changes(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return each decade's `k` largest score increases and `k` largest decreases from the previous decade."""
    changes = (
        scores.withColumn("previous_npmi", _lag_one_decade("npmi", PAIR_KEY))
        .withColumn("change", round_score(expr("npmi - previous_npmi")))
        .filter("change <> 0")
        .withColumn("direction", expr("IF(change > 0, 'rising', 'falling')"))
    )
    top_changes = top_k(
        changes, ["decade", "direction"], [F.abs("change").desc(), *PAIR_KEY], k
    )
    return top_changes.select(
        "decade", "direction", "rank", *PAIR_KEY, "previous_npmi", "npmi"
    )


def compute_decade_overlap(collocations: DataFrame) -> DataFrame:
    """Compute the shared collocation count and Jaccard similarity between every two decades.

    Pairs are first counted by the set of decades in which they are selected. Each distinct set then adds
    its count to one row of the decade-by-decade matrix per member, which avoids a self-join of the collocations.
    """
    decade_sets = collocations.groupBy(PAIR_KEY).agg(
        sort_array(collect_list("decade")).alias("decades")
    )
    members = materialize(decade_sets.groupBy("decades").count()).withColumn(
        "decade", explode("decades")
    )
    cells_sql = ", ".join(
        f"struct({decade_b} AS decade_b, sum(IF(array_contains(decades, {decade_b}), count, 0)) AS n_shared)"
        for decade_b in distinct_decades(members) or [0]
    )
    matrix = members.groupBy(col("decade").alias("decade_a")).agg(
        F.sum("count").alias("n_a"), expr(f"array({cells_sql}) AS cells")
    )
    decade_sizes = members.groupBy(col("decade").alias("decade_b")).agg(
        F.sum("count").alias("n_b")
    )
    overlaps = matrix.selectExpr("decade_a", "n_a", "inline(cells)").filter(
        "decade_a < decade_b"
    )
    # Safe to broadcast: one row per decade.
    return overlaps.join(broadcast(decade_sizes), "decade_b").selectExpr(
        "decade_a",
        "decade_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS jaccard",
    )


def _with_rolling_sums(
    df: DataFrame, yearly_counts: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    """Add the corpus's `year_total`, and rolling sums from `year + start_offset` to `year + end_offset`.

    `span_total` sums the whole corpus in `yearly_counts`, and `span_occurrences` sums the pair's rows in `df`.
    """
    totals = yearly_counts.groupBy("year").agg(F.sum("occurrences").alias("total"))
    offsets_sql = (
        f"explode(sequence({min(start_offset, 0)}, {max(end_offset, 0)})) AS offset"
    )
    rolling_totals = (
        totals.selectExpr("*", offsets_sql)
        .groupBy(expr("year - offset AS year"))
        .agg(
            expr("sum(IF(offset = 0, total, 0)) AS year_total"),
            expr(
                f"sum(IF(offset BETWEEN {start_offset} AND {end_offset}, total, 0)) AS span_total"
            ),
        )
    )
    window = (
        Window.partitionBy(PAIR_KEY)
        .orderBy("year")
        .rangeBetween(start_offset, end_offset)
    )
    # Safe to broadcast: one row per year.
    return df.withColumn("span_occurrences", F.sum("occurrences").over(window)).join(
        broadcast(rolling_totals), "year"
    )


def compute_frequency_series(
    yearly_counts: DataFrame, collocations: DataFrame, smoothing: int = 3
) -> DataFrame:
    """Compute each collocation's yearly frequency per million pairs, raw and smoothed over +/- `smoothing` years."""
    collocation_counts = yearly_counts.filter("occurrences > 0").join(
        collocations.select(PAIR_KEY), PAIR_KEY, "left_semi"
    )
    return _with_rolling_sums(
        collocation_counts, yearly_counts, -smoothing, smoothing
    ).selectExpr(
        *PAIR_KEY,
        "year",
        "occurrences",
        "1e6 * occurrences / year_total AS per_million",
        "1e6 * span_occurrences / span_total AS smoothed",
    )


def detect_bursts(
    yearly_counts: DataFrame,
    min_occurrences: int = 20,
    min_ratio: int = 20,
    lookback: int = 10,
) -> DataFrame:
    """Find years when a pair's frequency reaches `min_ratio` times its nonzero baseline over the prior `lookback` years."""
    with_baseline = _with_rolling_sums(
        yearly_counts, yearly_counts, -lookback, -1
    ).withColumnRenamed("span_occurrences", "earlier")
    current_count, baseline_count, year_total, span_total = (
        col(name).cast("decimal(19, 0)")
        for name in ("occurrences", "earlier", "year_total", "span_total")
    )
    # A threshold that overflows 38 digits becomes null, correctly dropping the row: no product of two counts reaches it.
    is_burst = current_count * span_total >= try_multiply(
        baseline_count * year_total, lit(min_ratio)
    )
    candidates = with_baseline.filter(
        f"occurrences >= {min_occurrences} AND earlier > 0 AND earlier < occurrences"
    )
    return candidates.filter(is_burst).selectExpr(
        *PAIR_KEY,
        "year",
        "occurrences",
        "earlier",
        "(occurrences / year_total) / (earlier / span_total) AS ratio",
    )


def fit_score_trends(scores: DataFrame, min_decades: int = 5) -> DataFrame:
    """Fit a least-squares `slope` per decade and project the next score for pairs with at least `min_decades` scores."""
    fits = scores.groupBy(PAIR_KEY).agg(
        expr("int(count(*)) AS n_decades"),
        F.max("decade").alias("last_decade"),
        expr("10 * regr_slope(npmi, decade) AS slope"),
        expr(
            "avg(npmi) + regr_slope(npmi, decade) * (max(decade) + 10 - avg(decade)) AS projected"
        ),
    )
    eligible_fits = fits.filter(col("n_decades") >= min_decades)
    return eligible_fits.selectExpr(
        "* EXCEPT (projected)", "greatest(-1D, least(1D, projected)) AS next_npmi"
    )


def compute_context_drift(scores: DataFrame, min_contexts: int = 5) -> DataFrame:
    """Compute the cosine similarity between each word's positive-NPMI context vectors in consecutive decades.

    Decades are matched per pair, so a word's contexts are combined by partial aggregation and never collected.
    """
    positive_scores = scores.filter("npmi > 0").select(*DECADE_PAIR_KEY, "npmi")
    word_stats = (
        explode_by_word(
            positive_scores.withColumn(
                "previous_npmi", _lag_one_decade("npmi", PAIR_KEY)
            )
        )
        .groupBy("word", "decade")
        .agg(
            count("*").alias("n_contexts"),
            count("previous_npmi").alias("n_shared"),
            expr("sqrt(sum(npmi * npmi)) AS norm"),
            expr("coalesce(sum(npmi * previous_npmi), 0) AS dot"),
        )
        .filter(col("n_contexts") >= min_contexts)
    )
    lagged_cols = {
        "n_previous": _lag_one_decade("n_contexts", ["word"]),
        "previous_norm": _lag_one_decade("norm", ["word"]),
    }
    return (
        word_stats.withColumns(lagged_cols)
        .filter("n_previous IS NOT NULL")
        .selectExpr(
            "word",
            "decade",
            "n_contexts",
            "n_previous",
            "n_shared",
            "dot / norm / previous_norm AS cosine",
        )
    )
