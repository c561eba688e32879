"""Sorting, top-k and full ranking operators that avoid sorting a whole decade in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from wordpairs.functions.measures import round_score
from wordpairs.operators.joins import DECADE_SCOPE, PAIR_KEY, Scope, join_aggregate
from wordpairs.sources.scratch import materialize


def with_row_number(sorted_df: DataFrame, scope: Scope, name: str) -> DataFrame:
    """Add a 1-based row number to sorted rows within each scope group.

    The input consists of sorted blocks: `block` orders the blocks and `place` is consecutive within each one.
    The window runs over just one summary row per block, to compute that block's row offset.
    """
    block_key = scope.key("block")
    block_stats = sorted_df.groupBy(block_key).agg(
        count("*").alias("size"), F.max("place").alias("last_place")
    )
    running_count = F.sum("size").over(
        Window.partitionBy(*scope.columns).orderBy("block")
    )
    offsets = block_stats.select(
        *block_key, (running_count - col("last_place")).alias("shift")
    )
    # There is one offset row per task, plus one for each boundary between scope groups.
    joined = (
        sorted_df.join(broadcast(offsets), block_key)
        if scope.bounded
        else join_aggregate(sorted_df, offsets, block_key)
    )
    output_columns = [
        column for column in sorted_df.columns if column not in ("block", "place")
    ]
    return joined.select(*output_columns, expr("place + shift").alias(name))


def with_rank(
    df: DataFrame,
    score: Column,
    tie_breakers: Sequence[str] = (),
    scope: Scope = DECADE_SCOPE,
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based rank within each scope group, ordered by `score` descending and then by `tie_breakers`.

    Range partitioning spreads a large decade across many tasks. Range boundaries are sampled and vary
    between evaluations, so the sorted rows are materialized before they are counted.
    """
    sorted_df = df.withColumn("sort_key", score).orderBy(
        *scope.columns, desc("sort_key"), *tie_breakers
    )
    position_columns = {
        "block": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    return with_row_number(
        materialize(sorted_df.withColumns(position_columns).drop("sort_key")),
        scope,
        name,
    )


def top_k(
    df: DataFrame,
    group_columns: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group with their rank.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only `k` rows per
    task. This holds up to `spark.sql.optimizer.windowGroupLimitThreshold`; for a larger `k`, use `with_rank`.
    """
    ranked = df.withColumn(
        name, row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    )
    return ranked.filter(col(name) <= k)


def sort_collocations(scores: DataFrame) -> DataFrame:
    """Sort globally by decade, descending score, first word and second word."""
    keyed = scores.withColumn("sort_key", round_score("npmi"))
    return keyed.orderBy("decade", desc("sort_key"), *PAIR_KEY).drop("sort_key")


def rank_collocations(scores: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Add each pair's `rank` within its decade, using the same ordering as `sort_collocations`."""
    return with_rank(scores, round_score("npmi"), PAIR_KEY, scope)


def top_k_per_decade(
    scores: DataFrame, k: int = 10, scope: Scope = DECADE_SCOPE
) -> DataFrame:
    """Return the top `k` pairs of each decade with their `rank`. Ties at the cutoff add no extra rows."""
    if k <= int(
        scores.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_k(scores, scope.columns, [round_score("npmi").desc(), *PAIR_KEY], k)
    top_pairs = rank_collocations(scores, scope).filter(col("rank") <= k)
    return top_pairs.withColumn("rank", col("rank").cast("int"))
