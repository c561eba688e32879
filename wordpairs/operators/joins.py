"""Join strategies for skewed data, where one word or decade accounts for a large share of the rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, count_if, expr, pmod, xxhash64

from wordpairs.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000
TILE_ROWS = 1000


@dataclass(frozen=True)
class Scope:
    """The grouping columns used to count, score and rank pairs.

    `bounded` means the columns have low cardinality regardless of corpus size, as calendar periods do.
    """

    columns: tuple[str, ...]
    bounded: bool = False

    def key(self, *extra_columns: str) -> list[str]:
        """Return the scope's columns followed by `extra_columns`."""
        return [*self.columns, *extra_columns]

    def attach(self, df: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
        """Join `totals`, which has one row per group, without sending all of a group's rows to one task."""
        if self.bounded:
            return df.join(broadcast(totals), self.key(), how)
        return join_aggregate(df, totals, self.key(), how)


DECADE_SCOPE = Scope(("decade",), bounded=True)
PERIOD_SCOPE = Scope(("period_start",), bounded=True)
PAIR_KEY = ["w1", "w2"]
DECADE_PAIR_KEY = DECADE_SCOPE.key(*PAIR_KEY)


def _repartition_by_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Force a stage boundary. Unlike round-robin, hash partitioning is deterministic across task retries."""
    return df.repartition(xxhash64(*key))


def join_aggregate(
    df: DataFrame, aggregate: DataFrame, join_key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on `join_key`, allowing the rows of a hot key to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Without
    the repartition, the final aggregation would run in the join's stage and prevent that.
    """
    return df.join(_repartition_by_hash(aggregate, join_key), list(join_key), how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Otherwise, repartition it for a shuffle join."""
    return (
        broadcast(df)
        if df.offset(max_rows).isEmpty()
        else _repartition_by_hash(df, df.columns)
    )


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    join_key: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join on keys that have many rows on both sides. Each side is read twice.

    AQE detects skew from a task's input size, so it misses keys with a large join output. This counts each key's
    rows, hashes them into tiles of about `tile_rows` rows, and distributes the tile pairs across all tasks.
    """
    tagged_keys = left.selectExpr(*join_key, "true AS is_left").union(
        right.selectExpr(*join_key, "false")
    )
    tile_counts = tagged_keys.groupBy(*join_key).agg(
        ceil(count_if("is_left") / tile_rows).alias("left_tiles"),
        ceil(count_if(~col("is_left")) / tile_rows).alias("right_tiles"),
    )
    tile_counts = materialize(tile_counts.filter("left_tiles * right_tiles > 1"))
    if tile_counts.isEmpty():
        return left.join(right, list(join_key))
    tile_counts, tile_key = broadcast_if_small(tile_counts), [
        *join_key,
        "left_tile",
        "right_tile",
    ]
    # An explicit partition count prevents AQE from coalescing the tiles.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def repartition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_columns = (
            pmod(xxhash64(*df.columns), expr(f"coalesce({side}_tiles, 1)")).alias(
                f"{side}_tile"
            ),
            expr(
                f"explode(sequence(0, coalesce({other_side}_tiles, 1) - 1)) AS {other_side}_tile"
            ),
        )
        return (
            df.join(tile_counts, list(join_key), "left")
            .select(*df.columns, *tile_columns)
            .repartition(n_partitions, *tile_key)
        )

    joined = repartition_by_tile(left, "left", "right").join(
        repartition_by_tile(right, "right", "left").hint("merge"), tile_key
    )
    return joined.drop("left_tile", "right_tile")
