"""Incremental updates to stored pair counts, one delivery at a time, without recounting the corpus."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import clean_lines
from wordpairs.operators.counting import bigram_counts, distinct_decades
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stored_table import BatchId, StoredTable

_DAY_SECONDS = 86_400


def split_latest_day(lines: DataFrame) -> tuple[str, DataFrame, DataFrame]:
    """Return the latest UTC date in `exported_at`, the lines before that date and the lines on it.

    Both filters compare the column with a literal, so predicate pushdown skips the other days' files.
    """
    latest_micros = lines.agg(unix_micros(F.max("exported_at"))).first()[0] or 0
    day_start = datetime.fromtimestamp(
        latest_micros // 1_000_000 // _DAY_SECONDS * _DAY_SECONDS, UTC
    )
    is_earlier = col("exported_at") < day_start
    return (
        day_start.date().isoformat(),
        lines.filter(is_earlier),
        lines.filter(~is_earlier),
    )


class PairCountStore:
    """Pair counts per decade. Each row also records the last delivery that modified it and the change made."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, partition_by="decade")

    def merge(
        self,
        delivery_id: str,
        lines: DataFrame,
        stopwords: DataFrame,
        alphabet: str = ENGLISH,
    ) -> bool:
        """Add a delivery's counts by upserting only the affected decades. Return False if it was already merged."""
        batch_id = BatchId(delivery_id)
        if self.table.has_applied(batch_id):
            return False
        counts = bigram_counts(clean_lines(lines, stopwords, alphabet))
        incoming = counts.withColumns(
            {
                "delivery": lit(delivery_id),
                "added": col("c12"),
                "status": lit("inserted"),
            }
        )
        if not self.table.exists():
            self.table.replace(incoming, batch_id)
            return True
        incoming = materialize(incoming)
        decades = distinct_decades(incoming)
        existing = self.table.read().filter(col("decade").isin(decades))
        joined = existing.alias("old").join(
            incoming.alias("new"), DECADE_PAIR_KEY, "full"
        )
        merged = joined.selectExpr(
            *DECADE_PAIR_KEY,
            "coalesce(old.c12, 0) + coalesce(new.c12, 0) AS c12",
            "coalesce(new.delivery, old.delivery) AS delivery",
            "coalesce(new.added, old.added) AS added",
            "IF(old.c12 IS NOT NULL AND new.c12 IS NOT NULL, 'updated', coalesce(new.status, old.status)) AS status",
        )
        self.table.replace(merged, batch_id, decades)
        return True

    def after(self, latest_delivery_id: str) -> DataFrame:
        """Return all counts, with the amount the latest delivery `added` and whether it inserted or updated the row."""
        in_latest_delivery = col("delivery") == latest_delivery_id
        return self.table.read().select(
            *DECADE_PAIR_KEY,
            "c12",
            when(in_latest_delivery, col("added")).otherwise(0).alias("added"),
            when(in_latest_delivery, col("status"))
            .otherwise("untouched")
            .alias("status"),
        )
