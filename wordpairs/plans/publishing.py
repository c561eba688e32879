"""User-facing outputs: the text report and the index of each word's collocates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from wordpairs.sources.stored_table import StoredTable

# Lookups recompute a word's bucket, so existing indexes must be republished if this value changes.
_INDEX_BUCKETS = 32


def write_report(report: DataFrame, folder: str) -> None:
    """Write the materialized output of `format_report` in order, with a blank line between decades."""
    first_decade = report.agg(F.min("decade")).first()[0]
    separators = report.filter(
        (col("rank") == 0) & (col("decade") > first_decade)
    ).selectExpr("decade", "-1", "''")
    report.select("decade", "rank", "line").union(separators).orderBy(
        "decade", "rank"
    ).select("line").write.text(folder)


def _bucket(word: Column) -> Column:
    return pmod(F.hash(word), _INDEX_BUCKETS)


class WordIndex:
    """A table hash-partitioned and sorted by word, so a lookup reads only a few row groups of one bucket."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(
            spark, path, partition_by="bucket", sort_by=("word", "decade")
        )

    def publish(self, entries: DataFrame) -> None:
        """Overwrite the index with `entries`, which must have `word` and `decade` columns."""
        self.table.replace(entries.withColumn("bucket", _bucket(col("word"))))

    def lookup(self, word: str) -> DataFrame:
        """Return the entries for `word`."""
        bucket_entries = self.table.read().filter(col("bucket") == _bucket(lit(word)))
        return bucket_entries.filter(col("word") == word).drop("bucket")

    def read(self) -> DataFrame:
        """Read all entries."""
        return self.table.read().drop("bucket")
