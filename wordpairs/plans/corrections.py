"""Apply corrections to a stored yearly corpus and refresh the collocations published from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordpairs.analysis.comparison import diff_selections
from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import clean_ngrams
from wordpairs.operators.corrections import (
    to_corrected_schema,
    validate_corrections,
    get_active_counts,
    merge_corrections,
    get_latest_corrections,
)
from wordpairs.operators.counting import distinct_decades, with_decade, yearly_counts
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.selection import Thresholds, with_threshold_flags
from wordpairs.plans.mining import score_partial_counts
from wordpairs.sources.scratch import materialize, release
from wordpairs.sources.stored_table import BatchId, StoredTable


def _read_decades(table: StoredTable, decades: list[int] | None) -> DataFrame:
    return (
        table.read()
        if decades is None
        else table.read().filter(col("decade").isin(decades))
    )


class YearlyCorpus:
    """Counts per pair and year before any word filtering, partitioned by decade."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Sorted words compress far better, both in the files and in downstream shuffles.
        self.table = StoredTable(
            spark, path, partition_by="decade", sort_by=tuple(PAIR_KEY)
        )
        self.quarantine = StoredTable(spark, f"{path}/quarantine")

    def load(self, ngrams: DataFrame) -> None:
        """Initialize the table from uncorrected records."""
        self.table.replace(to_corrected_schema(yearly_counts(ngrams)))

    def correct(self, delivery_id: str, corrections: DataFrame) -> list[int]:
        """Merge a delivery's valid corrections, quarantine the invalid ones and return the rewritten decades.

        Retries are idempotent: the same corrections take precedence, and the quarantine skips known delivery IDs.
        """
        self.quarantine.append(
            validate_corrections(corrections).filter("reason IS NOT NULL"),
            BatchId(delivery_id),
        )
        latest_corrections = materialize(get_latest_corrections(corrections))
        decades = distinct_decades(with_decade(latest_corrections))
        self.table.replace(
            merge_corrections(_read_decades(self.table, decades), latest_corrections),
            partitions=decades,
        )
        return decades

    def read(self, decades: list[int] | None = None) -> DataFrame:
        """Read the records of the given decades (all by default), with the `corrected` flag."""
        return get_active_counts(_read_decades(self.table, decades))


class PublishedCollocations:
    """Published collocations per decade. Scores below the thresholds are also stored, to explain changes."""

    def __init__(
        self,
        path: str,
        stopwords: DataFrame,
        thresholds: Thresholds,
        alphabet: str = ENGLISH,
    ) -> None:
        self.table = StoredTable(
            stopwords.sparkSession, path, partition_by="decade", sort_by=("selected",)
        )
        self.stopwords = stopwords
        self.thresholds = thresholds
        self.alphabet = alphabet

    def publish(self, corpus: YearlyCorpus, decades: list[int] | None = None) -> None:
        """Score the given decades (all by default) and overwrite their partitions, even if they become empty."""
        clean_records = with_decade(
            clean_ngrams(corpus.read(decades), self.stopwords, self.alphabet)
        )
        # A pair has at most ten rows per decade, so summing them needs no separate shuffle.
        partial_counts = materialize(
            clean_records.selectExpr(*DECADE_PAIR_KEY, "occurrences AS c12"), "zstd"
        )
        scores = materialize(
            score_partial_counts(partial_counts).select(*DECADE_PAIR_KEY, "npmi"),
            "zstd",
        )
        flagged = with_threshold_flags(scores, self.thresholds)
        self.table.replace(
            flagged.select(*DECADE_PAIR_KEY, "npmi", "selected"), partitions=decades
        )
        release(partial_counts, scores)

    def refresh(self, corpus: YearlyCorpus, decades: list[int]) -> DataFrame:
        """Republish the given decades and return the collocations that were added or removed."""
        previous = _read_decades(self.table, decades)
        self.publish(corpus, decades)
        return diff_selections(previous, _read_decades(self.table, decades))

    def read(self) -> DataFrame:
        """Read the currently published collocations."""
        return self.table.read().filter("selected").drop("selected")
