"""Queries that backfill the streaming jobs from a table in micro-batches and return the final sink table."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.queries.inputs import THRESHOLDS, QueryInputs
from wordpairs.sources.scratch import scratch_path
from wordpairs.streaming import corpus
from wordpairs.streaming.corrections import maintain_latest_corrections
from wordpairs.streaming.feeds import replay_as_feed
from wordpairs.streaming.job import StreamJob
from wordpairs.streaming.pages import maintain_match_counts


def _prepare_backfill(inputs: QueryInputs, name: str) -> tuple[StreamJob, DataFrame]:
    """Create a streaming job and a source stream that replays the named table."""
    spark = inputs.spark
    source_stream = replay_as_feed(inputs.read(name), scratch_path(spark, "feed"))
    return StreamJob(spark, scratch_path(spark, "stream")), source_stream


def stream_pair_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Incrementally update pair counts per decade as corpus files arrive."""
    inputs = QueryInputs(spark, tables)
    job, lines = _prepare_backfill(inputs, "bigram_lines")
    return corpus.maintain_pair_counts(job, lines, inputs.stopwords()).read()


def stream_top_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the published top ten collocations per decade as new counts change the scores."""
    inputs = QueryInputs(spark, tables)
    job, lines = _prepare_backfill(inputs, "bigram_lines")
    return corpus.maintain_top_collocations(
        job, lines, inputs.stopwords(), THRESHOLDS
    ).read()


def stream_totals_without_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate redelivered records in the stream and compute yearly totals."""
    job, lines = _prepare_backfill(QueryInputs(spark, tables), "bigram_lines")
    return corpus.maintain_distinct_records(job, lines).read()


def stream_intake_health(spark: SparkSession, tables: str) -> DataFrame:
    """Track hourly ingestion counts of malformed, filtered and clean lines."""
    inputs = QueryInputs(spark, tables)
    job, lines = _prepare_backfill(inputs, "bigram_lines")
    return corpus.maintain_intake_metrics(job, lines, inputs.stopwords()).read()


def stream_first_attestations(spark: SparkSession, tables: str) -> DataFrame:
    """Update each pair's earliest and latest observed year as records arrive."""
    inputs = QueryInputs(spark, tables)
    job, lines = _prepare_backfill(inputs, "bigram_lines")
    return corpus.maintain_first_attestations(job, lines, inputs.stopwords()).read()


def stream_latest_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest correction for each pair and year from an out-of-order stream."""
    job, corrections = _prepare_backfill(
        QueryInputs(spark, tables), "count_corrections"
    )
    return maintain_latest_corrections(job, corrections).read()


def stream_page_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running match counts for the published collocations in newly scanned pages."""
    inputs = QueryInputs(spark, tables)
    job, pages = _prepare_backfill(inputs, "book_pages")
    return maintain_match_counts(job, pages, inputs.mining().collocations).read()
