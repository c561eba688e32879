"""Queries for ingesting and auditing the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import audits
from wordpairs.operators.cleaning import classify_lines
from wordpairs.plans.intake import load_lines, read_loaded_records, store_clean_corpus
from wordpairs.queries.inputs import QueryInputs, export_text_files
from wordpairs.sources.corpus import scan_text
from wordpairs.sources.scratch import scratch_path
from wordpairs.sources.stop_lists import load_named_lists, write_named_lists


def parse_bigram_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Parse raw lines into a typed table, quarantining malformed lines."""
    records_dir = scratch_path(spark, "records")
    load_lines(QueryInputs(spark, tables).read("bigram_lines"), records_dir)
    return read_loaded_records(spark, records_dir)


def load_stop_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Load the words of every stop list from text files."""
    stop_lists_dir = scratch_path(spark, "stop-lists")
    write_named_lists(QueryInputs(spark, tables).read("stop_lines"), stop_lists_dir)
    return load_named_lists(spark, stop_lists_dir)


def year_totals_from_text_files(spark: SparkSession, tables: str) -> DataFrame:
    """Read the corpus from text files and compute yearly totals before and after cleaning."""
    inputs = QueryInputs(spark, tables)
    lines = scan_text(spark, export_text_files(inputs.read("bigram_lines")))
    return audits.compute_year_totals(classify_lines(lines, inputs.stopwords()))


def audit_line_fates(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines rejected by each format check and word filter, per shard."""
    return audits.count_line_outcomes(QueryInputs(spark, tables).classified_lines())


def find_fatal_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Find lines with an invalid numeric field that would fail the job in strict mode."""
    return audits.fatal_lines(QueryInputs(spark, tables).classified_lines())


def audit_resent_records(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much duplicate records inflate each decade's counts and let pairs escape pruning."""
    return audits.measure_duplicate_inflation(
        QueryInputs(spark, tables).clean_records()
    )


def clean_yearly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Write and return the cleaned counts per pair and year, partitioned by decade for selective reads."""
    inputs = QueryInputs(spark, tables)
    table = store_clean_corpus(
        inputs.records(), inputs.stopwords(), scratch_path(spark, "yearly")
    )
    return table.read().select("w1", "w2", "year", "decade", "occurrences")
