"""Ingest raw lines, typed deliveries and book pages, quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from wordpairs.functions.periods import is_valid_year
from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import clean_ngrams
from wordpairs.operators.counting import yearly_counts
from wordpairs.operators.parsing import split_lines
from wordpairs.operators.text import pages_to_ngrams
from wordpairs.sources.corpus import format_ngrams, write_text
from wordpairs.sources.filesystem import require_absent
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stored_table import StoredTable

_RECORD_TYPES = {"w1": "string", "w2": "string", "year": "int", "occurrences": "bigint"}
_REJECTION_TYPES = {"shard": "string", "line": "string", "reason": "string"}


def load_lines(lines: DataFrame, folder: str) -> None:
    """In one scan, write typed records to `outcome=record` and all other lines to `outcome=rejected`."""
    parsed = split_lines(lines).selectExpr(
        "record_id",
        *(
            f"IF(reason IS NULL, {column}, NULL) AS {column}"
            for column in _RECORD_TYPES
        ),
        *(
            f"IF(reason IS NULL, NULL, {column}) AS {column}"
            for column in _REJECTION_TYPES
        ),
        "IF(reason IS NULL, 'record', 'rejected') AS outcome",
    )
    parsed.write.partitionBy("outcome").parquet(folder)


def _read_outcome(
    spark: SparkSession, folder: str, outcome: str, column_types: dict[str, str]
) -> DataFrame:
    schema = ", ".join(
        ["record_id bigint", *map(" ".join, column_types.items()), "outcome string"]
    )
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .filter(col("outcome") == outcome)
        .drop("outcome")
    )


def read_loaded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed records written by `load_lines`."""
    return _read_outcome(spark, folder, "record", _RECORD_TYPES)


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines rejected by `load_lines`, with their source shard and rejection reason."""
    return _read_outcome(spark, folder, "rejected", _REJECTION_TYPES)


def validate_typed_corpus(
    records: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Check a typed corpus's schema and return its valid records. Write the rest to `quarantine_path`, if given."""
    actual_types = dict(records.dtypes)
    mismatches = {
        name: actual_types.get(name, "missing")
        for name, dtype in _RECORD_TYPES.items()
        if actual_types.get(name) != dtype
    }
    if mismatches:
        raise ValueError(
            f"A typed corpus needs the columns {_RECORD_TYPES}, but has {mismatches}"
        )
    reason = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in _RECORD_TYPES)),
            "missing_value",
        )
        .when(~is_valid_year(), "bad_year")
        .when(expr("occurrences < 0"), "bad_count")
    )
    validated = records.withColumn("reason", reason)
    if quarantine_path:
        validated.filter("reason IS NOT NULL").write.parquet(quarantine_path)
    return validated.filter("reason IS NULL").select(*_RECORD_TYPES)


def build_page_corpus(pages: DataFrame, folder: str) -> DataFrame:
    """Count pairs per year in dated pages and write them in the text format that the count stage reads."""
    require_absent(pages.sparkSession, folder)
    ngrams = materialize(pages_to_ngrams(pages))
    write_text(format_ngrams(ngrams, "n_pages", "n_books"), folder)
    return ngrams


def store_clean_corpus(
    ngrams: DataFrame, stopwords: DataFrame, path: str, alphabet: str = ENGLISH
) -> StoredTable:
    """Store the clean records, one row per pair and year, partitioned by decade. A rerun overwrites them."""
    table = StoredTable(ngrams.sparkSession, path, partition_by="decade")
    table.replace(yearly_counts(clean_ngrams(ngrams, stopwords, alphabet)))
    return table
