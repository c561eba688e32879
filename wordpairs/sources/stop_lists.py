"""Stopword lists, loaded from UTF-8 text files with one word per line or from Spark's built-in lists."""

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, regexp_extract_all

from wordpairs.sources.corpus import scan_text

BUILT_IN_PREFIX = "builtin:"
BUILT_IN_ENGLISH = f"{BUILT_IN_PREFIX}english"

# Matches a line without its leading and trailing spaces and control characters. Non-breaking spaces are preserved.
_ENTRY_PATTERN = r"[^\x00-\x20](?:[^\r\n]*[^\x00-\x20])?"


def parse_stopword_entries(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract trimmed, non-empty entries from `line` into a `word` column, without deduplicating."""
    return lines.select(
        *extra_columns,
        explode(regexp_extract_all("line", lit(_ENTRY_PATTERN), 0)).alias("word"),
    )


def load_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Load distinct stopwords from a path, or from one of Spark's built-in lists with `builtin:<language>`."""
    if path.startswith(BUILT_IN_PREFIX):
        return create_stopwords(
            spark,
            StopWordsRemover.loadDefaultStopWords(path.removeprefix(BUILT_IN_PREFIX)),
        )
    return parse_stopword_entries(scan_text(spark, path)).distinct()


def create_stopwords(spark: SparkSession, words: Iterable[str]) -> DataFrame:
    """Create a DataFrame of distinct stopwords from a small in-memory collection."""
    return spark.sql(
        "SELECT explode(CAST(:words AS ARRAY<STRING>)) AS word",
        {"words": sorted(set(words))},
    )


def write_named_lists(lines: DataFrame, folder: str) -> None:
    """Write the non-null lines of each list under `<folder>/list_name=<name>/`."""
    lines.filter("line IS NOT NULL").select("list_name", "line").write.partitionBy(
        "list_name"
    ).text(folder)


def load_named_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read every list under `<folder>/list_name=<name>/` as distinct (`list_name`, `word`) rows."""
    raw_lines = spark.read.schema("value string, list_name string").text(folder)
    if not raw_lines.inputFiles():
        return spark.createDataFrame([], "list_name string, word string")
    # Partition discovery reads an empty name as null.
    lines = raw_lines.selectExpr(
        "coalesce(list_name, '') AS list_name", "value AS line"
    )
    return parse_stopword_entries(lines, "list_name").distinct()
