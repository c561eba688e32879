"""Schemas and readers for a folder of input tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wordpairs.sources.stop_lists import parse_stopword_entries

LINES_SCHEMA = "record_id bigint, shard string, exported_at timestamp, line string"
PAGES_SCHEMA = "page_id bigint, book_id bigint, page_no int, year int, scanned_at timestamp, text string"
CORRECTIONS_SCHEMA = "correction_id bigint, w1 string, w2 string, year int, change_type string, occurrences bigint, issued_at timestamp"

SCHEMAS = {
    "bigram_lines": LINES_SCHEMA,
    "hebrew_lines": LINES_SCHEMA,
    "book_pages": PAGES_SCHEMA,
    "count_corrections": CORRECTIONS_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "pair_reviews": "review_id bigint, label string, decade int, w1 string, w2 string",
    "run_settings": "setting_id bigint, min_npmi string, rel_min_npmi string",
    "stop_lines": "list_name string, line_no bigint, line string",
}


@dataclass(frozen=True)
class Tables:
    """Reader for the input tables in a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, falling back to schema inference."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def read_texts(self, name: str) -> DataFrame:
        """Read a text table. Tokenization is expensive, so repartition across all cores if it has few partitions."""
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            df.repartition(parallelism)
            if df.rdd.getNumPartitions() <= parallelism
            else df
        )

    def stop_lines(self, list_name: str) -> DataFrame:
        """Return the raw lines of a stopword list."""
        return self.read("stop_lines").filter(col("list_name") == list_name)

    def stopwords(self, list_name: str = "eng") -> DataFrame:
        """Return the entries of a stopword list in the `word` column. The result may contain duplicates."""
        return parse_stopword_entries(self.stop_lines(list_name))
