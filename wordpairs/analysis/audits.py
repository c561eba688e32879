"""Data quality audits of the raw corpus: rejected lines, invalid numeric fields and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from wordpairs.functions.lines import COUNT_FIELD, YEAR_FIELD, field
from wordpairs.operators.cleaning import is_fatal
from wordpairs.operators.counting import with_decade
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.operators.parsing import parse_ngrams


def count_line_outcomes(classified_lines: DataFrame) -> DataFrame:
    """Count lines per shard and outcome (`fate`), and sum the occurrences of successfully parsed lines."""
    return classified_lines.groupBy("shard", "fate").agg(
        count("*").alias("n_lines"),
        expr("sum(occurrences) FILTER (WHERE reason IS NULL) AS occurrences"),
    )


def fatal_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the lines that would fail a strict run, with the invalid field's name and raw value."""
    is_bad_year = col("reason") == "bad_year"
    return classified_lines.filter(is_fatal()).select(
        "record_id",
        "shard",
        when(is_bad_year, "year").otherwise("occurrences").alias("bad_field"),
        when(is_bad_year, field(YEAR_FIELD))
        .otherwise(field(COUNT_FIELD))
        .alias("bad_value"),
    )


def compute_year_totals(classified_lines: DataFrame) -> DataFrame:
    """Compute the corpus size per year, before and after cleaning."""
    return (
        classified_lines.filter("reason IS NULL")
        .groupBy("year")
        .agg(
            count("*").alias("n_records"),
            F.sum("occurrences").alias("occurrences"),
            expr("sum(IF(clean_words, occurrences, 0)) AS clean_occurrences"),
        )
    )


def measure_duplicate_inflation(records: DataFrame) -> DataFrame:
    """Measure how much duplicate rows (same `record_id` and `line`) inflate each decade's counts.

    `n_rescued` counts the pairs that only survive pruning because duplicates raise their count above 1.
    """
    deduplicated = records.groupBy("record_id", "line").agg(count("*").alias("copies"))
    pair_counts = (
        with_decade(parse_ngrams(deduplicated, on_error="drop"))
        .groupBy(DECADE_PAIR_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_records"),
            expr("sum(occurrences * copies) AS n"),
            F.sum("occurrences").alias("n_once"),
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("n_rows", "n_records", "n", "n_once")
    ]
    return pair_counts.groupBy("decade").agg(
        *totals, expr("count_if(n >= 2 AND n_once = 1) AS n_rescued")
    )
