"""Tokenization and n-gram extraction from raw text. Pairs are formed before any word is filtered out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lag,
    posexplode,
    sort_array,
    when,
)

from wordpairs.functions.periods import is_valid_year
from wordpairs.functions.words import ngrams, tokens
from wordpairs.operators.counting import with_decade, yearly_counts
from wordpairs.operators.joins import PAIR_KEY


def tokenize(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Drop documents with null text and replace the text column with `tokens`."""
    return (
        documents.filter(isnotnull(text_column))
        .withColumn("tokens", tokens(text_column))
        .drop(text_column)
    )


def tokenize_dated_pages(pages: DataFrame) -> DataFrame:
    """Return pages that have non-null text and a valid year, with their `decade` and `tokens`."""
    return tokenize(with_decade(pages.filter(is_valid_year())))


def explode_token_windows(
    tokenized: DataFrame, *keep_columns: str, length: int = 2
) -> DataFrame:
    """Return one row per window of `length` consecutive tokens `w1`, `w2`, ..., with its 1-based `position`."""
    exploded = tokenized.select(
        *keep_columns, posexplode(ngrams("tokens", length)).alias("offset", "words")
    )
    return exploded.selectExpr(*keep_columns, "offset + 1 AS position", "words.*")


def explode_page_pairs(tokenized: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per pair occurrence. `once_per_page` is true for exactly one occurrence per pair and page.

    Counting that flag gives the page count without the extra shuffle of a distinct count.
    """
    sorted_pairs = tokenized.select(
        *keep_columns, sort_array(ngrams("tokens", 2)).alias("pairs")
    )
    pairs_with_next = sorted_pairs.selectExpr(
        *keep_columns,
        "inline(arrays_zip(pairs, slice(pairs, 2, size(pairs)))) AS (pair, next)"
    )
    return pairs_with_next.selectExpr(
        *keep_columns, "pair.*", "NOT pair <=> next AS once_per_page"
    )


def to_occurrence_records(tokenized: DataFrame, period_column: str) -> DataFrame:
    """Return one record with a count of 1 per pair occurrence, skipping documents whose period is null."""
    return explode_token_windows(
        tokenized.filter(isnotnull(period_column)), period_column
    ).selectExpr(*PAIR_KEY, period_column, "1L AS occurrences")


def documents_to_ngrams(
    documents: DataFrame, text_column: str = "text", year_column: str = "year"
) -> DataFrame:
    """Count adjacent token pairs per year in documents with a valid year."""
    dated_documents = documents.filter(is_valid_year(year_column)).withColumn(
        "year", col(year_column)
    )
    return yearly_counts(
        to_occurrence_records(tokenize(dated_documents, text_column), "year")
    ).drop("decade")


def pages_to_ngrams(pages: DataFrame) -> DataFrame:
    """Aggregate dated pages into occurrence, page and book counts per pair and year."""
    counts_per_book = (
        explode_page_pairs(tokenize_dated_pages(pages), "year", "book_id")
        .groupBy(*PAIR_KEY, "year", "book_id")
        .agg(
            count("*").alias("occurrences"), count_if("once_per_page").alias("n_pages")
        )
    )
    return counts_per_book.groupBy(*PAIR_KEY, "year").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("n_pages").alias("n_pages"),
        count("*").alias("n_books"),
    )


def mark_non_overlapping(occurrences: DataFrame, is_match: Column) -> DataFrame:
    """Add `marked`, which flags matches that share no token, chosen greedily from left to right on each page.

    In a run of matches at consecutive positions, this marks the first, the third and so on.
    """
    page_window = Window.partitionBy("page_id").orderBy("position")
    position = col("position")
    continues_run = (
        lag(when(is_match, position)).over(page_window).eqNullSafe(position - 1)
    )
    with_run_starts = occurrences.withColumn(
        "run_start", when(is_match & ~continues_run, position)
    )
    offset_in_run = position - F.max("run_start").over(
        page_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_run_starts.withColumn(
        "marked", is_match & (offset_in_run % 2 == 0)
    ).drop("run_start")
