"""Word filters. A record is clean if both words match the alphabet pattern and neither is a stop word.

Matching is always case-sensitive, so a capitalized stop word is kept. A stop list is a table with a `word` column.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from wordpairs.functions.lines import is_record, record_columns
from wordpairs.functions.words import ENGLISH
from wordpairs.operators.joins import PAIR_KEY, broadcast_if_small
from wordpairs.operators.parsing import has_bad_number, split_lines


def _both_words_alphabetic(alphabet: str) -> Column:
    return concat("w1", lit(" "), "w2").rlike(rf"\A(?:{alphabet}) (?:{alphabet})\z")


def filter_alphabetic(ngrams: DataFrame, alphabet: str = ENGLISH) -> DataFrame:
    """Keep the records in which both words match the alphabet pattern."""
    return ngrams.filter(_both_words_alphabetic(alphabet))


def remove_stopwords(ngrams: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop the records that have a stop word in either position."""
    stop_list = broadcast_if_small(stopwords.selectExpr("word AS stop_word"))
    for word_column in PAIR_KEY:
        ngrams = ngrams.join(stop_list, expr(f"{word_column} = stop_word"), "left_anti")
    return ngrams


def clean_ngrams(
    ngrams: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> DataFrame:
    """Keep the records that pass both the alphabet and stop word filters."""
    return remove_stopwords(filter_alphabetic(ngrams, alphabet), stopwords)


def clean_lines(
    lines: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> DataFrame:
    """Parse raw lines into clean records. One regex match per line validates both the format and the alphabet."""
    return remove_stopwords(
        lines.filter(is_record(alphabet)).withColumns(record_columns()), stopwords
    )


def normalize_spelling(
    ngrams: DataFrame, stopwords: DataFrame, normalize: Callable[[str], Column]
) -> tuple[DataFrame, DataFrame]:
    """Apply the same normalization, such as `fold_case`, to the records and the stop list before cleaning."""
    # A generator prevents the optimizer from inlining the normalization into every downstream filter.
    words = inline(
        array(
            struct(
                [normalize(word_column).alias(word_column) for word_column in PAIR_KEY]
            )
        )
    )
    return ngrams.select(words, *ngrams.drop(*PAIR_KEY).columns), stopwords.select(
        normalize("word").alias("word")
    )


def flag_words(
    ngrams: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> DataFrame:
    """Keep every row and add the flags `w1_listed`, `w2_listed`, `alphabetic` and `clean_words`."""
    stop_list = broadcast_if_small(stopwords.selectExpr("word AS stop_word").distinct())
    for word_column in PAIR_KEY:
        joined = ngrams.join(stop_list, expr(f"{word_column} = stop_word"), "left")
        ngrams = joined.withColumn(
            f"{word_column}_listed", isnotnull("stop_word")
        ).drop("stop_word")
    flagged = ngrams.withColumn("alphabetic", _both_words_alphabetic(alphabet))
    return flagged.withColumn(
        "clean_words", expr("NOT w1_listed AND NOT w2_listed AND alphabetic")
    )


def classify_lines(
    lines: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> DataFrame:
    """Parse and flag every raw line, setting `fate` to its first rejection reason, or 'clean' if there is none."""
    status_sql = """CASE
        WHEN reason IS NOT NULL THEN reason
        WHEN w1_listed OR w2_listed THEN 'stop_word'
        WHEN NOT alphabetic THEN 'not_letters'
        ELSE 'clean'
    END"""
    return flag_words(split_lines(lines), stopwords, alphabet).withColumn(
        "fate", expr(status_sql)
    )


def is_fatal() -> Column:
    """Check whether a `classify_lines` row is rejected only because of an invalid year or count."""
    return has_bad_number() & col("clean_words")
