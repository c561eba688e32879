"""Alphabet patterns, text normalization and tokenization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    java_method,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

# An alphabet is a regular expression that a whole word must match. It never matches whitespace.
ENGLISH = "[a-zA-Z]+"
HEBREW = r"[\u05d0-\u05ea]+"
LETTERS = r"\p{L}+"
LETTERS_AND_MARKS = r"\p{L}[\p{L}\p{M}]*"

ALPHABETS = {
    "english": ENGLISH,
    "hebrew": HEBREW,
    "letters": LETTERS,
    "letters-and-marks": LETTERS_AND_MARKS,
}

# A run of letters, marks and numbers, or any other single character except ASCII whitespace.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"


def is_word(word: str, alphabet: str = ENGLISH) -> Column:
    """Check whether the entire value matches the alphabet pattern."""
    return col(word).rlike(rf"\A(?:{alphabet})\z")


def fold_case(word: str) -> Column:
    """Lowercase ASCII letters only. Unlike `lower`, this never maps a non-ASCII character to an ASCII letter."""
    return translate(word, ascii_uppercase, ascii_lowercase)


def compose_accents(word: str) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU library, which keeps processing in the JVM."""
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), word, lit(False)
    )
    return when(octet_length(word) > F.length(word), composed).otherwise(col(word))


def tokens(text_col: str) -> Column:
    """Tokenize text. Punctuation marks are tokens too, so the words on either side are not adjacent."""
    return regexp_extract_all(text_col, lit(_TOKEN_PATTERN), 0)


def ngrams(array_col: str, length: int) -> Column:
    """Return an array's n-grams of the given `length`, as structs with the fields `w1`, `w2`, ..."""
    ngram_count = f"greatest(size({array_col}) - {length - 1}, 0)"
    slices = [
        expr(f"slice({array_col}, {start}, {ngram_count})").alias(f"w{start}")
        for start in range(1, length + 1)
    ]
    return arrays_zip(*slices)
