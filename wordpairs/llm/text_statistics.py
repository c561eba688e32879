"""Text quality statistics, computed as a single column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordpairs.llm.words import WORD_PATTERN, extract_words

REPEAT_WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is used in a loop or pushed into a filter."""
    return transform(F.array(value), body)[0]


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda array: size(array) - size(array_distinct(array)))


def _map_windows(items: Column, function: Callable[[Column, Column], Column]) -> Column:
    starts = sequence(lit(1), size(items) - (REPEAT_WINDOW - 1))
    return transform(
        starts, lambda start: function(F.slice(items, start, REPEAT_WINDOW), start)
    )


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. The input must be sorted by words."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == get(ordered, index - 1).words) | (
            window.words == get(ordered, index + 1).words
        )

    return sort_array(F.filter(ordered, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate windows. A hash check avoids sorting the windows for most texts."""
    windows = _map_windows(
        words,
        lambda ngram, i: struct(concat_ws(" ", ngram).alias("words"), i.alias("start")),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            _count_duplicates(_map_windows(hashes, lambda ngram, _: xxhash64(ngram)))
            == 0,
            0,
        )
        .otherwise(
            let(let(sort_array(windows), _repeated_window_starts), _count_covered_words)
        )
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the whole text. All counts are 0 for a null or empty text.

    - `n_words` and `word_chars`: words, and the code points in them.
    - `n_symbols`: characters in `#*$%&|<>`. `n_capitals`, `n_digits` and `n_exclamations` also count characters.
    - `n_lines` and `n_dup_lines`: lines that contain a word, and those among them that duplicate an earlier line.
    - `n_repeat_words`: words covered by 8-grams that occur more than once, including the first occurrence.
    - `n_distinct_words`: distinct words, compared by 64-bit hash.
    """
    text = coalesce(text, lit(""))

    def build_counts_struct(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words, hashes),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(hashes)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_statistics(words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word)).alias("hashes")
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines")
        return let(
            struct(hashes, lines),
            lambda fields: build_counts_struct(words, fields.hashes, fields.lines),
        )

    return let(extract_words(text), compute_statistics)
