"""Parse raw corpus lines into typed records with `w1`, `w2`, `year` and `occurrences`."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    assert_true,
    concat,
    explode,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from wordpairs.functions import lines as layout


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Keep the lines with at least three fields and exactly two words, without validating the numeric fields."""
    return lines.filter(layout.has_two_words() & layout.has_three_fields())


def split_lines(lines: DataFrame) -> DataFrame:
    """Keep every line and add its record columns and rejection `reason`. Rejected lines get a null `year`."""
    # A generator prevents the optimizer from inlining the regex checks into every downstream filter.
    validated = lines.withColumn("reason", explode(array(layout.rejection_reason())))
    columns = layout.record_columns()
    # A rejected line's year can be any integer, which could overflow in period calculations.
    return validated.withColumns(
        columns | {"year": when(isnull("reason"), columns["year"])}
    )


def has_bad_number() -> Column:
    """Check whether a `split_lines` row is well formed but has an invalid year or count."""
    return expr("reason <=> 'bad_year' OR reason <=> 'bad_count'")


def fail_on_invalid(
    parsed: DataFrame, is_invalid: Column, context_columns: list[str]
) -> DataFrame:
    """Pass `split_lines` rows through, failing the job on the first invalid row and reporting its `context_columns`."""
    error_message = concat(
        lit("Unreadable record ("),
        "reason",
        lit("): "),
        to_json(struct(*context_columns)),
    )
    return parsed.filter(isnull(assert_true(~is_invalid, error_message)))


def parse_ngrams(
    lines: DataFrame, on_error: Literal["fail", "drop"] = "fail"
) -> DataFrame:
    """Add the record columns to valid lines, without deduplicating rows or normalizing words.

    Malformed lines are skipped. `on_error` controls whether an invalid year or count fails the job or drops the line.
    """
    if on_error == "drop":
        return lines.filter(layout.is_record()).withColumns(layout.record_columns())
    if on_error == "fail":
        return (
            fail_on_invalid(split_lines(lines), has_bad_number(), lines.columns)
            .filter("reason IS NULL")
            .drop("reason")
        )
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
