"""Parse and validate corpus lines of the form `w1 w2<TAB>year<TAB>occurrences[<TAB>pages<TAB>books...]`.

Trailing tabs, and spaces after the second word, are allowed. The first word may be empty.
Every expression reads the column `line`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    rtrim,
    substring_index,
    when,
)

YEAR_FIELD = 2
COUNT_FIELD = 3
BOOKS_FIELD = 5

# Regular expressions for the fields of a line. An 18-digit count always fits in 64 bits.
_PAIR_PATTERN = r"[^ \t]* [^ \t]+ *"
_YEAR_PATTERN = r"[0-9]{1,4}"
_COUNT_PATTERN = r"[0-9]{1,18}"
_ANY_FIELD_PATTERN = r"[^\t]*"
_FIELD_END_PATTERN = r"(?:\t|\z)"


def _starts_with(pattern: str) -> Column:
    return col("line").rlike(rf"\A{pattern}")


def has_three_fields() -> Column:
    """Check whether anything other than tabs follows the second field."""
    return _starts_with(rf"{_ANY_FIELD_PATTERN}\t{_ANY_FIELD_PATTERN}\t+[^\t]")


def has_two_words() -> Column:
    """Check whether the first field is two tokens separated by a single space."""
    return _starts_with(rf"{_PAIR_PATTERN}\t")


def is_record(alphabet: str | None = None) -> Column:
    """Check whether the line has two words (matching `alphabet`, if given), a valid year and a valid count."""
    pair_pattern = rf"(?:{alphabet}) (?:{alphabet}) *" if alphabet else _PAIR_PATTERN
    return _starts_with(
        rf"{pair_pattern}\t{_YEAR_PATTERN}\t{_COUNT_PATTERN}{_FIELD_END_PATTERN}"
    )


def rejection_reason() -> Column:
    """Return the first validation rule that the line fails, or null for a valid record."""
    return (
        when(is_record(), None)
        .when(isnull("line"), "null_line")
        .when(~has_three_fields(), "few_fields")
        .when(~has_two_words(), "not_two_words")
        .when(_starts_with(rf"{_PAIR_PATTERN}\t{_YEAR_PATTERN}\t"), "bad_count")
        .otherwise("bad_year")
    )


def field(position: int) -> Column:
    """Extract the field at the 1-based `position`. The line must have at least that many fields."""
    return substring_index(substring_index("line", "\t", position), "\t", -1)


def record_columns() -> dict[str, Column]:
    """Return the typed columns of a record. Malformed lines never raise, but their values are undefined."""
    return {
        "w1": substring_index("line", " ", 1),
        "w2": substring_index(rtrim(substring_index("line", "\t", 1)), " ", -1),
        "year": field(YEAR_FIELD).try_cast("int"),
        "occurrences": field(COUNT_FIELD).try_cast("bigint"),
    }


def book_count() -> Column:
    """Extract the optional book count, defaulting to 0 if it is missing or malformed."""
    pattern = rf"\A(?:{_ANY_FIELD_PATTERN}\t){{{BOOKS_FIELD - 1}}}({_COUNT_PATTERN}){_FIELD_END_PATTERN}"
    return concat(lit("0"), regexp_extract("line", pattern, 1)).cast("bigint")
