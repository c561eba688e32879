"""Calendar periods. Years have at most four digits, which bounds the size of every per-year or per-decade table."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_YEAR = 9999


def is_valid_year(year_col: str = "year") -> Column:
    """Check whether the year is in the range that the corpus supports."""
    return expr(f"{year_col} BETWEEN 0 AND {MAX_YEAR}")


def period_start(length: int, year_col: str = "year") -> Column:
    """Return the first year of the `length`-year period containing the year."""
    return expr(f"{year_col} - pmod({year_col}, {length})")


def decade(year_col: str = "year") -> Column:
    """Round the year down to the start of its decade."""
    return period_start(10, year_col)
