"""Association measures for word pairs.

The measures read four count columns: `c12` (the pair), `c1` (its first word in first position), `c2` (its
second word in second position) and `n` (all pairs). Products of counts can overflow 64 bits, so they are
computed as doubles, with a fallback to exact decimals on the few rows where double precision is insufficient.

PMI is from Church and Hanks (1990), NPMI from Bouma (2009) and G-squared from Dunning (1993).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

SCORE_DECIMALS = 9
SCORE_TOLERANCE = 1e-12


def _product_difference_sql(a: str, b: str, c: str, d: str) -> str:
    """Build SQL for the exact value of a*b - c*d."""
    a, b, c, d = (f"CAST({count} AS DECIMAL(19, 0))" for count in (a, b, c, d))
    return f"({a} * {b} - {c} * {d})"


def _nearly_equal_sql(a: str, b: str, c: str, d: str) -> str:
    """Build SQL that checks whether a*b and c*d are so close that their ratio loses precision as a double."""
    return f"abs(double({a}) * ({b}) - double({c}) * ({d})) <= 1e-3 * ({c}) * ({d})"


def _log_ratio_sql(a: str, b: str, c: str, d: str) -> str:
    """Build SQL for ln(a*b / (c*d)), with the correct sign even for nearly equal products. Null if a is 0."""
    return f"""CASE
        WHEN {a} = 0 THEN NULL
        WHEN {_nearly_equal_sql(a, b, c, d)} THEN log1p(double({_product_difference_sql(a, b, c, d)}) / (double({c}) * ({d})))
        ELSE ln(double({a}) * ({b}) / (double({c}) * ({d})))
    END"""


_COUNT_COLUMNS = ("c12", "n", "c1", "c2")
_PMI_SQL = _log_ratio_sql(*_COUNT_COLUMNS)


def is_exclusive() -> Column:
    """Check whether the two words occur only with each other."""
    return expr("c12 = c1 AND c12 = c2")


def is_independent() -> Column:
    """Check whether the pair's count exactly equals its expected count under independence."""
    return expr(
        f"IF({_nearly_equal_sql(*_COUNT_COLUMNS)}, {_product_difference_sql(*_COUNT_COLUMNS)} = 0, false)"
    )


def probability() -> Column:
    """Return the pair's relative frequency, or null if the total count is 0."""
    return try_divide("c12", "n")


def pmi() -> Column:
    """Return pointwise mutual information in nats, or null if the pair count is 0."""
    return expr(_PMI_SQL)


def npmi() -> Column:
    """Return PMI normalized to [-1, 1], or null if the pair count is 0 or equals the total."""
    return expr(
        f"IF(c12 > 0 AND c12 < n, least(1D, {_PMI_SQL} / log1p((n - c12) / c12)), NULL)"
    )


def t_score() -> Column:
    """Return the observed minus the expected count, in standard deviations."""
    return expr(f"double({_product_difference_sql(*_COUNT_COLUMNS)}) / n / sqrt(c12)")


def dice() -> Column:
    """Return the Dice coefficient, the harmonic mean of `c12 / c1` and `c12 / c2`."""
    return expr("2D * c12 / (double(c1) + c2)")


def local_mi() -> Column:
    """Return PMI weighted by the pair's count."""
    return expr(f"c12 * {_PMI_SQL}")


def g_squared() -> Column:
    """Return the log-likelihood ratio statistic of the pair's 2x2 contingency table."""
    cells = [
        ("c12", "c1", "c2"),
        ("c1 - c12", "c1", "n - c2"),
        ("c2 - c12", "n - c1", "c2"),
        ("n - c1 - c2 + c12", "n - c1", "n - c2"),
    ]
    terms = [
        f"coalesce(({observed}) * {_log_ratio_sql(observed, 'n', row_total, col_total)}, 0D)"
        for observed, row_total, col_total in cells
    ]
    return expr(f"greatest(0D, 2 * ({' + '.join(terms)}))")


def round_score(score: Column | str) -> Column:
    """Round a score so that floating-point noise does not affect sort order."""
    return F.round(score, SCORE_DECIMALS)


def meets_threshold(score: str, threshold: Column | float) -> Column:
    """Check whether a score is at least the threshold, within floating-point tolerance."""
    return col(score) >= threshold - SCORE_TOLERANCE
