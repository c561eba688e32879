"""The chi-square distribution, which Spark SQL lacks, built from native expressions that support whole-stage codegen."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# With this many terms, each expansion is accurate to about 13 digits on its side of the cutoff.
_NUM_TERMS = 28
_SERIES_CUTOFF = 6.0


def chi_square_tail(statistic: str) -> Column:
    """Return the upper-tail probability for one degree of freedom, the incomplete gamma function Q(1/2, statistic/2).

    Uses the power series for small statistics and Legendre's continued fraction for large ones.
    """
    x = f"({statistic} * 0.5D)"
    series, fraction = "1D", "0D"
    for i in range(_NUM_TERMS, 0, -1):
        series = f"(1D + {x} * {1 / (i + 0.5)}D * {series})"
        fraction = f"({i * (i - 0.5)}D / ({x} + {2 * i + 0.5}D - {fraction}))"
    prefactor = f"exp(-{x}) * sqrt({x} * {1 / math.pi}D)"
    return expr(
        f"IF({statistic} < {_SERIES_CUTOFF}D, 1 - 2 * {prefactor} * {series}, {prefactor} / ({x} + 0.5D - {fraction}))"
    )
