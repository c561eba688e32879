"""Assign records to periods other than decades. Each record produces one row per period it falls in."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, inline, lit, struct

from wordpairs.functions.periods import MAX_YEAR, decade, period_start
from wordpairs.operators.joins import Scope

GRAIN_PERIOD = Scope(("grain", "period_start"), bounded=True)
DECADE_HALF = Scope(("decade", "odd_years"), bounded=True)

_GRAIN_YEARS = {"year": 1, "century": 100, "all": MAX_YEAR + 1}


def with_sliding_periods(
    ngrams: DataFrame, step: int = 5, steps_per_period: int = 2
) -> DataFrame:
    """Add `period_start` for sliding windows that start at each multiple of `step` and span `steps_per_period` steps."""
    starts = [period_start(step) - step * offset for offset in range(steps_per_period)]
    return ngrams.withColumn("period_start", explode(array(starts)))


def explode_time_grains(ngrams: DataFrame) -> DataFrame:
    """Explode each record into year, century and all-time rows, identified by `grain` and `period_start`."""
    grains = [
        struct(lit(grain).alias("grain"), period_start(years).alias("period_start"))
        for grain, years in _GRAIN_YEARS.items()
    ]
    return ngrams.select("*", inline(array(grains)))


def with_decade_halves(ngrams: DataFrame) -> DataFrame:
    """Add `decade` and `odd_years`, which splits a decade into two disjoint samples of books from the same period."""
    return ngrams.withColumns({"decade": decade(), "odd_years": expr("year % 2 = 1")})
