"""Collocation selection using absolute and relative NPMI thresholds."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, try_divide

from wordpairs.functions.measures import meets_threshold
from wordpairs.operators.joins import DECADE_SCOPE, Scope

# Accepted threshold format: ASCII digits with optional sign, decimal point, exponent and surrounding spaces.
DECIMAL_NUMBER = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"

# Scores that cancel out leave a floating-point error whose sign depends on summation order. Treat it as 0.
_CANCELLATION_TOLERANCE = 1e-14


def parse_threshold(text: str) -> float:
    """Read a finite decimal number. Python's other spellings, such as 'nan' or '1_0', are refused."""
    if not re.fullmatch(DECIMAL_NUMBER, text) or not math.isfinite(float(text)):
        raise ValueError(f"A threshold must be a finite decimal number, not {text!r}")
    return float(text)


@dataclass(frozen=True)
class Thresholds:
    """A collocation has a score of at least `min_npmi`, or at least `rel_min_npmi` of its decade's score sum."""

    min_npmi: float
    rel_min_npmi: float

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if not isinstance(value, int | float) or not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value!r}")


def npmi_sum() -> Column:
    """Return the aggregate expression `npmi_sum`, the signed sum of the scores."""
    return expr(
        f"IF(abs(sum(npmi)) <= {_CANCELLATION_TOLERANCE} * sum(abs(npmi)), 0D, sum(npmi)) AS npmi_sum"
    )


def decade_npmi_sums(scores: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Return one row per decade with its `npmi_sum`."""
    return scores.groupBy(scope.key()).agg(npmi_sum())


def with_relative_npmi(scores: DataFrame, scope: Scope = DECADE_SCOPE) -> DataFrame:
    """Add `npmi_sum` and the pair's share of it, `rel_npmi`, which is null if the sum is 0."""
    scores_with_sums = scope.attach(scores, decade_npmi_sums(scores, scope))
    return scores_with_sums.withColumn("rel_npmi", try_divide("npmi", "npmi_sum"))


def effective_rel_npmi() -> Column:
    """Return `rel_npmi` for the relative threshold check, or infinity with the score's sign if the sum is 0."""
    return expr("coalesce(rel_npmi, IF(npmi > 0, double('inf'), double('-inf')))")


def with_threshold_flags(
    scores: DataFrame, thresholds: Thresholds, scope: Scope = DECADE_SCOPE
) -> DataFrame:
    """Add the relative score and the flags `passes_absolute`, `passes_relative` and `selected`."""
    flag_columns = {
        "passes_absolute": meets_threshold("npmi", thresholds.min_npmi),
        "passes_relative": effective_rel_npmi() >= thresholds.rel_min_npmi,
    }
    flagged = with_relative_npmi(scores, scope).withColumns(flag_columns)
    return flagged.withColumn("selected", expr("passes_absolute OR passes_relative"))


def filter_min_npmi(scores: DataFrame, min_npmi: float) -> DataFrame:
    """Keep pairs that meet the absolute threshold."""
    return scores.filter(meets_threshold("npmi", min_npmi))


def filter_rel_npmi(
    scores: DataFrame, rel_min_npmi: float, scope: Scope = DECADE_SCOPE
) -> DataFrame:
    """Keep pairs that meet the relative threshold. Negative scores can qualify when the sum is negative."""
    return (
        with_relative_npmi(scores, scope)
        .filter(effective_rel_npmi() >= rel_min_npmi)
        .select(scores.columns)
    )


def select_collocations(
    scores: DataFrame, thresholds: Thresholds, scope: Scope = DECADE_SCOPE
) -> DataFrame:
    """Keep pairs that meet either threshold."""
    return (
        with_threshold_flags(scores, thresholds, scope)
        .filter("selected")
        .select(scores.columns)
    )
