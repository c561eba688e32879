"""Pruning and scoring of pairs with the columns `c12`, `n`, `c1` and `c2`.

Pruning runs after the totals are computed, because pruned pairs still count towards them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from wordpairs.functions import measures


def with_pmi(stats: DataFrame) -> DataFrame:
    """Add `pmi`, the pointwise mutual information."""
    return stats.withColumn("pmi", measures.pmi())


def with_probability(stats: DataFrame) -> DataFrame:
    """Add `p`, the pair's relative frequency in its decade."""
    return stats.withColumn("p", measures.probability())


def with_npmi(stats: DataFrame) -> DataFrame:
    """Add `npmi`, the normalised pointwise mutual information."""
    return stats.withColumn("npmi", measures.npmi())


def drop_singletons(stats: DataFrame) -> DataFrame:
    """Drop pairs that occur exactly once, since their scores would be noise."""
    return stats.filter("c12 <> 1")


def drop_exclusive_pairs(stats: DataFrame) -> DataFrame:
    """Drop pairs whose words occur only with each other. They would all score 1."""
    return stats.filter(~measures.is_exclusive())


def drop_degenerate(stats: DataFrame) -> DataFrame:
    """Drop pairs whose score is undefined or exactly 0. Negative scores are kept."""
    return stats.filter(expr("c12 > 0 AND c12 < n") & ~measures.is_independent())


def score_pairs(stats: DataFrame) -> DataFrame:
    """Prune uninformative pairs and add `npmi` to the rest."""
    return with_npmi(drop_degenerate(drop_exclusive_pairs(drop_singletons(stats))))


def pruning_outcome() -> Column:
    """Return the name of the first pruning rule that drops a pair, or 'scored' if none applies."""
    return (
        when(expr("c12 = 0"), "zero")
        .when(expr("c12 = 1"), "singleton")
        .when(measures.is_exclusive(), "exclusive")
        .when(measures.is_independent(), "independent")
        .otherwise("scored")
    )


def explain_pairs(stats: DataFrame) -> DataFrame:
    """Add `p`, `pmi`, `npmi` and the pruning outcome (`fate`) without dropping any pairs."""
    return with_npmi(with_pmi(with_probability(stats))).withColumn(
        "fate", pruning_outcome()
    )
