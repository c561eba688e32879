"""Alternative association measures, and significance testing with false discovery rate control."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from wordpairs.functions import measures
from wordpairs.functions.distributions import chi_square_tail
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.ranking import with_rank
from wordpairs.sources.scratch import materialize


def with_association_measures(pairs: DataFrame) -> DataFrame:
    """Compute the t-score, Dice coefficient and local MI of scored pairs, and rank them by t-score and by Dice."""
    pair_measures = pairs.select(
        *DECADE_PAIR_KEY,
        "npmi",
        measures.t_score().alias("t_score"),
        measures.dice().alias("dice"),
        measures.local_mi().alias("local_mi"),
    )
    ranked_by_t_score = with_rank(
        pair_measures, F.round("t_score", 6), PAIR_KEY, name="t_rank"
    )
    return with_rank(ranked_by_t_score, col("dice"), PAIR_KEY, name="dice_rank")


def find_significant_pairs(
    scores: DataFrame, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return the positively associated pairs that pass a G-test with Benjamini-Hochberg correction per decade.

    The p-value decreases as the statistic grows, so pairs are ranked and filtered by the statistic, which avoids
    the underflow of tiny p-values. Pairs with a p-value above `false_discovery_rate` cannot pass and are not ranked.
    """
    test_stats = materialize(
        scores.select(*DECADE_PAIR_KEY, "c12", "npmi", measures.g_squared().alias("g2"))
    )
    test_counts = test_stats.groupBy("decade").agg(count("*").alias("n_tests"))
    candidates = test_stats.filter(chi_square_tail("g2") <= false_discovery_rate)
    ranked = with_rank(
        candidates.select("decade", "g2", F.hash(*PAIR_KEY).alias("spread")),
        col("g2"),
        ["spread"],
    )
    is_discovery = (
        chi_square_tail("g2") <= expr("rank / n_tests") * false_discovery_rate
    )
    cutoffs = (
        DECADE_SCOPE.attach(ranked, test_counts)
        .groupBy("decade")
        .agg(F.min(when(is_discovery, col("g2"))).alias("cut"))
    )
    return (
        DECADE_SCOPE.attach(test_stats.filter("npmi > 0"), cutoffs)
        .filter("g2 >= cut")
        .drop("cut")
    )
