"""A next-word model per decade, with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, greatest, lit

from wordpairs.operators.counting import word_counts
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY
from wordpairs.operators.ranking import top_k
from wordpairs.sources.scratch import materialize

DISCOUNT = Fraction(3, 4)


def predict_top_followers(
    counts: DataFrame, k: int = 3, discount: Fraction = DISCOUNT
) -> DataFrame:
    """Predict each first word's `k` most likely next words, including unseen ones, from materialized positive pair counts.

    Each observed count is reduced by `discount`, and the freed mass is redistributed over all second words by
    continuation count (the number of distinct preceding words). Unseen next words therefore rank in the same order
    after every word, so the only extra candidates are the decade's top `k` words by continuation count.
    Ranking uses exact arithmetic.
    """
    word_stats = materialize(word_counts(counts))
    first_words = word_stats.filter("n_followers > 0").selectExpr(
        "decade", "word AS w1", "c1", "n_followers"
    )
    second_words = word_stats.filter("n_leaders > 0").selectExpr(
        "decade", "word AS w2", "n_leaders"
    )
    top_continuations = top_k(second_words, ["decade"], [desc("n_leaders"), "w2"], k)
    # Safe to broadcast: there are at most `k` rows per decade.
    backoff_pairs = first_words.join(broadcast(top_continuations), "decade").selectExpr(
        *DECADE_PAIR_KEY, "0L AS c12"
    )
    candidates = (
        counts.select(backoff_pairs.columns)
        .union(backoff_pairs)
        .groupBy(DECADE_PAIR_KEY)
        .agg(F.max("c12").alias("c12"))
    )

    pairs_per_decade = first_words.groupBy("decade").agg(
        F.sum("n_followers").alias("n_pairs")
    )
    enriched = DECADE_SCOPE.attach(
        candidates.join(first_words, ["decade", "w1"]).join(
            second_words, ["decade", "w2"]
        ),
        pairs_per_decade,
    )
    c12, n_pairs, n_followers = (
        col(name).cast("decimal(19, 0)") for name in ("c12", "n_pairs", "n_followers")
    )
    discounted_count = greatest(c12 * discount.denominator - discount.numerator, lit(0))
    scored = enriched.withColumn(
        "mass",
        discounted_count * n_pairs
        + n_followers * col("n_leaders") * discount.numerator,
    )
    top_followers = top_k(scored, ["decade", "w1"], [desc("mass"), "w2"], k)
    probability_sql = (
        f"double(mass) / {discount.denominator} / n_pairs / c1 AS probability"
    )
    return top_followers.selectExpr(
        "decade", "w1", "rank", "w2", "c12", probability_sql
    )
