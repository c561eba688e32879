"""Cluster pairs by their frequency trend over time, such as rising, declining or transient."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from wordpairs.operators.counting import with_decade_total
from wordpairs.operators.joins import PAIR_KEY
from wordpairs.sources.scratch import materialize


def build_lifecycle_profiles(
    counts: DataFrame, n_phases: int = 5, min_decades: int = 5
) -> DataFrame:
    """Build a `profile` for each pair seen in at least `min_decades` decades.

    The profile is the distribution of the pair's relative frequency over `n_phases` equal intervals of its lifetime.
    """
    pair_window = Window.partitionBy(PAIR_KEY)
    with_decade_range = with_decade_total(counts.filter("c12 > 0")).withColumns(
        {
            "born": F.min("decade").over(pair_window),
            "last_seen": F.max("decade").over(pair_window),
        }
    )
    frequencies = with_decade_range.selectExpr(
        *PAIR_KEY,
        "c12 / n AS share",
        f"{n_phases} * (decade - born) DIV (last_seen - born + 10) AS phase",
    )
    profile_sql = ", ".join(
        f"sum(IF(phase = {phase}, share, 0)) / sum(share)" for phase in range(n_phases)
    )
    profiles = frequencies.groupBy(PAIR_KEY).agg(
        count("*").alias("n_decades"), expr(f"array({profile_sql}) AS profile")
    )
    return profiles.filter(col("n_decades") >= min_decades).drop("n_decades")


def cluster_profiles(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Run k-means on all profiles and add a `cluster` column with values from 0 to `k` - 1."""
    profiles = materialize(profiles)
    if profiles.select("profile").distinct().offset(1).isEmpty():
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    # Lloyd's algorithm always converges, so the tolerance is the only stopping criterion.
    model = KMeans(
        predictionCol="cluster", k=k, seed=seed, maxIter=2**31 - 1, tol=1e-3
    ).fit(points)
    return model.transform(points).drop("features")
