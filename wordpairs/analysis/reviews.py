"""Evaluate scores against human-labelled pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from wordpairs.functions.measures import SCORE_TOLERANCE, round_score
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY, Scope
from wordpairs.operators.ranking import top_k

_STRATUM_SCOPE = Scope(("decade", "band"), bounded=True)


def lookup_pairs(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Left join labelled pairs to their scores. The added columns are null for unscored pairs."""
    score_columns = [
        column for column in scores.columns if column not in labelled.columns
    ]
    return labelled.join(
        scores.select(*DECADE_PAIR_KEY, *score_columns), DECADE_PAIR_KEY, "left"
    ).select(*labelled.columns, *score_columns)


def compute_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the majority `verdict`, GOOD or BAD, per decade and pair, ignoring label case and surrounding spaces."""
    label = col("label")
    vote = when(label.rlike(r"(?i)\A *GOOD *\z"), 1).when(
        label.rlike(r"(?i)\A *BAD *\z"), -1
    )
    margins = (
        reviews.dropna(subset=DECADE_PAIR_KEY)
        .groupBy(DECADE_PAIR_KEY)
        .agg(F.sum(vote).alias("margin"))
    )
    return margins.filter("margin <> 0").selectExpr(
        *DECADE_PAIR_KEY, "IF(margin > 0, 'GOOD', 'BAD') AS verdict"
    )


def compute_precision_recall_curve(
    scores: DataFrame, reviews: DataFrame, step_percent: int = 5
) -> DataFrame:
    """Compute precision and recall at each absolute NPMI cutoff in [0, 1), in a single aggregation."""

    def build_point_sql(percent: int) -> str:
        cutoff_condition = f"npmi >= {percent / 100 - SCORE_TOLERANCE}D"
        good_count, bad_count = (
            f"count_if(verdict = '{verdict}' AND {cutoff_condition})"
            for verdict in ("GOOD", "BAD")
        )
        return f"struct({percent} AS cutoff_percent, {good_count} AS n_good, {bad_count} AS n_bad)"

    points_sql = ", ".join(map(build_point_sql, range(0, 100, step_percent)))
    labelled_scores = compute_majority_verdicts(reviews).join(scores, DECADE_PAIR_KEY)
    curve = labelled_scores.agg(
        expr("count_if(verdict = 'GOOD') AS all_good"),
        expr(f"array({points_sql}) AS points"),
    )
    return curve.selectExpr("inline(points)", "all_good").selectExpr(
        "* EXCEPT (all_good)",
        "try_divide(n_good, n_good + n_bad) AS precision",
        "try_divide(n_good, all_good) AS recall",
    )


def sample_for_review(
    collocations: DataFrame, reviews: DataFrame, per_band: int = 5, seed: int = 0
) -> DataFrame:
    """Sample unreviewed collocations, stratified by decade and score band.

    Pairs are ordered by hash, so the sample is uniform within each stratum and independent of row order.
    """
    score = round_score("npmi")
    band = when(score < 0.7, "low").when(score < 0.9, "middle").otherwise("high")
    reviewed_pairs = reviews.select(DECADE_PAIR_KEY).distinct()
    candidates = collocations.join(
        reviewed_pairs, DECADE_PAIR_KEY, "left_anti"
    ).withColumn("band", band)
    stratum_sizes = candidates.groupBy(_STRATUM_SCOPE.key()).agg(
        count("*").alias("n_candidates")
    )
    sample = top_k(
        candidates,
        _STRATUM_SCOPE.columns,
        [xxhash64(lit(seed), *DECADE_PAIR_KEY), *PAIR_KEY],
        per_band,
        "draw",
    )
    return _STRATUM_SCOPE.attach(sample, stratum_sizes).select(
        "decade", "band", "draw", "n_candidates", *PAIR_KEY, "npmi"
    )
