"""A classifier trained on human reviews to distinguish good collocations from proper names and OCR errors."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wordpairs.analysis.reviews import compute_majority_verdicts
from wordpairs.analysis.spelling import SUSPECT_FLAGS, flag_suspects, with_whole_word
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.sources.scratch import materialize

_FEATURES = [
    # Spelling
    *SUSPECT_FLAGS,
    "w1 RLIKE '^[A-Z]'",
    "w2 RLIKE '^[A-Z]'",
    "1 / least(length(w1), length(w2))",
    # Indicators of a single word split into two tokens
    "whole_count > 0",
    "whole_count > c12",
    # Association strength and dispersion
    "npmi",
    "ln(c12)",
    "ln(c1 / c12)",
    "ln(c2 / c12)",
    "ln(n_years)",
    "ln((n_books + 1) / c12)",
]


def build_collocation_features(
    collocations: DataFrame, counts: DataFrame, words: DataFrame
) -> DataFrame:
    """Build `features` for collocations counted with `dispersion_aggregates`. No feature depends on the labels."""
    enriched = with_whole_word(flag_suspects(collocations, counts), words)
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURES)
    return enriched.selectExpr(*DECADE_PAIR_KEY, f"array({features_sql}) AS features")


def assign_train_test_split(
    pairs: DataFrame, reviews: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Add the `verdict` label and the split `role`: 'train', 'test' or 'unlabelled'.

    A pair's first review determines its split in all decades, which prevents leakage between train and test sets.
    """
    first_reviews = reviews.groupBy(PAIR_KEY).agg(
        F.min("review_id").alias("first_review")
    )
    role_sql = f"IF(verdict IS NULL, 'unlabelled', IF(first_review % {holdout_modulus} = 0, 'test', 'train'))"
    labelled = pairs.join(
        compute_majority_verdicts(reviews).join(first_reviews, PAIR_KEY),
        DECADE_PAIR_KEY,
        "left",
    )
    return labelled.selectExpr(*pairs.columns, "verdict", f"{role_sql} AS role")


def predict_collocation_quality(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict `p_good` for every collocation by logistic regression, or 0.5 if the training set lacks either class."""
    dataset = materialize(assign_train_test_split(features, reviews))
    training = dataset.filter("role = 'train'").select(
        array_to_vector("features").alias("features"),
        expr("double(verdict = 'GOOD') AS label"),
    )
    log_odds = "0D"
    if training.select("label").distinct().count() == 2:
        # With so few features, iteratively reweighted least squares needs a tenth as many passes as gradient methods.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        ).fit(training)
        terms = (
            f"{weight}D * features[{i}]"
            for i, weight in enumerate(model.coefficients.toArray())
        )
        log_odds = " + ".join([f"{model.intercept}D", *terms])
    return dataset.selectExpr(
        *DECADE_PAIR_KEY, "verdict", "role", f"1 / (1 + exp(-({log_odds}))) AS p_good"
    )
