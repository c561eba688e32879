"""Estimate when a book was written from its word pairs (de Jong, Rode and Hiemstra, 2005)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, log1p, struct, when

from wordpairs.functions.measures import round_score
from wordpairs.functions.periods import decade, is_valid_year
from wordpairs.operators.counting import decade_totals
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.text import explode_token_windows, tokenize
from wordpairs.sources.scratch import materialize


def fit_decade_language_models(
    counts: DataFrame, decade_weight: float = 0.99
) -> DataFrame:
    """Compute each pair's `evidence` for every decade it occurs in, from materialized counts.

    Each decade's language model interpolates its own pair frequencies, weighted by `decade_weight`, with those of the
    whole corpus. Evidence is the pair's log-likelihood ratio under that model versus a decade where it is unseen.
    """
    totals = materialize(decade_totals(counts))
    corpus_size = totals.agg(F.sum(col("n").cast("double"))).first()[0] or 0.0
    observed_pairs = DECADE_SCOPE.attach(
        counts.filter("c12 > 0").select(*DECADE_PAIR_KEY, "c12"), totals
    )
    pair_window = Window.partitionBy(PAIR_KEY)
    lift = expr("c12 / n") * corpus_size / F.sum("c12").over(pair_window)
    return observed_pairs.select(
        *DECADE_PAIR_KEY,
        log1p(lift * decade_weight / (1 - decade_weight)).alias("evidence"),
        (col("decade") == F.min("decade").over(pair_window)).alias("once_per_pair"),
    )


def date_books(pages: DataFrame, language_models: DataFrame) -> DataFrame:
    """Return each book's catalog decade and its most likely decade under the models from `fit_decade_language_models`.

    Pairs are deduplicated per book so that a repeated phrase cannot dominate. The prediction does not use `year`.
    """
    book_pairs = (
        explode_token_windows(tokenize(pages), "book_id")
        .select("book_id", *PAIR_KEY)
        .distinct()
    )
    # Materialize the models to keep their window out of the join stage, so partitions skewed by common pairs can be split.
    decade_scores = (
        book_pairs.join(materialize(language_models), PAIR_KEY)
        .groupBy("book_id", "decade")
        .agg(
            F.sum("evidence").alias("evidence"),
            count_if("once_per_pair").alias("n_known"),
        )
    )
    predictions = decade_scores.groupBy("book_id").agg(
        F.sum("n_known").alias("n_known"),
        F.max(struct(round_score("evidence"), "decade")).alias("best"),
    )
    catalog = pages.groupBy("book_id").agg(
        F.min(when(is_valid_year(), decade())).alias("catalog_decade")
    )
    return catalog.join(predictions, "book_id", "left").selectExpr(
        "book_id",
        "coalesce(n_known, 0) AS n_known",
        "catalog_decade",
        "best.decade AS predicted_decade",
    )
