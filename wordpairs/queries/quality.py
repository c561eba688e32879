"""Queries for collocation quality: noise heuristics and evaluation against human labels."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import reviews, spelling
from wordpairs.analysis.reports import dispersion_aggregates
from wordpairs.learning.classifier import (
    build_collocation_features,
    predict_collocation_quality,
)
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.queries.inputs import QueryInputs


def suspect_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Find collocations that look like repeated words, letter runs, headings or names."""
    pipeline = QueryInputs(spark, tables).mining()
    return spelling.find_suspect_collocations(pipeline.collocations, pipeline.counts)


def split_word_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find collocations that are likely a single word split into two tokens."""
    pipeline = QueryInputs(spark, tables).mining()
    return spelling.find_split_words(pipeline.collocations, pipeline.words)


def misread_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Match rare pairs that are likely single-character OCR errors to the intended collocation."""
    pipeline = QueryInputs(spark, tables).mining()
    return spelling.find_ocr_variants(pipeline.counts, pipeline.collocations)


def case_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return collocations that have multiple case variants, with the most common variant."""
    pipeline = QueryInputs(spark, tables).mining()
    return spelling.group_case_variants(pipeline.counts, pipeline.collocations)


def reviewed_pair_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Join each human review to the pair's score and selection flag."""
    inputs = QueryInputs(spark, tables)
    selection_results = inputs.mining().tested.select(
        *DECADE_PAIR_KEY, "npmi", "selected"
    )
    return reviews.lookup_pairs(selection_results, inputs.read("pair_reviews")).fillna(
        {"selected": False}
    )


def review_precision_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision and recall against human labels at absolute thresholds from 0 to 0.95."""
    inputs = QueryInputs(spark, tables)
    return reviews.compute_precision_recall_curve(
        inputs.scores(), inputs.read("pair_reviews")
    )


def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample five unreviewed collocations per decade and score band."""
    inputs = QueryInputs(spark, tables)
    return reviews.sample_for_review(
        inputs.mining().collocations, inputs.read("pair_reviews")
    )


def classify_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each collocation's probability of being labelled good."""
    inputs = QueryInputs(spark, tables)
    pipeline = inputs.mining(*dispersion_aggregates())
    features = build_collocation_features(
        pipeline.collocations, pipeline.counts, pipeline.words
    )
    return predict_collocation_quality(features, inputs.read("pair_reviews"))
