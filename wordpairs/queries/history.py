"""Queries for bigram and word trends over time."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import eras, history
from wordpairs.analysis.turning_points import detect_turning_points
from wordpairs.learning.histories import cluster_profiles, build_lifecycle_profiles
from wordpairs.learning.vectors import build_decade_vectors, trace_semantic_drift
from wordpairs.operators.counting import bigram_counts, yearly_counts
from wordpairs.plans.intake import validate_typed_corpus
from wordpairs.plans.mining import MiningPipeline, build_mining_pipeline
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs
from wordpairs.sources.scratch import materialize


def collocation_lifespans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each collocation's first, peak and last decade, and its longest streak of consecutive decades."""
    return history.compute_lifespans(QueryInputs(spark, tables).mining().collocations)


def rising_and_falling_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the pairs with the ten largest score increases and ten largest decreases per decade."""
    return history.find_top_score_changes(QueryInputs(spark, tables).scores())


def decade_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count the collocations shared by each pair of decades."""
    return history.compute_decade_overlap(
        QueryInputs(spark, tables).mining().collocations
    )


def language_eras(spark: SparkSession, tables: str) -> DataFrame:
    """Segment the corpus into six eras of similar usage, each with its ten most distinctive collocations."""
    pipeline = QueryInputs(spark, tables).mining()
    return eras.language_eras(pipeline.counts, pipeline.collocations)


def collocation_frequency_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each collocation's yearly relative frequency, raw and smoothed over a seven-year window."""
    counts_by_year = materialize(
        yearly_counts(QueryInputs(spark, tables).clean_records())
    )
    return history.compute_frequency_series(
        counts_by_year,
        MiningPipeline(
            materialize(bigram_counts(counts_by_year)), THRESHOLDS
        ).collocations,
    )


def pair_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect years in which a previously seen pair's frequency reached 20 times its trailing ten-year baseline."""
    return history.detect_bursts(
        materialize(yearly_counts(QueryInputs(spark, tables).clean_records()))
    )


def pair_score_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a linear trend to each long-lived pair's score and forecast one decade ahead."""
    return history.fit_score_trends(QueryInputs(spark, tables).scores())


def word_context_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each word's context drift between consecutive decades."""
    return history.compute_context_drift(QueryInputs(spark, tables).scores())


def meaning_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the decade and magnitude of each word's strongest context shift in the newspaper corpus."""
    inputs = QueryInputs(spark, tables)
    records = validate_typed_corpus(inputs.read("newspaper_bigrams"))
    return detect_turning_points(
        build_mining_pipeline(records, inputs.stopwords(), THRESHOLDS).scores
    )


def cluster_pair_histories(spark: SparkSession, tables: str) -> DataFrame:
    """Group long-lived pairs into six clusters by their lifetime frequency profile."""
    return cluster_profiles(
        build_lifecycle_profiles(QueryInputs(spark, tables).counts())
    )


def aligned_decade_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build an embedding per word and decade in a shared vector space, and measure semantic drift."""
    return trace_semantic_drift(
        build_decade_vectors(QueryInputs(spark, tables).mining().scores)
    )
