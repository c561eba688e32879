"""Queries for word relationships: similarity, connected components, centrality, embeddings and classes."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import interchangeable, network, thesaurus
from wordpairs.learning import vectors
from wordpairs.learning.next_words import predict_top_followers
from wordpairs.learning.word_classes import (
    score_class_patterns,
    induce_classes,
    with_class_patterns,
)
from wordpairs.operators.cleaning import filter_alphabetic
from wordpairs.operators.counting import bigram_counts
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.plans.mining import score_partial_counts
from wordpairs.queries.inputs import QueryInputs
from wordpairs.sources.scratch import materialize


def similar_words(spark: SparkSession, tables: str) -> DataFrame:
    """Build a thesaurus per decade: each word's five nearest neighbours by context similarity."""
    collocations = QueryInputs(spark, tables).mining().collocations
    return thesaurus.similar_words(
        materialize(collocations.select(*DECADE_PAIR_KEY, "npmi"))
    )


def approx_interchangeable_words(spark: SparkSession, tables: str) -> DataFrame:
    """Find words across the vocabulary that share at least half of their next words. May miss a few matches."""
    return interchangeable.find_approx_interchangeable_words(
        materialize(QueryInputs(spark, tables).all_time_counts())
    )


def predict_next_words(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the top three next words per word and decade with a smoothed model, including stop words."""
    records = filter_alphabetic(
        QueryInputs(spark, tables).records().filter("occurrences > 0")
    )
    return predict_top_followers(materialize(bigram_counts(records)))


def collocation_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group words into the connected components of each decade's collocation graph."""
    return network.find_word_families(QueryInputs(spark, tables).mining().collocations)


def word_centrality(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each word's PageRank in its decade's graph of positively associated pairs."""
    return network.compute_word_centrality(QueryInputs(spark, tables).mining().scores)


def word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Learn a 16-dimensional embedding per word from the positive scores."""
    return vectors.build_word_vectors(
        score_partial_counts(QueryInputs(spark, tables).counts())
    )


def word_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's induced class and the top collocation patterns that start with that class."""
    pair_counts = materialize(QueryInputs(spark, tables).all_time_counts())
    classes = induce_classes(pair_counts)
    return with_class_patterns(classes, score_class_patterns(pair_counts, classes))


def word_class_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Return the collocation score of each pair of induced word classes, with example words."""
    pair_counts = materialize(QueryInputs(spark, tables).all_time_counts())
    return score_class_patterns(pair_counts, induce_classes(pair_counts))
