"""Queries for collocations and phrases in book pages."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import gaps, passages, thesaurus, wording
from wordpairs.learning import dating
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.plans.mining import MiningPipeline
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs
from wordpairs.sources.scratch import materialize


def collocation_concordance(spark: SparkSession, tables: str) -> DataFrame:
    """Return up to three example passages per collocation, from pages of the same decade."""
    inputs = QueryInputs(spark, tables)
    return passages.build_concordance(
        inputs.read_texts("book_pages"), inputs.mining().collocations
    )


def tag_page_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Tag each dated page with non-overlapping spans that match its decade's collocations."""
    inputs = QueryInputs(spark, tables)
    return passages.tag_pages(
        inputs.read_texts("book_pages"), inputs.mining().collocations
    )


def book_key_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Return each book's ten most distinctive collocations and the pages they occur on."""
    inputs = QueryInputs(spark, tables)
    return passages.extract_key_phrases(
        inputs.read_texts("book_pages"), inputs.mining().collocations
    )


def gapped_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each decade's skip-bigram collocations within five tokens on a page, with their token distances."""
    inputs = QueryInputs(spark, tables)
    pipeline = MiningPipeline(
        materialize(
            gaps.count_skip_bigrams(inputs.read("book_pages"), inputs.stopwords()),
            "zstd",
        ),
        THRESHOLDS,
    )
    return pipeline.collocations.select(
        *DECADE_PAIR_KEY, "c12", "npmi", "by_distance", "mean_distance"
    )


def suggest_usual_wording(spark: SparkSession, tables: str) -> DataFrame:
    """Find page bigrams unattested in their decade and suggest a collocation that substitutes a similar word."""
    inputs = QueryInputs(spark, tables)
    pages = inputs.read_texts("book_pages")
    pipeline = inputs.mining()
    collocations = materialize(pipeline.collocations.select(*DECADE_PAIR_KEY, "npmi"))
    similar_words = thesaurus.similar_words(collocations)
    return wording.suggest_wording(
        pages, inputs.stopwords(), pipeline.counts, collocations, similar_words
    )


def three_word_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Chain overlapping collocations into candidate trigrams and count their matches in page text."""
    inputs = QueryInputs(spark, tables)
    phrases = passages.chain_collocations(inputs.mining().collocations)
    return passages.with_page_hits(phrases, inputs.read_texts("book_pages"))


def grow_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Extract phrases of up to eight words from pages by iteratively merging strongly associated adjacent tokens."""
    inputs = QueryInputs(spark, tables)
    return passages.grow_phrases(inputs.read_texts("book_pages"), inputs.stopwords())


def date_books(spark: SparkSession, tables: str) -> DataFrame:
    """Use each book's bigrams to predict the decade in which it was written."""
    inputs = QueryInputs(spark, tables)
    return dating.date_books(
        inputs.read_texts("book_pages"),
        dating.fit_decade_language_models(inputs.counts()),
    )
