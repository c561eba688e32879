"""Queries that run the extraction with alternative inputs, text normalization and time periods."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis.comparison import (
    union_corpora,
    count_pooled_pairs,
    find_distinctive_pairs,
)
from wordpairs.functions.words import (
    LETTERS,
    LETTERS_AND_MARKS,
    compose_accents,
    fold_case,
)
from wordpairs.operators import periods
from wordpairs.operators.cleaning import clean_ngrams, normalize_spelling
from wordpairs.operators.counting import clean_pair_counts
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY, PERIOD_SCOPE, Scope
from wordpairs.operators.ranking import top_k_per_decade
from wordpairs.operators.sizing import materialize_small_row_groups, small_tasks
from wordpairs.operators.text import (
    tokenize_dated_pages,
    to_occurrence_records,
    tokenize,
)
from wordpairs.plans.intake import validate_typed_corpus, build_page_corpus
from wordpairs.plans.mining import (
    MiningPipeline,
    build_mining_pipeline,
    top_pairs_per_period,
)
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs
from wordpairs.sources.scratch import materialize, release, scratch_path
from wordpairs.sources.stop_lists import create_stopwords

# The most common English function words, used for datasets that have no stop list.
_BASIC_STOP_WORDS = "a and by for in is it of on that the to was with".split()


def pages_to_bigrams(spark: SparkSession, tables: str) -> DataFrame:
    """Build a yearly bigram corpus from dated book pages and also write it in the counting stage's input format."""
    return build_page_corpus(
        QueryInputs(spark, tables).read_texts("book_pages"),
        scratch_path(spark, "corpus"),
    )


def extract_from_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the top ten collocations per decade directly from page text."""
    inputs = QueryInputs(spark, tables)
    records = to_occurrence_records(
        tokenize_dated_pages(inputs.read_texts("book_pages")), "year"
    )
    top_collocations = top_k_per_decade(
        build_mining_pipeline(records, inputs.stopwords(), THRESHOLDS).collocations
    )
    return top_collocations.select("decade", "rank", *PAIR_KEY, "c12", "npmi")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract collocations per language from undated documents."""
    language_scope = Scope(("lang",))
    documents = QueryInputs(spark, tables).read_texts("documents")
    # Exploding text into bigrams multiplies its size, so a single large row group would exceed task memory.
    texts = materialize_small_row_groups(documents.select("lang", "text").dropna())
    with small_tasks(documents):
        records = to_occurrence_records(tokenize(texts), "lang")
        clean_records = clean_ngrams(
            records, create_stopwords(spark, _BASIC_STOP_WORDS), LETTERS
        )
        counts = materialize(clean_pair_counts(clean_records, language_scope), "zstd")
    release(texts)
    with small_tasks(counts):
        return MiningPipeline(counts, THRESHOLDS, language_scope).collocations.select(
            "lang", *PAIR_KEY, "c12", "npmi"
        )


def case_folded_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract collocations after case folding, so case variants merge and capitalised stop words are removed."""
    inputs = QueryInputs(spark, tables)
    records, stopwords = normalize_spelling(
        inputs.records(), inputs.stopwords(), fold_case
    )
    return build_mining_pipeline(records, stopwords, THRESHOLDS).collocations.select(
        *DECADE_PAIR_KEY, "c12", "npmi"
    )


def any_script_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Extract collocations including accented and non-Latin words, normalized to Unicode NFC."""
    inputs = QueryInputs(spark, tables)
    records, stopwords = normalize_spelling(
        inputs.records(), inputs.stopwords(), compose_accents
    )
    return build_mining_pipeline(
        records, stopwords, THRESHOLDS, LETTERS_AND_MARKS
    ).collocations.select(*DECADE_PAIR_KEY, "c12", "npmi")


def sliding_period_top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten pairs per sliding ten-year window, to capture phrases that span decade boundaries."""
    return top_pairs_per_period(
        periods.with_sliding_periods(QueryInputs(spark, tables).clean_records()),
        PERIOD_SCOPE,
    )


def multi_grain_top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten pairs at year, century and all-time granularity."""
    records = periods.explode_time_grains(QueryInputs(spark, tables).clean_records())
    # Each record is exploded into three rows, so default-sized tasks would hold more pairs than fit in memory.
    with small_tasks(records):
        return materialize(top_pairs_per_period(records, periods.GRAIN_PERIOD))


def _count_pooled_corpora(
    inputs: QueryInputs, quarantine_dir: str | None = None
) -> DataFrame:
    pooled_records = union_corpora(
        inputs.records(),
        validate_typed_corpus(inputs.read("fiction_bigrams"), quarantine_dir),
    )
    return materialize(
        count_pooled_pairs(clean_ngrams(pooled_records, inputs.stopwords()))
    )


def pool_corpora(spark: SparkSession, tables: str) -> DataFrame:
    """Extract collocations from the union of the main and fiction corpora."""
    counts = _count_pooled_corpora(
        QueryInputs(spark, tables), scratch_path(spark, "quarantine")
    )
    return MiningPipeline(counts, THRESHOLDS).collocations.select(
        *DECADE_PAIR_KEY, "c12_main", "c12_fiction", "npmi"
    )


def compare_corpora(spark: SparkSession, tables: str) -> DataFrame:
    """Return the twenty most distinctive pairs per decade for each of the fiction and main corpora."""
    return find_distinctive_pairs(_count_pooled_corpora(QueryInputs(spark, tables)))
