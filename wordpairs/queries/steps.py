"""Queries that run individual extraction steps on the full corpus so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import reports, reviews
from wordpairs.operators import (
    cleaning,
    counting,
    parsing,
    ranking,
    scoring,
    selection,
    text,
)
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.plans import mining
from wordpairs.queries.inputs import (
    THRESHOLDS,
    QueryInputs,
    export_stage_folder,
    export_text_files,
)
from wordpairs.sources import corpus, stage_text, stop_lists


def parse_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Return the two words, year and count of every parseable line."""
    return (
        QueryInputs(spark, tables).records().select("w1", "w2", "year", "occurrences")
    )


def _load_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return QueryInputs(spark, tables).mining().statistics


def _load_scores(spark: SparkSession, tables: str) -> DataFrame:
    return QueryInputs(spark, tables).mining().scores.select(*DECADE_PAIR_KEY, "npmi")


def scan_sequencefile(spark: SparkSession, tables: str) -> DataFrame:
    """Read the corpus lines from SequenceFiles."""
    return corpus.scan_sequencefile(
        spark, QueryInputs(spark, tables).corpus_files().path
    )


def scan_text(spark: SparkSession, tables: str) -> DataFrame:
    """Read the corpus lines from text files."""
    return corpus.scan_text(
        spark, export_text_files(QueryInputs(spark, tables).read("bigram_lines"))
    )


def load_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Load the English stop list from a text file."""
    return stop_lists.load_stopwords(
        spark, export_text_files(QueryInputs(spark, tables).stop_lines("eng"))
    )


def write_stage_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write pair counts in the scoring stage's input format and return the lines."""
    return corpus.scan_text(
        spark,
        export_stage_folder(_load_statistics(spark, tables), stage_text.COUNTS_C1),
    )


def read_stage_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write the scores in their stage text format and read them back."""
    scores_dir = export_stage_folder(
        QueryInputs(spark, tables).scores(), stage_text.SCORES
    )
    return stage_text.read_stage_text(spark, scores_dir, stage_text.SCORES)


def documents_to_ngrams(spark: SparkSession, tables: str) -> DataFrame:
    """Count the bigrams in dated pages per year."""
    return text.documents_to_ngrams(QueryInputs(spark, tables).read_texts("book_pages"))


def filter_well_formed(spark: SparkSession, tables: str) -> DataFrame:
    """Keep lines with at least three fields and exactly two words."""
    return parsing.filter_well_formed(
        QueryInputs(spark, tables).read("bigram_lines").select("line")
    )


def filter_alphabetic(spark: SparkSession, tables: str) -> DataFrame:
    """Keep records whose words contain only ASCII letters."""
    return cleaning.filter_alphabetic(parse_ngrams(spark, tables))


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Drop records that contain a stop word."""
    return cleaning.remove_stopwords(
        parse_ngrams(spark, tables), QueryInputs(spark, tables).stopwords()
    )


def with_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Add a decade column to the records."""
    return counting.with_decade(parse_ngrams(spark, tables))


def bigram_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each cleaned pair's occurrences per decade."""
    return counting.bigram_counts(QueryInputs(spark, tables).clean_records())


def decade_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the counts of all cleaned pairs per decade."""
    return counting.decade_totals(bigram_counts(spark, tables))


def left_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each word's occurrences in first position per decade."""
    return counting.left_counts(bigram_counts(spark, tables))


def right_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count each word's occurrences in second position per decade."""
    return counting.right_counts(bigram_counts(spark, tables))


def with_decade_total(spark: SparkSession, tables: str) -> DataFrame:
    """Add the decade total to the pair counts."""
    return counting.with_decade_total(QueryInputs(spark, tables).counts())


def with_left_count(spark: SparkSession, tables: str) -> DataFrame:
    """Add the first word's marginal count to the pair counts."""
    return counting.with_left_count(QueryInputs(spark, tables).counts())


def with_right_count(spark: SparkSession, tables: str) -> DataFrame:
    """Add the second word's marginal count to the pair counts."""
    return counting.with_right_count(QueryInputs(spark, tables).counts())


def drop_singletons(spark: SparkSession, tables: str) -> DataFrame:
    """Drop pairs that occur exactly once."""
    return scoring.drop_singletons(_load_statistics(spark, tables))


def drop_exclusive_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Drop pairs whose words occur only with each other."""
    return scoring.drop_exclusive_pairs(_load_statistics(spark, tables))


def drop_degenerate(spark: SparkSession, tables: str) -> DataFrame:
    """Drop pairs whose score is undefined or zero."""
    return scoring.drop_degenerate(_load_statistics(spark, tables))


def with_pmi(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's pointwise mutual information (PMI)."""
    return scoring.with_pmi(_load_statistics(spark, tables)).select(
        *DECADE_PAIR_KEY, "pmi"
    )


def with_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's probability within its decade."""
    return scoring.with_probability(with_decade_total(spark, tables)).select(
        *DECADE_PAIR_KEY, "p"
    )


def with_npmi(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each pair's NPMI before pruning."""
    return scoring.with_npmi(_load_statistics(spark, tables)).select(
        *DECADE_PAIR_KEY, "npmi"
    )


def decade_npmi_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the signed sum of NPMI scores per decade."""
    return selection.decade_npmi_sums(QueryInputs(spark, tables).scores())


def with_relative_npmi(spark: SparkSession, tables: str) -> DataFrame:
    """Add the decade's NPMI sum and each score's fraction of that sum."""
    return selection.with_relative_npmi(_load_scores(spark, tables))


def filter_min_npmi(spark: SparkSession, tables: str) -> DataFrame:
    """Keep pairs that pass the absolute NPMI threshold."""
    return selection.filter_min_npmi(
        QueryInputs(spark, tables).scores(), THRESHOLDS.min_npmi
    ).select(*DECADE_PAIR_KEY, "npmi")


def filter_rel_npmi(spark: SparkSession, tables: str) -> DataFrame:
    """Keep pairs that pass the relative NPMI threshold."""
    return selection.filter_rel_npmi(
        _load_scores(spark, tables), THRESHOLDS.rel_min_npmi
    )


def top_k_per_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten collocations per decade."""
    top_collocations = ranking.top_k_per_decade(
        QueryInputs(spark, tables).mining().collocations
    )
    return top_collocations.select("decade", "rank", "w1", "w2", "npmi")


def extract_hebrew(spark: SparkSession, tables: str) -> DataFrame:
    """Extract collocations directly from the Hebrew corpus table, without intermediate stage files."""
    inputs = QueryInputs(spark, tables)
    return mining.extract_hebrew(
        inputs.records("hebrew_lines"), inputs.stopwords("heb"), THRESHOLDS
    )


def format_report(spark: SparkSession, tables: str) -> DataFrame:
    """Format the top ten collocations per decade as lines of text."""
    return reports.format_report(top_k_per_decade(spark, tables))


def lookup_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the scores of human-labelled pairs."""
    inputs = QueryInputs(spark, tables)
    return reviews.lookup_pairs(inputs.scores(), inputs.read("pair_reviews")).select(
        "label", *DECADE_PAIR_KEY, "npmi"
    )
