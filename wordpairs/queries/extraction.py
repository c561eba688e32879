"""File-based extraction queries, end to end and per stage. Each query returns the output its job wrote."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.functions.words import HEBREW
from wordpairs.operators.counting import with_decade_total, with_left_count
from wordpairs.plans import stages
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs, export_stage_folder
from wordpairs.sources.corpus import DEFLATE_CODEC, write_sequencefile
from wordpairs.sources.scratch import scratch_path
from wordpairs.sources.stage_text import COUNTS_C1, COUNTS_N, SCORES, read_stage_text


def extract_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full extraction on corpus files and a stop list, and return each decade's ranked collocations."""
    output = scratch_path(spark, "collocations")
    stages.run_extraction(
        spark, QueryInputs(spark, tables).corpus_files(), output, THRESHOLDS
    )
    return stages.read_ranked(spark, output)


def extract_with_builtin_stop_list(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full extraction on a compressed corpus with default options, using Spark's English stop list."""
    corpus_path = scratch_path(spark, "corpus")
    output = scratch_path(spark, "collocations")
    write_sequencefile(
        QueryInputs(spark, tables).read("bigram_lines"), corpus_path, DEFLATE_CODEC
    )
    stages.run_extraction(spark, stages.CorpusInput(corpus_path), output, THRESHOLDS)
    return stages.read_ranked(spark, output)


def extract_hebrew_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full extraction on the Hebrew corpus, using the Hebrew alphabet and stop list."""
    output = scratch_path(spark, "collocations")
    stages.run_extraction(
        spark,
        QueryInputs(spark, tables).corpus_files("hebrew_lines", "heb", HEBREW),
        output,
        THRESHOLDS,
    )
    return stages.read_ranked(spark, output)


def count_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 1: count each clean pair per decade and add the decade's total."""
    output = scratch_path(spark, "counts")
    stages.run_count_stage(spark, QueryInputs(spark, tables).corpus_files(), output)
    return read_stage_text(spark, output, COUNTS_N)


def add_first_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 2: add the per-decade first-word count, `c1`, to the saved pair counts."""
    output = scratch_path(spark, "counts")
    stages.first_word_stage(
        spark,
        export_stage_folder(
            with_decade_total(QueryInputs(spark, tables).counts()), COUNTS_N
        ),
        output,
    )
    return read_stage_text(spark, output, COUNTS_C1)


def score_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 3: prune the saved pairs and compute the normalised pointwise mutual information of the rest."""
    source = export_stage_folder(
        with_left_count(with_decade_total(QueryInputs(spark, tables).counts())),
        COUNTS_C1,
    )
    output = scratch_path(spark, "scores")
    stages.score_stage(spark, source, output)
    return read_stage_text(spark, output, SCORES)


def select_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 4: keep the saved scores that meet the absolute or the relative threshold."""
    output = scratch_path(spark, "collocations")
    stages.select_stage(
        spark,
        export_stage_folder(QueryInputs(spark, tables).scores(), SCORES),
        output,
        THRESHOLDS,
    )
    return read_stage_text(spark, output, SCORES)


def sort_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 5: sort the saved collocations by decade and descending score, and add their line numbers."""
    output = scratch_path(spark, "sorted")
    stages.sort_stage(
        spark,
        export_stage_folder(QueryInputs(spark, tables).mining().collocations, SCORES),
        output,
    )
    return stages.read_numbered(spark, output).select("position", *SCORES.column_types)
