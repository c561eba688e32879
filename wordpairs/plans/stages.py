"""File-based extraction, as a single job or as five standalone stages that each write a folder of text files.

No job overwrites its output folder, and a folder is marked complete only after its last row is written.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import classify_lines, is_fatal
from wordpairs.operators.counting import (
    with_decade,
    with_decade_total,
    with_left_count,
    with_right_count,
)
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, Scope
from wordpairs.operators.parsing import fail_on_invalid
from wordpairs.operators.ranking import with_row_number, sort_collocations
from wordpairs.operators.scoring import score_pairs
from wordpairs.operators.selection import Thresholds, select_collocations
from wordpairs.plans.mining import MiningPipeline
from wordpairs.sources.corpus import CORPUS_READERS
from wordpairs.sources.filesystem import require_absent
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stage_text import (
    COUNTS_C1,
    COUNTS_N,
    SCORES,
    read_stage_text,
    write_stage_text,
)
from wordpairs.sources.stop_lists import BUILT_IN_ENGLISH, load_stopwords

# Spark and Hadoop skip names that start with an underscore when reading the parent folder.
REJECTED_FOLDER = "_rejected"


@dataclass(frozen=True)
class CorpusInput:
    """The location, format and cleaning options of a corpus.

    With `strict`, the job fails on an unparseable number in a line that would otherwise be counted.
    """

    path: str
    stop_list: str = BUILT_IN_ENGLISH
    format: str = "sequencefile"
    alphabet: str = ENGLISH
    strict: bool = False


def _count_corpus(
    spark: SparkSession, corpus: CorpusInput, output: str
) -> tuple[DataFrame, int]:
    """Count the clean pairs and quarantine unparseable lines under `output`, in a single scan."""
    require_absent(spark, output)
    lines = CORPUS_READERS[corpus.format](spark, corpus.path)
    classified = classify_lines(
        lines, load_stopwords(spark, corpus.stop_list), corpus.alphabet
    )
    if corpus.strict:
        classified = fail_on_invalid(classified, is_fatal(), lines.columns)
    aggregated = materialize(
        with_decade(classified.filter("reason IS NOT NULL OR clean_words"))
        .groupBy(
            *DECADE_PAIR_KEY, "reason", expr("IF(reason IS NULL, NULL, line) AS line")
        )
        .agg(expr("sum(IF(reason IS NULL, occurrences, 1)) AS total"))
    )
    rejected = aggregated.filter("reason IS NOT NULL").selectExpr(
        "line", "reason", "total AS copies"
    )
    rejected.write.parquet(f"{output}/{REJECTED_FOLDER}")
    n_rejected = rejected.agg(F.sum("copies")).first()[0] or 0
    return (
        aggregated.filter("reason IS NULL").selectExpr(
            *DECADE_PAIR_KEY, "total AS c12"
        ),
        n_rejected,
    )


def run_extraction(
    spark: SparkSession, corpus: CorpusInput, output: str, thresholds: Thresholds
) -> int:
    """Write each decade's collocations, sorted by descending score. Return the number of rejected lines."""
    counts, n_rejected = _count_corpus(spark, corpus, output)
    write_stage_text(
        sort_collocations(MiningPipeline(counts, thresholds).collocations),
        output,
        SCORES,
        may_exist=True,
    )
    return n_rejected


def run_count_stage(spark: SparkSession, corpus: CorpusInput, output: str) -> int:
    """Stage 1: write each pair's count and its decade's total. Return the number of rejected lines."""
    counts, n_rejected = _count_corpus(spark, corpus, output)
    write_stage_text(with_decade_total(counts), output, COUNTS_N, may_exist=True)
    return n_rejected


def first_word_stage(spark: SparkSession, source: str, output: str) -> None:
    """Stage 2: add `c1`, the first word's count in first position within its decade."""
    write_stage_text(
        with_left_count(read_stage_text(spark, source, COUNTS_N)), output, COUNTS_C1
    )


def score_stage(spark: SparkSession, source: str, output: str) -> None:
    """Stage 3: add the second word's count, prune, and write the scores."""
    write_stage_text(
        score_pairs(with_right_count(read_stage_text(spark, source, COUNTS_C1))),
        output,
        SCORES,
    )


def select_stage(
    spark: SparkSession, source: str, output: str, thresholds: Thresholds
) -> None:
    """Stage 4: keep the scored pairs that meet either threshold."""
    write_stage_text(
        select_collocations(read_stage_text(spark, source, SCORES), thresholds),
        output,
        SCORES,
    )


def sort_stage(spark: SparkSession, source: str, output: str) -> None:
    """Stage 5: sort by decade and descending score, within and across files."""
    write_stage_text(
        sort_collocations(read_stage_text(spark, source, SCORES)), output, SCORES
    )


def read_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Read sorted collocations with their `rank` within the decade, derived from the line order."""
    return with_row_number(
        read_stage_text(spark, folder, SCORES, with_places=True), DECADE_SCOPE, "rank"
    )


def read_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Read sorted collocations with their line number across all files as `position`."""
    return with_row_number(
        read_stage_text(spark, folder, SCORES, with_places=True),
        Scope((), bounded=True),
        "position",
    )
