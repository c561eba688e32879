"""Shared query inputs: the main corpus, the English stop list and the default thresholds."""

from pyspark.sql import Column, DataFrame

from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import classify_lines, clean_lines
from wordpairs.operators.counting import all_time_counts, bigram_counts
from wordpairs.operators.parsing import parse_ngrams
from wordpairs.operators.selection import Thresholds
from wordpairs.plans.mining import MiningPipeline, score_counts
from wordpairs.plans.stages import CorpusInput
from wordpairs.sources.corpus import write_sequencefile, write_text
from wordpairs.sources.scratch import materialize, scratch_path
from wordpairs.sources.stage_text import Layout, write_stage_text
from wordpairs.sources.tables import Tables

THRESHOLDS = Thresholds(min_npmi=0.5, rel_min_npmi=0.0005)


class QueryInputs(Tables):
    """Access to the input tables and the default pipeline stages. Results are not cached between calls."""

    def records(self, table: str = "bigram_lines") -> DataFrame:
        """Parse lines into typed records, dropping those that fail to parse."""
        return parse_ngrams(self.read(table), on_error="drop")

    def classified_lines(self) -> DataFrame:
        """Return all lines with their validation outcome."""
        return classify_lines(self.read("bigram_lines"), self.stopwords())

    def clean_records(self) -> DataFrame:
        """Return the records that pass the word filters."""
        return clean_lines(self.read("bigram_lines"), self.stopwords())

    def counts(self, *extra_aggs: Column) -> DataFrame:
        """Materialize pair counts per decade, along with any aggregates in `extra_aggs`."""
        return materialize(bigram_counts(self.clean_records(), *extra_aggs))

    def all_time_counts(self) -> DataFrame:
        """Return pair counts across all years without materializing them."""
        return all_time_counts(self.clean_records())

    def scores(self) -> DataFrame:
        """Return the scores without materializing them, for queries that read them only once."""
        return score_counts(self.counts())

    def mining(self, *extra_aggs: Column) -> MiningPipeline:
        """Build a mining pipeline from the pair counts, using the default thresholds."""
        return MiningPipeline(self.counts(*extra_aggs), THRESHOLDS)

    def corpus_files(
        self,
        table: str = "bigram_lines",
        stop_list: str = "eng",
        alphabet: str = ENGLISH,
    ) -> CorpusInput:
        """Export a corpus as SequenceFiles and a stop list as text, the input formats of the file-based jobs."""
        path = scratch_path(self.spark, "corpus")
        write_sequencefile(self.read(table), path)
        return CorpusInput(
            path, export_text_files(self.stop_lines(stop_list)), alphabet=alphabet
        )


def export_text_files(lines: DataFrame) -> str:
    """Write lines as text files to a new scratch directory and return its path."""
    output_dir = scratch_path(lines.sparkSession, "text")
    write_text(lines, output_dir)
    return output_dir


def export_stage_folder(df: DataFrame, layout: Layout) -> str:
    """Write `df` to a new scratch directory in the given stage layout and return its path."""
    output_dir = scratch_path(df.sparkSession, "stage")
    write_stage_text(df, output_dir, layout)
    return output_dir
