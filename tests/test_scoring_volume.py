"""Tests that score-only jobs neither materialize nor shuffle-join a word count table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests import sample
from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.operators import periods
from wordpairs.operators.parsing import parse_ngrams
from wordpairs.operators.selection import Thresholds
from wordpairs.plans.corrections import PublishedCollocations, YearlyCorpus
from wordpairs.plans.mining import top_pairs_per_period
from wordpairs.streaming.corpus import maintain_top_collocations
from wordpairs.streaming.feeds import replay_as_feed
from wordpairs.streaming.job import StreamJob


@pytest.fixture
def written(monkeypatch) -> list[list[str]]:
    """Record the column names of every DataFrame written to Parquet during the test."""
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_columns.append(writer._df.columns)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_columns


def test_multi_grain_top_pairs_avoid_shuffle_joins_and_materialize_only_pair_counts(
    frame, configure, written
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    records = periods.explode_time_grains(
        parse_ngrams(frame("line string", sample.LINES))
    )
    plan = get_final_plan(top_pairs_per_period(records, periods.GRAIN_PERIOD))
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert written == [["grain", "period_start", "w1", "w2", "c12"]]


def test_micro_batch_writes_only_pair_counts_scores_and_top_k(
    spark, frame, tmp_path, written
):
    lines = replay_as_feed(
        frame("line string", sample.LINES), f"{tmp_path}/feed", min_batches=1
    )
    job = StreamJob(spark, f"{tmp_path}/job")
    stopwords = frame("word string", sample.STOP_WORDS)
    maintain_top_collocations(job, lines, stopwords, Thresholds(0.5, 0.2))
    assert [columns[-1] for columns in written] == ["line", "c12", "npmi", "npmi"]


def test_yearly_corpus_is_stored_sorted_and_published_without_materializing_word_counts(
    spark, frame, tmp_path, written
):
    corpus = YearlyCorpus(spark, f"{tmp_path}/yearly")
    corpus.load(parse_ngrams(frame("line string", sample.LINES)))
    published = PublishedCollocations(
        f"{tmp_path}/out", frame("word string", sample.STOP_WORDS), Thresholds(0.5, 0.9)
    )
    published.publish(corpus)
    assert collect_sorted_rows(published.read()) and not any(
        "c1" in columns for columns in written
    )
    words_per_file = [
        pq.read_table(path, columns=["w1"])["w1"].to_pylist()
        for path in Path(corpus.table.path).rglob("part-*")
    ]
    assert words_per_file and all(words == sorted(words) for words in words_per_file)
