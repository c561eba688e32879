"""Queries that incrementally update stored tables with new batches and corrections."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.plans.corrections import PublishedCollocations, YearlyCorpus
from wordpairs.plans.deliveries import PairCountStore, split_latest_day
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs
from wordpairs.sources.scratch import scratch_path


def merge_new_delivery(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored pair counts after merging the latest daily batch and replaying it to exercise idempotency."""
    inputs = QueryInputs(spark, tables)
    batch_id, backlog, latest_batch = split_latest_day(inputs.read("bigram_lines"))
    store = PairCountStore(spark, scratch_path(spark, "counts"))
    stopwords = inputs.stopwords()
    store.merge("backlog", backlog, stopwords)
    store.merge(batch_id, latest_batch, stopwords)
    store.merge(batch_id, latest_batch, stopwords)
    return store.after(batch_id)


def _build_yearly_corpus(inputs: QueryInputs) -> YearlyCorpus:
    corpus = YearlyCorpus(inputs.spark, scratch_path(inputs.spark, "yearly"))
    corpus.load(inputs.records())
    return corpus


def apply_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored yearly corpus after applying count updates and deletes."""
    inputs = QueryInputs(spark, tables)
    corpus = _build_yearly_corpus(inputs)
    corpus.correct("count_corrections", inputs.read("count_corrections"))
    return corpus.read()


def rescore_after_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Republish the corrected decades and return the collocations that were added or removed."""
    inputs = QueryInputs(spark, tables)
    corpus = _build_yearly_corpus(inputs)
    published = PublishedCollocations(
        scratch_path(spark, "published"), inputs.stopwords(), THRESHOLDS
    )
    published.publish(corpus)
    affected_decades = corpus.correct(
        "count_corrections", inputs.read("count_corrections")
    )
    return published.refresh(corpus, affected_decades)
