"""Labelled documents for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from wordpairs.llm.batches import select_texts
from wordpairs.operators.novelty import probably_among


def _consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`.

    Labels other than 0 and 1, null ids and ids with conflicting labels are dropped.
    """
    label = col(label_col).cast("int")
    valid = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    label_ranges = valid.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def select_texts_and_labels(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `text`) and (`doc_id`, `label`) DataFrames for documents with consistent binary labels.

    The texts are filtered approximately, without a shuffle, and may include a few false positives. The caller joins
    in the labels at a stage where it already has to move the texts.
    """
    consistent = _consistent_labels(labels, label_col).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    return (
        probably_among(
            select_texts(docs).dropna(subset="doc_id"),
            consistent.select("doc_id"),
            consistent.count(),
        ),
        consistent,
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_docs` consistently labelled ids, sampled by id hash."""
    consistent = _consistent_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return select_texts(docs).join(
        broadcast(consistent.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)),
        "doc_id",
    )
