"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

Scores depend only on the text. The language is detected from the text too, so a wrong or missing tag has no effect.

Training uses every labelled text. Tasks process blocks of bounded size, Spark aggregates their partial results, and
only model-sized sums are collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from wordpairs.llm.batches import (
    Columns,
    map_chunk_stream,
    map_chunks,
    map_groups,
    select_texts,
)
from wordpairs.llm.labelled import select_texts_and_labels
from wordpairs.llm.languages import (
    Languages,
    discover_languages,
    cluster_by_language,
    merge_groups,
)
from wordpairs.llm.text_cnn import (
    BlockSum,
    Examples,
    TextCnn,
    in_memory_block_sum,
    sigmoid,
    word_buckets,
)
from wordpairs.shipping import ship_library
from wordpairs.sources.scratch import collect_and_clean_up, materialize, release

_HOLDOUT_FOLDS = 5
# Size logical partitions (`part`) slightly below the block limits, so that most fit in a single block.
_PARTITION_FILL_RATIO = 0.9
# Logical partitions are assigned to tasks by hash. Overprovision tasks so that few receive more than one.
_TASKS_PER_PARTITION = 4
_MERGE_FAN_IN = 16
_SUMS_PER_ROW = 8
_LANGUAGE_GROUP_SCHEMA = "part int, sums array<float>, size bigint"


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size network with per-language logit thresholds, above which a text is more likely toxic than not."""

    network: TextCnn
    languages: Languages
    thresholds: np.ndarray
    slope: float

    def scores(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity probability (0.5 at its language's threshold) and its detected language."""
        languages = self.languages.of(texts)
        return (
            sigmoid(
                self.slope * (self.network.logits(texts) - self.thresholds[languages])
            ),
            languages,
        )


def _calibration_terms(
    weights: np.ndarray, logits: np.ndarray, languages: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the summed logistic loss, its gradient and its Hessian as one flat array."""
    features = np.column_stack(
        [logits, np.ones(len(logits)), np.eye(len(weights) - 2)[languages]]
    )
    probs = sigmoid(features @ weights)
    loss = np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
    return np.hstack(
        [
            loss,
            features.T @ (probs - labels),
            (features.T * (probs * (1 - probs)) @ features).ravel(),
        ]
    )


def calibrate_blocks(block_sum: BlockSum, n_languages: int) -> tuple[np.ndarray, float]:
    """Fit per-language thresholds and a shared slope by logistic regression on logits, languages and labels.

    A prior shrinks languages with few texts towards the shared threshold, and that towards the network's own.
    Newton's method needs few passes over the data. A step that increases the loss is halved.
    """
    size = n_languages + 2
    weights = prior = np.eye(size)[0]
    step, best_loss = np.zeros(size), np.inf
    while best_loss == np.inf or np.abs(step).max() > 1e-5:
        candidate = weights - step
        terms = block_sum(partial(_calibration_terms, candidate), 1 + size + size**2)
        loss, gradient, hessian = np.split(terms, [1, 1 + size])
        if (loss := loss.item() + np.sum((candidate - prior) ** 2) / 2) < best_loss:
            weights, best_loss = candidate, loss
            step = np.linalg.solve(
                hessian.reshape(size, size) + np.eye(size), gradient + weights - prior
            )
        else:
            step /= 2
    slope = max(float(weights[0]), 0.01)
    return -(weights[1] + weights[2:]) / slope, slope


def calibrate(
    logits: np.ndarray, languages: np.ndarray, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, float]:
    """Calibrate on in-memory arrays. See `calibrate_blocks`."""
    return calibrate_blocks(in_memory_block_sum(logits, languages, labels), n_languages)


def _partition_labelled_texts(
    texts: DataFrame, labels: DataFrame | None, n_parts: int
) -> DataFrame:
    """Repartition labelled texts by `part`. `labels` share the same shuffle, so no join reshuffles the texts."""
    rows, key = (
        (texts, "text")
        if labels is None
        else (texts.unionByName(labels, allowMissingColumns=True), "doc_id")
    )
    part = pmod(xxhash64(key), lit(n_parts)).cast("int")
    partitioned_df = rows.withColumn("part", part).repartition(
        _TASKS_PER_PARTITION * n_parts, "part"
    )
    if labels is None:
        return partitioned_df
    return partitioned_df.withColumn(
        "label", F.max("label").over(Window.partitionBy("part", key))
    ).dropna()


def _materialize_bounded_blocks(
    texts: DataFrame, max_docs: int, max_bytes: int, labels: DataFrame | None = None
) -> DataFrame:
    """Materialize each text, untruncated, with its `label`, its hash (`order`) and its assigned `part` and `block`.

    If `labels` is given, it is matched on `doc_id` and unlabelled texts are dropped. Otherwise `texts` has the labels.

    Blocks respect both limits, except that a text larger than `max_bytes` gets its own block. Each block produces a
    set of partial sums in every epoch, so blocks depend only on the texts and the limits, not on the number of tasks.
    """

    def assign_block_ids(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_part = block_id = n_docs = n_bytes = 0
        for chunk in chunks:
            block_ids = []
            for part, size in zip(
                chunk["part"].to_pylist(), chunk["size"].to_pylist(), strict=True
            ):
                if part != last_part:
                    last_part = part
                    block_id = 0
                    n_docs = 0
                    n_bytes = 0
                if n_docs == max_docs or n_bytes + size > max_bytes:
                    block_id, n_docs, n_bytes = block_id + 1, 0, 0
                n_docs, n_bytes = n_docs + 1, n_bytes + size
                block_ids.append(block_id)
            yield {name: chunk[name] for name in ("text", "label", "order", "part")} | {
                "block": block_ids
            }

    total_docs, total_bytes = texts.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    n_parts = max(
        1,
        math.ceil(
            max(total_docs / max_docs, total_bytes / max_bytes) / _PARTITION_FILL_RATIO
        ),
    )
    sized_df = _partition_labelled_texts(texts, labels, n_parts).withColumns(
        {"order": xxhash64("text"), "size": octet_length("text")}
    )
    sorted_df = sized_df.sortWithinPartitions("part", "order", "label")
    schema = "text string, label int, order bigint, part int, block int"
    return materialize(map_chunk_stream(sorted_df, assign_block_ids, schema), "zstd")


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Examples]]:
    """Yield the `part` and the examples of each materialized block, one block at a time."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_diffs = np.diff(
                [batch["part"].to_numpy(), batch["block"].to_numpy()],
                prepend=-1,
                append=-1,
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(np.flatnonzero(key_diffs.any(axis=0)))
            )

    for (part, _), chunks in groupby(
        split_by_block(), lambda c: (c["part"][0].as_py(), c["block"][0].as_py())
    ):
        texts, labels = [], []
        for chunk in chunks:
            for start in range(0, len(chunk), 256):
                texts += word_buckets(chunk["text"][start : start + 256])
            labels += chunk["label"].to_pylist()
        yield part, (texts, np.array(labels))


def _iter_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[Examples]:
    return (examples for _, examples in _iter_blocks(batches))


def _iter_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    return ([column.to_numpy() for column in batch.columns] for batch in batches)


def _sum_blocks(
    rows: DataFrame, blocks: Callable, function: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Sum `function` over the `blocks` of every partition. Binding the first two arguments gives a `BlockSum`."""
    ship_library(rows.sparkSession)
    function_bc = rows.sparkSession.sparkContext.broadcast(function)
    names = [f"sum{i}" for i in range(_SUMS_PER_ROW)]
    shape = (math.ceil(size / _SUMS_PER_ROW), _SUMS_PER_ROW)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape)
        for block in blocks(batches):
            acc.ravel()[:size] += function_bc.value(*block)
        indices = np.flatnonzero(acc.any(axis=1))
        yield pa.record_batch([indices, *acc[indices].T], ["place", *names])

    partials = rows.mapInArrow(
        sum_partition,
        ", ".join(["place bigint", *(f"{name} double" for name in names)]),
    )
    indices, *sums = (
        column.to_numpy()
        for column in collect_and_clean_up(
            partials.groupBy("place").sum(*names)
        ).columns
    )
    function_bc.destroy()
    total = np.zeros(shape)
    total[indices] = np.column_stack(sums)
    return total.ravel()[:size]


def _find_languages(blocks_df: DataFrame, max_languages: int) -> Languages:
    """Cluster each block's texts by language, then tree-reduce the clusters, `_MERGE_FAN_IN` partitions at a time."""

    def to_rows(part: int, sums: np.ndarray, sizes: np.ndarray) -> Columns:
        return {
            "part": [part // _MERGE_FAN_IN] * len(sizes),
            "sums": list(sums),
            "size": sizes,
        }

    def to_groups(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            rows["sums"].combine_chunks().flatten().to_numpy(),
            rows["size"].to_numpy(),
        )

    def cluster(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            to_rows(part, *cluster_by_language(texts, max_languages))
            for part, (texts, _) in _iter_blocks(chunks)
        )

    def merge(rows: pa.Table) -> Columns:
        return to_rows(
            rows["part"][0].as_py(), *merge_groups(*to_groups(rows), max_languages)
        )

    groups = map_groups(
        map_chunk_stream(blocks_df, cluster, _LANGUAGE_GROUP_SCHEMA),
        ["part"],
        merge,
        _LANGUAGE_GROUP_SCHEMA,
    )
    max_part = blocks_df.agg(F.max("part")).first()[0] or 0
    while max_part := max_part // _MERGE_FAN_IN:
        groups = map_groups(groups, ["part"], merge, _LANGUAGE_GROUP_SCHEMA)
    return Languages.of_groups(*to_groups(collect_and_clean_up(groups)))


def _build_calibrated_model(
    network: TextCnn, languages: Languages, val_df: DataFrame
) -> ToxicityModel:
    model_bc = val_df.sparkSession.sparkContext.broadcast((network, languages))

    def predict(chunk: pa.RecordBatch) -> Columns:
        texts = word_buckets(chunk["text"])
        return {
            "logit": model_bc.value[0].logits(texts),
            "language": model_bc.value[1].of(texts),
            "label": chunk["label"],
        }

    predictions = materialize(
        map_chunks(val_df, predict, "logit double, language int, label int")
    )
    model_bc.destroy()
    thresholds, slope = calibrate_blocks(
        partial(_sum_blocks, predictions, _iter_columns), len(languages)
    )
    release(predictions)
    return ToxicityModel(network, languages, thresholds, slope)


def train_model(
    train_data: Examples, val_data: Examples, max_languages: int
) -> ToxicityModel:
    """Train and calibrate a model on in-memory examples. See `fit_toxicity`."""
    network = TextCnn()
    languages = discover_languages([*train_data[0], *val_data[0]], max_languages)
    network.fit(train_data, val_data)
    texts, labels = val_data
    thresholds, slope = calibrate(
        network.logits(texts), languages.of(texts), labels, len(languages)
    )
    return ToxicityModel(network, languages, thresholds, slope)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 48 << 20,
    max_languages: int = 64,
) -> ToxicityModel:
    """Train on all documents with a `toxic` label of 0 or 1. `max_docs` and `max_bytes` limit each in-memory block.

    A fifth of the distinct texts, with all their duplicates, is held out for validation. This set is used for early
    stopping and then to calibrate the same network's thresholds, without refitting. If either class is missing,
    training is skipped and every text scores close to the smoothed toxic rate.
    """
    texts, resolved_labels = select_texts_and_labels(docs, labels, "toxic")
    blocks_df = _materialize_bounded_blocks(texts, max_docs, max_bytes, resolved_labels)
    is_validation = col("order") % _HOLDOUT_FOLDS == 0
    train_df = blocks_df.filter(~is_validation)
    val_df = blocks_df.filter(is_validation)
    network = TextCnn()
    network.fit_blocks(
        partial(_sum_blocks, train_df, _iter_examples),
        partial(_sum_blocks, val_df, _iter_examples),
    )
    model = _build_calibrated_model(
        network, _find_languages(blocks_df, max_languages), val_df
    )
    release(blocks_df)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], `predicted` (1 if score >= 0.5) and `language` id (0 if unknown).

    Every word of a text is used, ignoring case and punctuation. All null or empty texts get the same score.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score(chunk: pa.RecordBatch) -> Columns:
        scores, languages = model_bc.value.scores(word_buckets(chunk["text"]))
        return {
            "doc_id": chunk["doc_id"],
            "score": scores,
            "predicted": (scores >= 0.5) * 1,
            "language": languages,
        }

    return map_chunks(
        select_texts(docs),
        score,
        "doc_id bigint, score double, predicted int, language int",
    )
