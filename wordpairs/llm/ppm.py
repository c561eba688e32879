"""Scores documents with prediction by partial matching (PPM): a pretrained byte model with escapes and exclusion.

Each byte is predicted from the longest context of up to `order` preceding bytes seen in training. If the byte never
followed that context, the model codes an escape and backs off to the next shorter one, excluding the bytes that the
longer context ruled out. Below the empty context, the distribution is uniform over the remaining bytes. The escape
count is the context's number of distinct successors (method C of Moffat, 1990).

The context trie is stored as two DataFrames. A byte path is packed into one integer, with the newest byte lowest and a
sentinel 1 bit above the oldest. Dropping an edge's newest byte gives its node, and dropping the oldest its suffix link.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    log10,
    sequence,
    shiftright,
    when,
)

from wordpairs.llm.batches import byte_view, concat_ranges
from wordpairs.llm.unit_sums import UnitSplitter, count_units, sum_over_units
from wordpairs.sources.scratch import materialize, release

MAX_ORDER = 6

# Start-of-text padding and the end-of-text marker. Neither byte occurs in valid UTF-8.
START, END = 0xFE, 0xFF


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Extract one n-gram per byte and end-of-text marker, made up of that symbol and the `order` bytes before it."""
    data, offsets = byte_view(pc.ascii_lower(texts))
    separator = np.array([END] + [START] * order, np.uint8)
    padded = np.insert(
        data, np.repeat(offsets[1:], order + 1), np.tile(separator, len(texts))
    )
    padded = np.concatenate([np.full(7, START, np.uint8), padded])
    ngrams = (
        np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
        & (1 << 8 * (order + 1)) - 1
    )
    is_symbol = np.ones(len(ngrams), bool)
    is_symbol[
        concat_ranges(
            offsets[1:] + np.arange(len(texts)) * (order + 1) + 1,
            np.full(len(texts), order),
        )
    ] = False
    return pa.array(ngrams[is_symbol]), offsets + np.arange(len(offsets))


def _last_bytes(path: str, n_bytes: str) -> Column:
    return expr(
        f"{path} & (shiftleft(1L, 8 * ({n_bytes})) - 1) | shiftleft(1L, 8 * ({n_bytes}))"
    )


def _expand_contexts(ngrams: DataFrame, order: int, min_depth: Column) -> DataFrame:
    """Explode each n-gram by context length `depth`, from `order` down to `min_depth`, adding `edge` and `node`."""
    contexts = ngrams.withColumn("depth", explode(sequence(lit(order), min_depth)))
    return contexts.withColumn("edge", _last_bytes("unit", "depth + 1")).withColumn(
        "node", shiftright("edge", 8)
    )


def _build_trie(ngrams: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Return the trie's edges with their `seen` counts, and its nodes with `total`, `successors` and `excludes`.

    Every successor of a context also follows its suffix, so an escape always excludes the same total count from the
    suffix, stored as `excludes`. At most 256 edges share a suffix or a node.
    """
    contexts = _expand_contexts(ngrams.filter("trained > 0"), order, lit(0))
    edges = materialize(
        contexts.groupBy("depth", "edge").agg(F.sum("trained").alias("seen"))
    )
    suffix_count = F.sum("seen").over(Window.partitionBy(_last_bytes("edge", "depth")))
    nodes = edges.withColumn("in_suffix", suffix_count).groupBy(
        shiftright("edge", 8).alias("node")
    )
    node_aggs = (
        F.sum("seen").alias("total"),
        count("*").alias("successors"),
        F.sum("in_suffix").alias("excludes"),
    )
    return edges, materialize(nodes.agg(*node_aggs))


def _log_probabilities(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the log10 probability of each distinct n-gram once. N-grams seen in training need no backoff."""
    edges, nodes = _build_trie(ngrams, order)
    contexts = _expand_contexts(
        ngrams, order, when(col("trained") > 0, order).otherwise(0)
    )
    contexts = contexts.join(edges.drop("depth"), "edge", "left").join(
        nodes, "node", "left"
    )

    backoff_window = Window.partitionBy("unit").orderBy(desc("depth"))
    denominator = (
        col("total")
        - coalesce(lag("excludes").over(backoff_window), lit(0))
        + col("successors")
    )
    is_unseen_byte = (col("depth") == 0) & col("seen").isNull()
    n_candidates = when(is_unseen_byte, 256 - coalesce("successors", lit(0))).otherwise(
        1
    )
    probability = (
        coalesce(coalesce("seen", "successors") / denominator, lit(1.0)) / n_candidates
    )
    contexts = contexts.withColumn(
        "step", when(lag("seen").over(backoff_window).isNull(), log10(probability))
    )
    log_probs = materialize(
        contexts.groupBy("unit", "uses").agg(F.sum("step").alias("score"))
    )
    release(edges, nodes)
    return log_probs


def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = 4,
    max_broadcast_grams: int = 500_000,
) -> DataFrame:
    """Score every row with a PPM model trained on the rows where `is_training` is true. ASCII letters are lowercased.

    Returns each row's `key`, `score` (the log10 probability of its UTF-8 bytes and end marker) and `bits_per_byte`, the
    code length per symbol. A null or empty text has only the end marker. With no training rows, a symbol costs 8 bits.
    Duplicate training rows all count. Counts are never pruned: `max_broadcast_grams` affects only the lookup strategy.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 0 to {MAX_ORDER}")
    splitter = UnitSplitter("bigint", partial(_extract_ngrams, order=order))
    ngrams = count_units(docs, splitter, is_training)
    log_probs = _log_probabilities(ngrams, order)
    release(ngrams)
    doc_scores = sum_over_units(docs, splitter, log_probs, max_broadcast_grams)
    return doc_scores.select(
        "key", "score", expr("-score / log10(2) / n_units").alias("bits_per_byte")
    )
