"""Smoothed word unigram scoring, used as the baseline for evaluating a context model."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, signum

from wordpairs.llm.batches import binary_array, byte_view
from wordpairs.llm.unit_sums import UnitSplitter, count_units, sum_over_units
from wordpairs.llm.words import split_words


def _tokenize_with_eos(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty string as the end-of-sequence (EOS) token."""
    words = split_words(pc.ascii_lower(texts))
    data, offsets = byte_view(words.strings())
    offsets = np.insert(offsets, words.bounds[1:], offsets[words.bounds[1:]])
    return binary_array(data, offsets), words.bounds + np.arange(len(words.bounds))


def unigram_scores(
    docs: DataFrame,
    is_train: Column,
    smoothing: float = 0.1,
    max_broadcast_words: int = 500_000,
) -> DataFrame:
    """Score each row's tokens (its words plus EOS) using token counts from the rows where `is_train` is true.

    Returns the row's `key`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (N) and `base_score`:
    the sum of `log10((count + smoothing) / (N + smoothing * (V + 1)))`, where V is the training vocabulary size.
    ASCII letters are lowercased. A null or empty text yields only the EOS token.
    """
    splitter = UnitSplitter("binary", _tokenize_with_eos)
    counts = count_units(docs, splitter, is_train)
    total, vocab_size = counts.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
    ).first()
    score = log10((col("trained") + smoothing) / (total + smoothing * (vocab_size + 1)))
    token_scores = counts.select(
        "unit", "uses", score.alias("base_score"), signum("trained").alias("n_known")
    )
    return sum_over_units(docs, splitter, token_scores, max_broadcast_words).select(
        "key",
        col("n_units").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )
