"""Exact token counts using a two-tier map-side lookup, without shuffling pre-tokens."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wordpairs.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_chunk_stream,
    map_chunks,
    select_texts,
)
from wordpairs.llm.string_table import NOT_FOUND, StringTable
from wordpairs.llm.tokenizing import Encoder, broadcast_tokenizer, worker_encoder

_MAX_PRE_TOKEN_BYTES = 64
_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class TokenCountLookup:
    """A lookup table from frequent pre-tokens to their token counts."""

    table: StringTable
    lengths: np.ndarray

    def lengths_of(self, pre_tokens: pa.Array, encoder: Encoder) -> np.ndarray:
        """Look up the token counts of distinct pre-tokens, falling back to the encoder and its cache on a miss."""
        indices = self.table.find(pre_tokens)
        is_miss = indices == NOT_FOUND
        lengths = np.empty(len(pre_tokens), np.int64)
        lengths[~is_miss] = self.lengths[indices[~is_miss]]
        lengths[is_miss] = encoder.lengths_of(pre_tokens.filter(is_miss))
        return lengths


def _top_pre_tokens(partial_counts: list[pa.Table], size: int) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pre_token", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return totals.rename_columns({"uses_sum": "uses"}).sort_by(
        [("uses", "descending")]
    )[:size]


def build_token_count_lookup(
    texts: DataFrame, tokenizer: Broadcast[str], size: int, sample_docs: int
) -> TokenCountLookup:
    """Build a lookup of the `size` most frequent short pre-tokens in a sample of about `sample_docs` documents."""

    def count_pre_tokens(chunks: Iterator[pa.RecordBatch]) -> list[pa.Table]:
        top_counts = []
        for chunk in chunks:
            pre_tokenized = worker_encoder(tokenizer.value).pre_tokenize(chunk["text"])
            counts = pa.table(
                {
                    "pre_token": pre_tokenized.distinct,
                    "uses": np.bincount(pre_tokenized.codes),
                }
            )
            is_short = pc.less_equal(
                pc.binary_length(pre_tokenized.distinct), _MAX_PRE_TOKEN_BYTES
            )
            top_counts = [_top_pre_tokens([*top_counts, counts.filter(is_short)], size)]
        return top_counts

    sample = texts.sample(
        min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    ).repartition(_SAMPLE_TASKS)
    partial_counts = map_chunk_stream(
        sample, count_pre_tokens, "pre_token binary, uses bigint"
    ).toArrow()
    pre_tokens = (
        _top_pre_tokens([partial_counts], size)["pre_token"]
        .combine_chunks()
        .cast(pa.large_binary())
    )
    table = StringTable()
    table.add(pre_tokens)
    return TokenCountLookup(
        table, Encoder(tokenizer.value).lengths_of(pre_tokens).astype(np.uint16)
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 250_000,
    sample_docs: int = 10_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row, matching the `tokenizers` library without special tokens.

    The first tier is a broadcast table of at most `table_size` pre-tokens of up to 64 bytes, and the second is each
    worker's cache. The sample used to build the table affects only its hit rate, never the counts.
    A null or empty text has 0 bytes and tokens. A special token's string inside a text counts as that token.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    lookup = spark.sparkContext.broadcast(
        build_token_count_lookup(texts, tokenizer, table_size, sample_docs)
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        encoder = worker_encoder(tokenizer.value)
        pre_tokens = encoder.pre_tokenize(chunk["text"])
        token_offsets = lengths_to_offsets(
            lookup.value.lengths_of(pre_tokens.distinct, encoder)[pre_tokens.codes]
        )
        n_tokens = np.diff(token_offsets[pre_tokens.bounds])
        return {
            "doc_id": chunk["doc_id"],
            "n_bytes": pc.binary_length(chunk["text"]),
            "n_tokens": n_tokens,
        }

    return map_chunks(
        texts, count_chunk_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
