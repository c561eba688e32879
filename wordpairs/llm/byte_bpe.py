"""Encodes documents with a byte-level BPE rank file, and decodes token ids to bytes.

Each task collects the distinct words in its partition and applies the BPE merges to them in bulk, so a word is encoded
once regardless of how often it occurs there. There is no shuffle, and only the vocabulary is broadcast.
"""

from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wordpairs.llm.batches import (
    Columns,
    binary_array,
    byte_view,
    map_chunk_stream,
    iter_chunk_ranges,
    select_texts,
)
from wordpairs.llm.merge_replay import Vocabulary, replay_merges
from wordpairs.llm.pre_tokens import split_pre_tokens
from wordpairs.llm.string_table import NOT_FOUND, StringTable
from wordpairs.shipping import ship_library

REPLAY_BYTES = 24 << 20

_IDS_PER_DECODE_BATCH = 1 << 19
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


def read_ranks(path: str) -> Vocabulary:
    """Read a rank file, which has one line per token: its bytes in Base64, a space and its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return Vocabulary({b64decode(token): int(rank) for token, rank in lines})


class _IndexedCorpus:
    """Dictionary-encoded documents, stored as indices into the list of their distinct words."""

    def __init__(self) -> None:
        self._numbers = StringTable()
        self._words = [pa.array([], pa.large_binary())]
        self._chunks: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    @property
    def nbytes(self) -> int:
        return self._numbers.nbytes + sum(
            array.nbytes for chunk in self._chunks for array in chunk
        )

    def add(self, chunk: pa.RecordBatch) -> None:
        words, doc_offsets = split_pre_tokens(chunk["text"])
        dict_encoded = words.dictionary_encode()
        word_ids = self._numbers.find(dict_encoded.dictionary).astype(np.int32)
        unseen = np.flatnonzero(word_ids == NOT_FOUND)
        self._words.append(dict_encoded.dictionary.take(unseen))
        word_ids[unseen] = self._numbers.add(self._words[-1])
        # Copy the document ids so that the batch containing the texts can be freed.
        self._chunks.append(
            (
                pa.concat_arrays([chunk["doc_id"]]),
                word_ids[dict_encoded.indices.to_numpy()],
                doc_offsets,
            )
        )

    def encoded(self, vocabulary: Vocabulary) -> Iterator[Columns]:
        token_ids_by_word = binary_array(
            *replay_merges(vocabulary, pa.concat_arrays(self._words))
        )
        for doc_ids, word_ids, doc_offsets in self._chunks:
            data, byte_offsets = byte_view(token_ids_by_word.take(word_ids))
            yield {
                "doc_id": doc_ids,
                "ids": pa.ListArray.from_arrays(
                    byte_offsets[doc_offsets] // 4, data.view(np.int32)
                ),
            }


def _encode_chunks(
    chunks: Iterator[pa.RecordBatch], vocabulary: Vocabulary, replay_bytes: int
) -> Iterator[Columns]:
    corpus = _IndexedCorpus()
    for chunk in chunks:
        corpus.add(chunk)
        if corpus.nbytes >= replay_bytes:
            yield from corpus.encoded(vocabulary)
            corpus = _IndexedCorpus()
    yield from corpus.encoded(vocabulary)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, matching `tiktoken` with `SPLIT_PATTERN`.

    Special-token strings are encoded as ordinary text. Null or empty text yields no ids, and invalid UTF-8 bytes are
    treated as U+FFFD. A task flushes its buffer of words and word ids whenever it reaches `replay_bytes`, which bounds
    memory use without affecting the output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_chunk_stream(
        select_texts(docs),
        lambda chunks: _encode_chunks(chunks, broadcast_vocab.value, replay_bytes),
        _ENCODED_SCHEMA,
    )


def _ids_to_bytes(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
    tokens = token_bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes))))
    token_lists = pa.LargeListArray.from_arrays(
        offsets - offsets[0], tokens, mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary())).cast(
        pa.binary()
    )


def _decode_in_batches(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    batch_ranges = iter_chunk_ranges(id_lists.offsets.to_numpy(), _IDS_PER_DECODE_BATCH)
    return pa.concat_arrays(
        [_ids_to_bytes(id_lists[start:end], token_bytes) for start, end in batch_ranges]
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids` into the binary column `decoded`, which may contain partial UTF-8 characters.

    An empty list decodes to empty bytes. The result is null if the list is null or has a null or out-of-vocabulary id.
    """
    ship_library(df.sparkSession)
    broadcast_token_bytes = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_in_batches(id_lists, broadcast_token_bytes.value)

    return df.withColumn("decoded", decode("ids"))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Equivalent to `encode_texts` followed by `decode_ids`, but uses one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for encoded in _encode_chunks(chunks, broadcast_vocab.value, replay_bytes):
            yield {
                **encoded,
                "decoded": _decode_in_batches(
                    encoded["ids"], broadcast_vocab.value.spellings
                ),
            }

    return map_chunk_stream(
        select_texts(docs), round_trip_chunks, f"{_ENCODED_SCHEMA}, decoded binary"
    )
