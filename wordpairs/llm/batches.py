"""Helpers for running NumPy code over size-bounded Arrow batches and identifying documents across passes."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordpairs.shipping import ship_library

CHUNK_BYTES = 2 << 20

Columns = Mapping[str, object] | pa.Table


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def row_key(docs: DataFrame) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Rows with equal id and text share a key."""
    text_hash = xxhash64(coalesce(docs["text"], lit("")))
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a null-free string array, and its start offsets plus the final end offset."""
    _, offset_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose element `i` is the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    offset_buffer = pa.py_buffer(
        np.asarray(offsets if data.itemsize == 1 else offsets * data.itemsize, np.int64)
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into ranges of fewer than `chunk_size` elements, not counting each last segment."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def map_chunk_stream(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    payload_col: str = "text",
) -> DataFrame:
    """Stream each partition through `function`, in chunks of whole rows with about `CHUNK_BYTES` in `payload_col`."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in iter_chunk_ranges(
                byte_view(batch[payload_col])[1], CHUNK_BYTES
            )
        )
        for columns in function(chunks):
            yield from pa.table(columns, output_schema).to_batches()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    payload_col: str = "text",
) -> DataFrame:
    """Apply `function` to each chunk of documents independently."""
    return map_chunk_stream(
        rows, lambda chunks: map(function, chunks), schema, payload_col
    )


def map_groups(
    rows: DataFrame,
    key: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `function` to each group. The caller is responsible for bounding group size."""
    ship_library(rows.sparkSession)
    output_schema = arrow_schema(schema)
    return rows.groupBy(key).applyInArrow(
        lambda group: pa.table(function(group), output_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    left_key: list[str],
    right: DataFrame,
    right_key: list[str],
    function: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by key and apply `function` to each pair of groups, one of which may be empty."""
    ship_library(left.sparkSession)
    output_schema = arrow_schema(schema)
    cogrouped = left.groupBy(left_key).cogroup(right.groupBy(right_key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(function(lhs, rhs), output_schema), schema
    )
