"""Dictionary-encode a corpus as the ids of its frequent units (e.g. words or phrases), in rows of moderate size.

A gap marks an infrequent unit or the end of a text segment. Only runs of at least two ids are kept, since shorter ones
cannot form a pair. The id table grows with the corpus, so only its head is broadcast. The head resolves the most common
units map-side, and a Bloom filter over the tail rejects nearly all infrequent ones. The remaining units are joined to
the tail, so that join has no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from wordpairs.llm.batches import (
    Columns,
    binary_array,
    byte_view,
    map_chunks,
    offsets_to_segment_ids,
    iter_chunk_ranges,
)
from wordpairs.llm.key_filter import KeyFilter
from wordpairs.llm.string_table import StringTable
from wordpairs.sources.scratch import materialize, release

GAP_ID = 0
_PENDING_ID = -1
_IDS_PER_ROW = 512
_MAX_BROADCAST_KEY_BYTES = 64


@dataclass(frozen=True)
class UnitSequence:
    """A sparse sequence of units: binary `keys[codes]` at the ascending positions in `places`, and gaps elsewhere."""

    keys: pa.Array
    codes: np.ndarray
    places: np.ndarray


def flatten_ids(chunk: pa.RecordBatch) -> np.ndarray:
    """Concatenate the ids of all rows in the chunk. Every row ends with a gap."""
    return byte_view(chunk["ids"])[0].view("<i8")


def pair_positions(ids: np.ndarray) -> np.ndarray:
    """Return the start position of each pair of adjacent non-gap ids."""
    return np.flatnonzero((ids[:-1] != GAP_ID) & (ids[1:] != GAP_ID))


class _FrequentKeyLookup:
    """An id lookup for the most frequent keys. All other frequent keys pass `tail_filter`."""

    def __init__(self, entries: pa.Table, tail_filter: KeyFilter) -> None:
        self._keys = StringTable()
        self._rest = tail_filter
        self._keys.add(entries["key"].cast(pa.large_binary()).combine_chunks())
        self._ids = np.append(entries["id"].to_numpy(), GAP_ID)

    def rewrite(self, units: UnitSequence) -> Columns:
        """Encode units as rows of `ids`. `awaited` lists each row's keys that still need a lookup in the tail."""
        key_ids = self._ids[self._keys.find(units.keys)]
        if self._rest.n_keys:
            misses = np.flatnonzero(key_ids == GAP_ID)
            key_ids[misses[self._rest.may_hold(units.keys.take(misses))]] = _PENDING_ID
        present = np.flatnonzero(key_ids[units.codes] != GAP_ID)
        is_adjacent = np.diff(units.places[present], prepend=-2, append=-2) == 1
        in_run = is_adjacent[:-1] | is_adjacent[1:]
        codes = units.codes[present[in_run]]
        run_ends = np.flatnonzero(~is_adjacent[1:][in_run]) + 1
        ids = np.insert(key_ids[codes], run_ends, GAP_ID)
        run_bounds = np.append(0, run_ends + np.arange(len(run_ends)) + 1)

        bounds = run_bounds[
            [0, *(end for _, end in iter_chunk_ranges(run_bounds, _IDS_PER_ROW))]
        ]
        pending_keys = units.keys.take(codes[key_ids[codes] == _PENDING_ID])
        key_lists = pa.ListArray.from_arrays(
            np.searchsorted(np.flatnonzero(ids == _PENDING_ID), bounds), pending_keys
        )
        return {
            "ids": binary_array(ids.astype("<i8", copy=False), bounds),
            "awaited": key_lists,
        }


def _fill_pending_ids(chunk: pa.RecordBatch) -> Columns:
    """Replace pending ids with the join results in `answers`. Unmatched ones become gaps."""
    ids = flatten_ids(chunk).copy()
    bounds = byte_view(chunk["ids"])[1] // 8
    matches = chunk["answers"]
    pending = np.flatnonzero(ids == _PENDING_ID)
    row_starts = np.searchsorted(pending, bounds)[
        offsets_to_segment_ids(matches.offsets.to_numpy())
    ]
    ids[pending] = GAP_ID
    ids[pending[row_starts + matches.flatten().field("number").to_numpy()]] = (
        matches.flatten().field("id").to_numpy()
    )
    return {"ids": binary_array(ids, bounds)}


def encode_as_ids(
    df: DataFrame,
    column: str,
    extract_units: Callable[[pa.RecordBatch], UnitSequence],
    id_table: DataFrame,
    max_broadcast_rows: int,
) -> DataFrame:
    """Encode the units in `column` as materialized rows of `ids`.

    `id_table` is materialized and maps each `key` to its `id`. Ids start at 1, in descending order of frequency.
    """
    in_head = (col("id") <= max_broadcast_rows) & (
        length("key") <= _MAX_BROADCAST_KEY_BYTES
    )
    tail = id_table.filter(~in_head).select("key", "id")
    head = id_table.filter(in_head).select("key", "id").toArrow()
    tail_filter = KeyFilter(tail)
    lookup = df.sparkSession.sparkContext.broadcast(
        _FrequentKeyLookup(head, tail_filter)
    )
    schema = "ids binary, awaited array<binary>"
    head_encoded = map_chunks(
        df, lambda chunk: lookup.value.rewrite(extract_units(chunk)), schema, column
    )
    head_encoded = materialize(
        head_encoded.withColumn("row", monotonically_increasing_id()), "zstd"
    )
    lookup.destroy()
    if not tail_filter.n_keys:
        return head_encoded

    matches = head_encoded.select(
        "row", posexplode("awaited").alias("number", "key")
    ).join(tail, "key")
    row_matches = matches.groupBy("row").agg(
        collect_list(struct("number", "id")).alias("answers")
    )
    joined = head_encoded.join(row_matches, "row", "left").selectExpr(
        "ids", "coalesce(answers, array()) AS answers"
    )
    runs = materialize(
        map_chunks(joined, _fill_pending_ids, "ids binary", "ids"), "zstd"
    )
    release(head_encoded)
    return runs


def iter_id_batches(
    chunks: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Yield a partition's ids in arrays of roughly `batch_size` elements."""
    buffer = []
    for chunk in chunks:
        buffer.append(flatten_ids(chunk))
        if sum(map(len, buffer)) >= batch_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)
