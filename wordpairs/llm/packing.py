"""Bin-packs tokenized documents into training sequences, splitting only documents longer than one sequence.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns a position to the n-th
piece of each length, so the corpus is packed globally, with no underfilled final sequence per partition.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from wordpairs.llm.batches import (
    Columns,
    arrow_schema,
    binary_array,
    map_chunks,
    concat_ranges,
    select_texts,
)
from wordpairs.llm.packing_plan import Pattern, plan_sequences
from wordpairs.llm.tokenizing import broadcast_tokenizer, worker_encoder
from wordpairs.operators.joins import Scope, broadcast_if_small
from wordpairs.operators.ranking import with_rank
from wordpairs.sources.scratch import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, first_offset bigint, each int"
_LENGTH_SCOPE = Scope(("length",), bounded=True)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split it into pieces of `capacity` tokens. The first may be shorter.

    `ids` holds little-endian 32-bit integers. A null or empty text yields one piece containing only `end_id`.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = worker_encoder(tokenizer.value).encode(chunk["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        splits = np.append(
            0, offsets[doc_idx + 1] - (n_pieces[doc_idx] - 1 - piece) * capacity
        )
        metadata = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "piece": piece,
            "start": splits[:-1] - offsets[doc_idx],
        }
        return {**metadata, "length": np.diff(splits), "ids": binary_array(ids, splits)}

    return map_chunks(select_texts(docs), tokenize_chunk, PIECE_SCHEMA)


def _slots(plan: list[tuple[Pattern, int]]) -> pa.Table:
    """Build a lookup table with the rank range, first sequence and first offset for each length in each pattern."""
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, repeats in plan:
        offset = 0
        for length, n in Counter(pattern).items():
            slots.append(
                (
                    length,
                    assigned[length] + 1,
                    assigned[length] + 1 + n * repeats,
                    sequence_id,
                    offset,
                    n,
                )
            )
            assigned[length] += n * repeats
            offset += n * length
        sequence_id += repeats
    schema = arrow_schema(_SLOT_SCHEMA)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, slot, strict=True)) for slot in slots], schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or overwrite the `sequence_id` and `offset` columns. Requires `doc_id`, `piece` and `length`.

    Sequence ids start at 0, and pieces are contiguous within a sequence. Pieces of equal length are assigned in
    `doc_id`, `piece` order; duplicate rows each get their own slot. A length outside 1 to `capacity` raises an error.
    """
    row_struct = struct(
        *(pieces[name] for name in pieces.drop("sequence_id", "offset").columns)
    ).alias("whole")
    keyed = materialize(
        pieces.select(row_struct, monotonically_increasing_id().alias("key")), "zstd"
    )
    lengths = keyed.select("key", "whole.length", "whole.doc_id", "whole.piece")
    plan = plan_sequences(
        dict(lengths.groupBy("length").count().take(capacity + 1)), capacity
    )
    # Safe to broadcast: nearly every pattern exhausts a length, so the capacity bounds the table size.
    slots = broadcast(pieces.sparkSession.createDataFrame(_slots(plan), _SLOT_SCHEMA))

    ranked = with_rank(lengths, lit(0), ["doc_id", "piece", "key"], _LENGTH_SCOPE)
    assignments = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assignments = assignments.select(
        "key",
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )
    return keyed.join(broadcast_if_small(assignments), "key").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
