"""A distributed count-min sketch whose width scales with the corpus, so it is never collected on one machine.

The sketch only detects duplicates, so counters saturate at 2. It is stored sparsely, as sorted cell indices with at
most two copies of each, and is shuffled in pieces, one per shard of the cell range.

Per-partition sketches are merged by tree aggregation. Each task sums one shard of a band (a group of sketches) and
splits the sum into finer shards for the next level, until a single band remains. Results then propagate back down, with
each task reporting to its sources which of their cells are saturated. Regardless of corpus size or skew, a task thus
reads and writes a bounded number of pieces, with about as many cells as one partition has.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wordpairs.llm.batches import Columns, lengths_to_offsets, map_cogroups, map_groups
from wordpairs.llm.words import mix64

# A shard is identified by its first cell. A piece's cells are delta-encoded and stored as byte planes.
PIECE_SCHEMA = "source bigint, shard bigint, planes int, gaps binary"


def _encode_pieces(pieces: Iterable[tuple[int, int, np.ndarray]]) -> Columns:
    """Delta-encode each (source, shard, sorted cells) tuple as a row, skipping those with no cells."""
    columns = {"source": [], "shard": [], "planes": [], "gaps": []}
    for source, shard, cells in pieces:
        if len(cells):
            deltas = (cells - np.concatenate([[shard], cells[:-1]])).astype(
                "<i8", copy=False
            )
            n_planes = max((int(deltas.max()).bit_length() + 7) // 8, 1)
            row = (
                source,
                shard,
                n_planes,
                deltas.view(np.uint8).reshape(-1, 8).T[:n_planes].tobytes(),
            )
            for column, value in zip(columns.values(), row, strict=True):
                column.append(value)
    return columns


def _decode_pieces(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated cells of all pieces and the pieces' offsets into that array."""
    offsets = lengths_to_offsets(
        pc.binary_length(pieces["gaps"]).to_numpy() // pieces["planes"].to_numpy()
    )
    cells = np.zeros(offsets[-1], "<i8")
    for piece, piece_cells in zip(
        pieces.to_pylist(), np.split(cells, offsets[1:]), strict=False
    ):
        for plane, values in enumerate(
            np.frombuffer(piece["gaps"], np.uint8).reshape(-1, len(piece_cells))
        ):
            piece_cells.view(np.uint8)[plane::8] = values
        piece_cells[0] += piece["shard"]
        piece_cells.cumsum(out=piece_cells)
    return cells, offsets


def _split_into_shards(source: int, cells: np.ndarray, span: int) -> Columns:
    """Build a sketch from `cells`, with one piece per non-empty shard of `span` cells."""
    cells = np.sort(cells)
    cells = np.concatenate([cells[:2], cells[2:][cells[2:] != cells[:-2]]])
    shards = (
        range(cells[0] - cells[0] % span, cells[-1] + 1, span) if len(cells) else ()
    )
    pieces = zip(shards, np.split(cells, cells.searchsorted(shards))[1:], strict=True)
    return _encode_pieces((source, *piece) for piece in pieces)


def _merge_pieces(pieces: pa.Table, span: int) -> Columns:
    return _split_into_shards(
        pieces["band"][0].as_py(), _decode_pieces(pieces)[0], span
    )


def _filter_saturated_cells(
    pieces: pa.Table, replies: pa.Table | None = None
) -> Columns:
    """Keep each piece's saturated cells: those in the next level's `replies` or, at the top level, those seen twice."""
    cells, offsets = _decode_pieces(pieces)
    if replies is None:
        sorted_cells = np.sort(cells)
        saturated = sorted_cells[1:][sorted_cells[1:] == sorted_cells[:-1]]
    else:
        saturated = _decode_pieces(replies)[0]
    saturated_indices = np.flatnonzero(pc.is_in(cells, pa.array(saturated)))
    filtered = np.split(
        cells[saturated_indices], saturated_indices.searchsorted(offsets[1:-1])
    )
    return _encode_pieces(
        zip(
            pieces["source"].to_pylist(),
            pieces["shard"].to_pylist(),
            filtered,
            strict=True,
        )
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Dimensions of a sketch over partitions with ids below `n_parts`. Items are 64-bit hashes.

    A task reads and writes at most `max_fan` pieces. A lower value needs more levels but produces the same sketch.
    """

    width: int
    n_parts: int
    max_fan: int = 1024
    depth: int = 2

    @property
    def levels(self) -> int:
        return next(
            levels
            for levels in count(1)
            if max(self.max_fan, 2) ** levels >= self.n_parts
        )

    @property
    def fan(self) -> int:
        """The fan-in (sketches per band), which is also the fan-out (sub-shards per shard)."""
        levels = self.levels
        return next(fan for fan in count(1) if fan**levels >= self.n_parts)

    def _span(self, level: int) -> int:
        min_span = -(-self.width * self.depth // self.fan**self.levels)
        return min_span * self.fan ** (self.levels - level)

    def _cells(self, items: np.ndarray, row: int) -> np.ndarray:
        return (mix64(items + row) % self.width).view(np.int64) + row * self.width

    def sketch(self, part: int, items: np.ndarray) -> Columns:
        """Build one partition's sketch, as pieces with `source` set to `part`."""
        return _split_into_shards(
            part,
            np.concatenate([self._cells(items, row) for row in range(self.depth)]),
            self._span(1),
        )

    def full_cells(self, pieces: DataFrame, level: int = 1) -> DataFrame:
        """Merge all sketches and filter each input piece to the cells whose merged count reaches 2."""
        if level == self.levels:
            return map_groups(pieces, ["shard"], _filter_saturated_cells, PIECE_SCHEMA)
        banded = pieces.withColumn("band", expr(f"source DIV {self.fan}"))
        group_keys = ["band", "shard"]
        merged = map_groups(
            banded,
            group_keys,
            partial(_merge_pieces, span=self._span(level + 1)),
            PIECE_SCHEMA,
        )
        replies = self.full_cells(merged, level + 1)
        reply_keys = {
            "band": col("source"),
            "coarse_shard": col("shard") - col("shard") % self._span(level),
        }
        return map_cogroups(
            banded,
            group_keys,
            replies.withColumns(reply_keys),
            [*reply_keys],
            _filter_saturated_cells,
            PIECE_SCHEMA,
        )

    def maybe_repeated(
        self, items: np.ndarray, saturated_pieces: pa.Table
    ) -> np.ndarray:
        """Return the indices of a partition's items whose cells are saturated in every row, with no false negatives."""
        cells = _decode_pieces(saturated_pieces)[0]
        indices = np.arange(len(items))
        for row in range(self.depth):
            saturated = pa.array(cells[cells // self.width == row])
            indices = indices[
                np.asarray(pc.is_in(self._cells(items[indices], row), saturated))
            ]
        return indices
