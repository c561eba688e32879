"""Counts id pairs by partitioning the co-occurrence matrix into square tiles.

Ids are frequency ranks, so most occurrences fall in a few tiles near the origin. Dense tiles are counted by direct
addressing, without sorting or hashing. Entries in sparse tiles are counted by sorting their coordinates.
"""

import numpy as np
import pyarrow as pa

TILE_BITS = 6
# A tile is dense if it has at most this many cells per occurrence. This also bounds the counters per occurrence.
_CELLS_PER_OCCURRENCE = 4


def count_pairs(
    left: np.ndarray, right: np.ndarray, tile_bits: int = TILE_BITS
) -> dict[str, np.ndarray]:
    """Return `left`, `right` and `count` for each distinct pair. Ids must be less than `2 ** (31 + tile_bits)`."""
    cell_bits = 2 * tile_bits
    offset_mask = (1 << tile_bits) - 1
    encoded = pa.array(left >> tile_bits << 32 | right >> tile_bits).dictionary_encode()
    tile_coords = encoded.dictionary.to_numpy()
    tile_ids = encoded.indices.to_numpy()
    is_dense = np.bincount(tile_ids) * _CELLS_PER_OCCURRENCE >= 1 << cell_bits

    # Lay out the dense tiles first so their cells occupy one small, contiguous address range.
    layout = np.concatenate([np.flatnonzero(is_dense), np.flatnonzero(~is_dense)])
    base_addresses = np.empty(len(layout), np.int64)
    base_addresses[layout] = np.arange(len(layout)) << cell_bits
    addresses = (
        base_addresses[tile_ids]
        | (left & offset_mask) << tile_bits
        | right & offset_mask
    )
    in_dense_tile = is_dense[tile_ids]

    dense_counts = np.bincount(addresses[in_dense_tile])
    dense_addresses = np.flatnonzero(dense_counts)
    sparse_addresses = np.sort(addresses[~in_dense_tile])
    run_starts = np.flatnonzero(np.diff(sparse_addresses, prepend=-1))
    addresses = np.concatenate([dense_addresses, sparse_addresses[run_starts]])
    tile_coords = tile_coords[layout[addresses >> cell_bits]]
    return {
        "left": tile_coords >> 32 << tile_bits | addresses >> tile_bits & offset_mask,
        "right": (tile_coords & 0xFFFFFFFF) << tile_bits | addresses & offset_mask,
        "count": np.concatenate(
            [
                dense_counts[dense_addresses],
                np.diff(run_starts, append=len(sparse_addresses)),
            ]
        ),
    }
