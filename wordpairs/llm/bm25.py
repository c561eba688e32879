"""A BM25 inverted index that finds all items above a score threshold using block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of item ids, so the upper bounds of all query terms are aligned and a single sum can prune a
block (Dimopoulos et al., 2013). The threshold is known in advance, so the first pivot is chosen at index build time:
an item's most common terms cannot reach the threshold on their own, so only its other, essential terms make it a
candidate.

1. A query reads only the essential postings of its terms. The long posting lists of common terms have very few.
2. A block remains a candidate if their maxima could close the gap between its non-essential weight and the threshold.
3. The cursors of all the query's posting lists skip to the candidate blocks, and WAND runs on each with its maxima.

Queries are processed in batches so that the loops are vectorized in NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from wordpairs.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    concat_ranges,
)

# Standard BM25 parameters for term frequency saturation and length normalization.
K1, B = 1.2, 0.75

# An item's non-essential terms may sum to this fraction of the threshold. The remaining margin keeps a single
# incidental match from making its block a candidate.
_NON_ESSENTIAL_SHARE = 0.8
_BATCH_ENTRIES = 1 << 18
_ROUNDING_TOLERANCE = 1e-9

Hit = tuple[int, int, float]


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


class _PostingLists:
    """Per-term posting lists, sorted by item id. An entry is the part of one term's list that falls in one block."""

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_items: int,
    ) -> None:
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = pd.Index(vocabulary)
        # Most query terms are not indexed, and this lookup table on their low bits rejects them cheaply.
        self._may_hold = np.zeros(8 << len(vocabulary).bit_length(), bool)
        self._may_hold[vocabulary & len(self._may_hold) - 1] = True

        order = np.lexsort((items, list_ids))
        self.items = items[order].astype(np.int32)
        self.weights = weights[order]
        keys = list_ids[order] << 32 | self.items // block_items
        entry_starts = _run_starts(keys)
        self.entry_keys = keys[entry_starts]
        self.entry_postings = np.append(entry_starts, len(keys)).astype(np.int32)
        self.entry_maxima = np.maximum.reduceat(self.weights, entry_starts)
        self.list_entries = np.searchsorted(
            self.entry_keys, np.arange(len(vocabulary) + 1) << 32
        )

    def asked_by(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct posting list ids of each query `terms[start:end]`, and per-query offsets into them."""
        positions = np.flatnonzero(self._may_hold.take(terms & len(self._may_hold) - 1))
        list_ids = self._vocabulary.get_indexer(terms[positions])
        positions = positions[list_ids >= 0]
        list_ids = list_ids[list_ids >= 0]
        match_starts = np.searchsorted(positions, starts)
        sizes = np.searchsorted(positions, ends) - match_starts
        pairs = np.sort(
            np.repeat(np.arange(len(starts)) << 32, sizes)
            | list_ids[concat_ranges(match_starts, sizes)]
        )
        pairs = pairs[_run_starts(pairs)]
        return pairs & 0xFFFFFFFF, np.searchsorted(
            pairs, np.arange(len(starts) + 1) << 32
        )


class BlockMaxIndex:
    """An index of (term, item, weight) postings. An item's score sums its weights over a query's distinct terms.

    Terms are 64-bit integers and the threshold must be positive. `term_popularity` estimates, per posting, how likely a
    query is to contain its term, and affects only performance. `entries_read` counts the entries read or probed.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        term_popularity: np.ndarray,
        threshold: float,
        block_items: int = 4,
    ) -> None:
        order = np.lexsort((terms, -term_popularity, items))
        terms = terms[order]
        items = items[order]
        weights = weights[order]
        cum_weights = np.append(0, np.cumsum(weights))
        non_essential = (
            cum_weights[1:] - cum_weights[np.searchsorted(items, items)]
            <= _NON_ESSENTIAL_SHARE * threshold
        )
        non_essential_weights = np.bincount(items, weights * non_essential)
        self._shortfalls = threshold - np.maximum.reduceat(
            non_essential_weights, np.arange(0, items[-1] + 1, block_items)
        )
        self._all = _PostingLists(terms, items, weights, block_items)
        self._leading = _PostingLists(
            terms[~non_essential],
            items[~non_essential],
            weights[~non_essential],
            block_items,
        )
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._block_items = block_items
        self.entries_read = 0

    def search(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Hit]:
        """Yield each (query, item, score) that reaches the threshold. Query `q` is `terms[starts[q]:ends[q]]`."""
        for queries, blocks in self._live_blocks(terms, starts, ends):
            unique_queries, query_idx = np.unique(queries, return_inverse=True)
            sizes = ends[unique_queries] - starts[unique_queries]
            offsets = lengths_to_offsets(sizes)
            list_ids, offsets = self._all.asked_by(
                terms[concat_ranges(starts[unique_queries], sizes)],
                offsets[:-1],
                offsets[1:],
            )
            n_cursors = np.diff(offsets)[query_idx]
            for start, end in iter_chunk_ranges(
                lengths_to_offsets(n_cursors), _BATCH_ENTRIES
            ):
                candidates = np.repeat(np.arange(start, end), n_cursors[start:end])
                probe_keys = (
                    list_ids[
                        concat_ranges(
                            offsets[query_idx[start:end]], n_cursors[start:end]
                        )
                    ]
                    << 32
                    | blocks[candidates]
                )
                entries = self._all.entry_keys.searchsorted(probe_keys)
                is_match = self._all.entry_keys.take(entries, mode="clip") == probe_keys
                self.entries_read += len(probe_keys)
                for candidate, item, score in self._wand(
                    candidates[is_match], entries[is_match]
                ):
                    yield int(queries[candidate]), item, score

    def _live_blocks(
        self, terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate (query, block) pairs that may contain a hit, as parallel arrays."""
        essential = self._leading
        list_ids, offsets = essential.asked_by(terms, starts, ends)
        first_entries = essential.list_entries[list_ids]
        n_entries = essential.list_entries[list_ids + 1] - first_entries
        entry_offsets = lengths_to_offsets(n_entries)[offsets]
        for start, end in iter_chunk_ranges(entry_offsets, _BATCH_ENTRIES):
            entries = concat_ranges(
                first_entries[offsets[start] : offsets[end]],
                n_entries[offsets[start] : offsets[end]],
            )
            queries = start + offsets_to_segment_ids(entry_offsets[start : end + 1])
            pair_ids, pair_keys = pd.factorize(
                queries << 32 | essential.entry_keys[entries] & 0xFFFFFFFF
            )
            upper_bounds = np.bincount(pair_ids, essential.entry_maxima[entries])
            candidate_keys = pair_keys[
                upper_bounds
                >= self._shortfalls[pair_keys & 0xFFFFFFFF] - 2 * _ROUNDING_TOLERANCE
            ]
            self.entries_read += len(entries)
            if len(candidate_keys):
                yield candidate_keys >> 32, candidate_keys & 0xFFFFFFFF

    def _wand(self, candidates: np.ndarray, entries: np.ndarray) -> Iterator[Hit]:
        """Run WAND on each candidate (query, block) pair, with one cursor per matching entry."""
        items = self._all.items
        posting_offsets = self._all.entry_postings
        cursors = posting_offsets[entries]
        while len(candidates):
            order = np.argsort(
                candidates * self._block_items + items[cursors] % self._block_items
            )
            candidates = candidates[order]
            entries = entries[order]
            cursors = cursors[order]
            offsets = np.append(_run_starts(candidates), len(candidates))
            segment_ids = offsets_to_segment_ids(offsets)

            # The pivot is the first item at which the cumulative sum of the cursors' maxima reaches the threshold.
            cum_maxima = np.append(0, np.cumsum(self._all.entry_maxima[entries]))
            pivot_idx = np.maximum(
                cum_maxima.searchsorted(
                    cum_maxima[offsets[:-1]] + self._threshold - _ROUNDING_TOLERANCE
                )
                - 1,
                offsets[:-1],
            )
            pivots = np.where(
                pivot_idx < offsets[1:], items[cursors.take(pivot_idx, mode="clip")], -1
            )

            ends = posting_offsets[entries + 1]
            scores = np.zeros(len(pivots))
            to_advance = np.flatnonzero(items[cursors] <= pivots[segment_ids])
            while len(to_advance):
                at_pivot = to_advance[
                    items[cursors[to_advance]] == pivots[segment_ids[to_advance]]
                ]
                scores += np.bincount(
                    segment_ids[at_pivot],
                    self._all.weights[cursors[at_pivot]],
                    len(scores),
                )
                cursors[to_advance] += 1
                to_advance = to_advance[cursors[to_advance] < ends[to_advance]]
                to_advance = to_advance[
                    items[cursors[to_advance]] <= pivots[segment_ids[to_advance]]
                ]
            hits = np.flatnonzero(scores >= self._threshold)
            yield from zip(
                candidates[offsets[hits]].tolist(),
                pivots[hits].tolist(),
                scores[hits].tolist(),
                strict=True,
            )

            is_active = (pivots[segment_ids] >= 0) & (cursors < ends)
            candidates = candidates[is_active]
            entries = entries[is_active]
            cursors = cursors[is_active]


def compute_bm25_weights(
    term_freqs: np.ndarray,
    doc_freqs: np.ndarray,
    lengths: np.ndarray,
    n_items: int,
    mean_length: float,
) -> np.ndarray:
    """Compute each posting's BM25 weight from its term frequency, document frequency and item length."""
    idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return (
        idf
        * term_freqs
        * (K1 + 1)
        / (term_freqs + K1 * (1 - B + B * lengths / mean_length))
    )
