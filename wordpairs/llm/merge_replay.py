"""Vectorized byte-pair encoding (BPE) that replays a vocabulary's merges over a batch of words.

The words are concatenated into one linked list of tokens. An inverted index maps each mergeable pair to its
positions. Merges are applied in rank order, each at all of its positions at once, and only the two pairs adjacent
to a merged token are looked up again. Merges that no word uses cost nothing.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordpairs.llm.batches import lengths_to_offsets, byte_view, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max
# Sentinel for word separators and for tokens that were merged into their left neighbour.
_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary whose ranks double as token ids. Two tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        by_id = {rank: token for token, rank in ranks.items()}
        if len(by_id) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "A byte-level vocabulary needs a token for every byte, and a rank of its own for each"
            )
        self.spellings = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs, self._merged = np.array(
            [*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T.copy()

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or `_NO_MERGE` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_MERGE)


class _PairIndex:
    """A priority queue of pair positions, keyed by merge rank. Stale entries are not removed when a pair changes."""

    def __init__(self) -> None:
        self._places: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions)[ranks != _NO_MERGE]
        )
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = np.flatnonzero(ranks != np.append(-1, ranks[:-1]))
        for rank, (start, end) in zip(
            ranks[starts].tolist(),
            pairwise([*starts.tolist(), len(ranks)]),
            strict=True,
        ):
            if rank not in self._places:
                self._places[rank] = []
                heapq.heappush(self._ranks, rank)
            self._places[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its distinct positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        positions = np.sort(np.concatenate(self._places.pop(rank)))
        return rank, positions[positions != np.append(-1, positions[:-1])]


class _MergeState:
    """A doubly linked list of all tokens. `_ranks[i]` is the merge rank of the token at `i` and its successor."""

    def __init__(
        self, vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._index = _PairIndex()
        self._tokens = np.insert(symbols, offsets, _NO_TOKEN)
        self._separators = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._previous = positions - 1
        self._following = positions + 1
        self._ranks = vocabulary.merged(self._tokens, np.roll(self._tokens, -1)).astype(
            np.int32
        )
        self._index.add(positions, self._ranks)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self._index:
            rank, positions = self._index.pop()
            if len(positions := positions[self._ranks[positions] == rank]):
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self._tokens != _NO_TOKEN)
        return self._tokens[token_positions], token_positions.searchsorted(
            self._separators
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each chain of overlapping pairs, as in `aaaa`, starting with the first."""
        overlaps = positions[1:] == self._following[positions[:-1]]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - chain_starts) % 2 == 0]

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = self._without_overlaps(candidates)
        removed = self._following[positions]
        before = self._previous[positions]
        after = self._following[removed]
        merged = np.full(len(positions), rank)
        # Merges apply left to right within a word, so the left neighbour may itself be a newly merged token.
        adjacent = np.flatnonzero(after[:-1] == positions[1:])
        left_tokens = self._tokens[before]
        before[adjacent + 1], left_tokens[adjacent + 1] = positions[adjacent], rank
        left_ranks = self._vocabulary.merged(left_tokens, merged)
        right_ranks = self._vocabulary.merged(merged, self._tokens[after])

        has_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        if has_lower_rank.any():
            # A new lower-ranked pair may consume a token needed by later merges in the same word, so defer those.
            word_ids = self._separators.searchsorted(positions)
            ready = word_ids != np.append(
                -1, np.maximum.accumulate(np.where(has_lower_rank, word_ids, -1))[:-1]
            )
            positions = positions[ready]
            removed = removed[ready]
            before = before[ready]
            after = after[ready]
            left_ranks = left_ranks[ready]
            right_ranks = right_ranks[ready]
            self._index.add(candidates, self._ranks[candidates])

        self._tokens[positions], self._tokens[removed] = rank, _NO_TOKEN
        self._following[positions], self._previous[after] = after, positions
        self._ranks[removed], self._ranks[positions], self._ranks[before] = (
            _NO_MERGE,
            right_ranks,
            left_ranks,
        )
        updated = np.concatenate([before, positions])
        self._index.add(updated, self._ranks[updated])


def replay_merges(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the words and return their concatenated 32-bit token ids and the word offsets into them.

    A word that is already in the vocabulary becomes a single token. For any other word, the result is equivalent to
    repeatedly merging its lowest-ranked pair, breaking ties by leftmost position.
    """
    data, offsets = byte_view(words)
    whole_word_ids = (
        pc.index_in(words, vocabulary.spellings).fill_null(_NO_TOKEN).to_numpy()
    )
    is_token = whole_word_ids != _NO_TOKEN
    lengths = np.where(is_token, 1, np.diff(offsets))
    symbols = vocabulary.byte_ids[data[concat_ranges(offsets[:-1], lengths)]]
    offsets = lengths_to_offsets(lengths)
    symbols[offsets[:-1][is_token]] = whole_word_ids[is_token]
    return _MergeState(vocabulary, symbols, offsets).run()
