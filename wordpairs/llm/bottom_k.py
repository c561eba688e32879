"""Bottom-k MinHash: the k smallest values of one hash function over a document's shingles.

The k smallest values across two sketches are a uniform sample of the union of the two sets, and the fraction present
in both estimates the Jaccard similarity. All filters here derive from one bound: the maximum number of values in that
sample that a truly similar pair may fail to share.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest

from wordpairs.llm.batches import offsets_to_segment_ids
from wordpairs.llm.words import rolling_reduce, split_words, window_hashes


def _dense_rank(values: pa.Array) -> np.ndarray:
    """Dictionary-encode the values as dense integer ids, in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


@dataclass(frozen=True)
class ShingleSimilarity:
    """Documents are similar if their sets of `shingle_words`-word shingles reach `percent` Jaccard similarity.

    ASCII letters are lowercased. A text with fewer words forms one shingle, and a text with no words matches nothing.
    `miss_chance` bounds the false negative probability for a pair exactly at the threshold; above it, the probability
    falls steeply.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles and sketches cannot be empty, and the percentage must be 1 to 100"
            )

    @cached_property
    def allowance(self) -> int:
        """The maximum number of mismatches allowed in a similar pair's full union sample, from the binomial tail."""
        size = self.sketch_size
        p_mismatch = 1 - self.percent / 100
        tail_prob = 0.0
        for mismatches in range(size, 0, -1):
            tail_prob += (
                comb(size, mismatches)
                * p_mismatch**mismatches
                * (1 - p_mismatch) ** (size - mismatches)
            )
            if tail_prob > self.miss_chance:
                return mismatches
        return 0

    def indexed_values(self, sketch_length: Column) -> Column:
        """Return the number of sketch values to index for prefix filtering.

        Under any fixed global order, a prefix of this length includes the first value shared with a similar sketch.
        """
        sampled_bound = self.allowance - (self.sketch_size - sketch_length)
        exact_bound = floor(sketch_length * (100 - self.percent) / 100)
        return (greatest(sampled_bound, exact_bound) + 1).cast("int")

    def exact_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as small, sorted, collision-free ids, comparable only within one call."""
        words = split_words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Pad with zeros so that a text shorter than the shingle width still forms one shingle.
        padded = np.insert(
            _dense_rank(words.strings()) + 1, np.repeat(words.bounds[1:], width - 1), 0
        )
        shingles = rolling_reduce(
            padded, width, lambda left, right: _dense_rank(pa.array(left << 32 | right))
        )
        n_words = np.diff(words.bounds)
        starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
        ends = starts + np.maximum(n_words - width + 1, n_words > 0)
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order. The first `sketch_size` form its sketch."""
        words = split_words(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles = window_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            is_short = end - start < width
            doc_shingles = (
                window_hashes(hashes[start:end], end - start)
                if is_short
                else shingles[start : end - width + 1]
            )
            yield _sorted_unique(doc_shingles.view(np.int64))

    def plausible_pairs(
        self, sketches: pa.ListArray, sizes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune the `candidates` pair matrix using set sizes and sketch overlap within the union sample."""
        offsets = sketches.offsets.to_numpy() - sketches.offsets[0].as_py()
        sketch_ids = offsets_to_segment_ids(offsets)
        sketch_lengths = np.diff(offsets)
        _, value_ids, list_lengths = np.unique(
            sketches.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        # Build one column per posting list with at least two sketches, holding the value's rank in each sketch.
        postings = np.flatnonzero(list_lengths[value_ids] > 1)
        list_ids = (np.cumsum(list_lengths > 1) - 1)[value_ids[postings]]
        ranks = np.zeros((len(sizes), np.count_nonzero(list_lengths > 1)), np.int16)
        ranks[sketch_ids[postings], list_ids] = (
            postings - offsets[sketch_ids[postings]] + 1
        )

        plausible = candidates & (
            100 * np.minimum.outer(sizes, sizes)
            >= self.percent * np.maximum.outer(sizes, sizes)
        )
        for doc in np.flatnonzero(plausible.any(axis=1)):
            other_docs = np.flatnonzero(plausible[doc])
            doc_lists = np.flatnonzero(ranks[doc])
            other_ranks = ranks[other_docs[0] : other_docs[-1] + 1].take(
                doc_lists, axis=1
            )[other_docs - other_docs[0]]
            is_shared = other_ranks > 0
            union_ranks = (
                ranks[doc, doc_lists]
                + other_ranks
                - np.cumsum(is_shared, axis=1, dtype=np.int16)
            )
            n_shared = np.count_nonzero(
                is_shared & (union_ranks <= self.sketch_size), axis=1
            )
            sample_size = np.minimum(
                sketch_lengths[doc]
                + sketch_lengths[other_docs]
                - np.count_nonzero(is_shared, axis=1),
                self.sketch_size,
            )
            max_mismatches = (
                (sizes[doc] + sizes[other_docs])
                * (100 - self.percent)
                // (100 + self.percent)
            )
            plausible[doc, other_docs] = sample_size - n_shared <= np.minimum(
                max_mismatches, self.allowance
            )
        return plausible
