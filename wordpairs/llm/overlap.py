"""Detects whether a passage leaks a test item by n-gram overlap. The result depends only on that item and passage."""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np

from wordpairs.llm.batches import concat_ranges
from wordpairs.llm.words import window_hashes

FULL = "full"
QUESTION = "question"
ANSWER = "answer"
# Ordered by increasing severity.
LEAK_KINDS = ANSWER, QUESTION, FULL


def merge_intervals(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each key's overlapping or adjacent intervals into disjoint intervals."""
    starts = np.sort(keys << 32 | starts)
    ends = np.sort(keys << 32 | ends)
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _span_overlap_ratios(
    part: np.ndarray, passage: np.ndarray, ngram_size: int, span: int
) -> np.ndarray:
    """For the span starting at each passage word, return the fraction of `part`'s words covered by shared n-grams.

    Each n-gram, and then each word, is represented by the intervals of spans that contain it. This keeps the cost
    near linear even when both texts repeat a single word many times.
    """
    width = min(ngram_size, len(part))
    if not 0 < width <= len(passage):
        return np.zeros(len(passage))
    part_hashes = window_hashes(part, width)
    passage_hashes = window_hashes(passage, width)
    order = np.argsort(part_hashes)
    part_hashes = part_hashes[order]
    ngrams = part_hashes.searchsorted(passage_hashes)
    matches = np.flatnonzero(part_hashes.take(ngrams, mode="clip") == passage_hashes)
    if not len(matches):
        return np.zeros(len(passage))

    ngrams, starts, ends = merge_intervals(
        ngrams[matches], np.maximum(matches + width - span, 0), matches + 1
    )
    counts = part_hashes.searchsorted(part_hashes[ngrams], "right") - ngrams
    word_indices = np.add.outer(
        order[concat_ranges(ngrams, counts)], np.arange(width)
    ).ravel()
    _, starts, ends = merge_intervals(
        word_indices, starts.repeat(counts * width), ends.repeat(counts * width)
    )
    deltas = np.bincount(starts, minlength=len(passage) + 1) - np.bincount(
        ends, minlength=len(passage) + 1
    )
    return np.cumsum(deltas[:-1]) / len(part)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a passage leaks a test item.

    The passage must reach `min_score` times the item's own BM25 score. The matches must then fall within one span of
    `stretch` times the item's word count plus `slack_words`. Overlap is the fraction of question or answer words
    covered by n-grams of length `run_words` that also occur in the span. A shorter part must match in full.

    A leak is `full` if both overlaps reach `min_overlap`. Otherwise it is a `question` or `answer` leak if that part
    reaches `min_lone_overlap`, which counts as `full` when the item has no other part.
    """

    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    min_lone_overlap: float = 0.8
    stretch: int = 2
    slack_words: int = 8

    def __post_init__(self) -> None:
        ratios = self.min_score, self.min_overlap, self.min_lone_overlap
        if (
            min(self.run_words, self.stretch) < 1
            or self.slack_words < 0
            or not all(0 < ratio <= 1 for ratio in ratios)
        ):
            raise ValueError(
                "Shares lie above 0 and up to 1, a run has a word, and a span is no shorter than its item"
            )

    def span(self, n_words: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum span of a leak, in words, for an item of `n_words` words."""
        return self.stretch * n_words + self.slack_words

    def _judge(
        self, question: np.ndarray, answer: np.ndarray, passage: np.ndarray
    ) -> tuple:
        """Return a mask per leak kind, most severe first, and both overlap ratios, all indexed by span start."""
        span = self.span(len(question) + len(answer))
        q_ratio, a_ratio = (
            _span_overlap_ratios(part, passage, self.run_words, span)
            for part in (question, answer)
        )
        has_question = q_ratio >= self.min_lone_overlap
        has_answer = a_ratio >= self.min_lone_overlap
        has_both = np.minimum(q_ratio, a_ratio) >= self.min_overlap
        is_full = (
            has_both if len(question) and len(answer) else has_question | has_answer
        )
        return (
            {FULL: is_full, QUESTION: has_question, ANSWER: has_answer},
            q_ratio,
            a_ratio,
        )

    def verify(
        self, question: np.ndarray, answer: np.ndarray, passage: np.ndarray
    ) -> tuple[int, float, float] | None:
        """Return the passage's most severe leak as its index in `LEAK_KINDS` and both overlap ratios, or None.

        Inputs are arrays of word hashes. Ties are broken by highest question overlap, then highest answer overlap.
        """
        masks, q_ratio, a_ratio = self._judge(question, answer, passage)
        for kind, mask in masks.items():
            if mask.any():
                return LEAK_KINDS.index(kind), *max(
                    zip(q_ratio[mask].tolist(), a_ratio[mask].tolist(), strict=True)
                )
        return None

    def locate(
        self,
        question: np.ndarray,
        answer: np.ndarray,
        passage: np.ndarray,
        kinds: Collection[str],
    ) -> set[tuple[int, int]]:
        """Return the word range from the first to the last shared n-gram of each span that matches any of `kinds`."""
        masks = self._judge(question, answer, passage)[0]
        span = self.span(len(question) + len(answer))
        span_starts = np.flatnonzero(np.any([masks[kind] for kind in kinds], axis=0))
        starts = np.full(len(span_starts), len(passage))
        ends = np.zeros(len(span_starts), int)
        for part in (question, answer):
            if 0 < (width := min(self.run_words, len(part))) <= len(passage):
                matches = np.flatnonzero(
                    np.isin(window_hashes(passage, width), window_hashes(part, width))
                )
                lo = matches.searchsorted(span_starts)
                hi = matches.searchsorted(span_starts + span - width, "right")
                has_match = lo < hi
                starts[has_match] = np.minimum(
                    starts[has_match], matches[lo[has_match]]
                )
                ends[has_match] = np.maximum(
                    ends[has_match], matches[hi[has_match] - 1] + width
                )
        return set(zip(starts.tolist(), ends.tolist(), strict=True))
