"""Test that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.test_tokens import ids_of
from tests.llm.texts import EDGE_CASE_ROWS, sort_rows
from wordpairs.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from wordpairs.llm.packing_plan import plan_sequences
from wordpairs.llm.queries import CASED_TOKENIZER
from wordpairs.llm.tokenizing import resolve_tokenizer_path


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, gap: int = 0) -> int:
    """Find the optimal sequence count by exhaustive search; a piece starts a new sequence if it exceeds the remaining `gap`."""
    sequence_counts = []
    for i, length in enumerate(lengths):
        remaining = lengths[:i] + lengths[i + 1 :]
        needs_new_sequence = length > gap
        sequence_counts.append(
            needs_new_sequence
            + fewest_sequences(
                remaining, capacity, (capacity if needs_new_sequence else gap) - length
            )
        )
    return min(sequence_counts, default=0)


def test_small_plans_are_usually_optimal_and_at_most_one_sequence_over():
    rng = np.random.default_rng(0)
    excess_counts = Counter()
    for max_length in (10, 15, 20, 30) * 75:
        lengths = tuple(
            sorted(rng.integers(1, max_length + 1, rng.integers(1, 11)).tolist())
        )
        excess_counts[
            sum(repeats for _, repeats in plan_sequences(Counter(lengths), 30))
            - fewest_sequences(lengths, 30)
        ] += 1
    assert (
        set(excess_counts) <= {0, 1}
        and excess_counts[1] <= 0.02 * excess_counts.total()
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_exactly_once(length_counts):
    used_counts = Counter()
    for pattern, repeats in plan_sequences(length_counts, 30):
        assert sum(pattern) <= 30 and repeats > 0
        for length in pattern:
            used_counts[length] += repeats
    assert used_counts == length_counts


def test_filling_gaps_with_up_to_three_pieces_beats_best_fit_decreasing():
    lengths = [60, 40] * 6 + [44, 29, 27] * 6 + [33, 23, 22, 22] * 6
    assert sorted(plan_sequences(Counter(lengths), 100)) == [
        ((33, 23, 22, 22), 6),
        ((44, 29, 27), 6),
        ((60, 40), 6),
    ]
    assert best_fit_decreasing(lengths, 100) > 18


def test_patterns_use_only_available_pieces():
    assert plan_sequences({4: 1, 3: 1}, 10) == [((4, 3), 1)]
    assert plan_sequences({5: 3}, 10) == [((5, 5), 1), ((5,), 1)]


@pytest.mark.parametrize(("n_pieces", "waste"), [(2000, 0.005), (1_000_000, 0.0005)])
def test_realistic_lengths_pack_close_to_lower_bound(n_pieces, waste):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, n_pieces).astype(int) % 1024 + 1
    )
    n_sequences = sum(
        repeats for _, repeats in plan_sequences(Counter(lengths.tolist()), 1024)
    )
    assert n_sequences <= lengths.sum() / 1024 * (1 + waste)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        plan_sequences({length: 1}, 10)


def test_edge_case_documents_round_trip_through_sequences(odd_docs):
    pieces_df = tokenize_into_pieces(
        odd_docs, resolve_tokenizer_path(CASED_TOKENIZER), capacity=64, end_id=2
    )
    packed_df = pack_pieces(
        pieces_df.withColumns(
            {name: lit("extra") for name in ("key", "rank", "offset")}
        ),
        64,
    )
    sequences = {
        sequence_id: np.frombuffer(token_ids, "<u4").tolist()
        for sequence_id, *_, token_ids in collect_sorted_rows(
            assemble_sequences(packed_df)
        )
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 64
    )

    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_ids = [*ids_of(text), 2]
        for piece_index, end in enumerate(range(len(token_ids), 0, -64)[::-1]):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(end - 64, 0),
                    token_ids[max(end - 64, 0) : end],
                    "extra",
                )
            )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
            row.key,
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input_produces_no_sequences(no_docs):
    assert (
        collect_sorted_rows(
            pack_pieces(
                tokenize_into_pieces(
                    no_docs, resolve_tokenizer_path(CASED_TOKENIZER), 64, 2
                ),
                64,
            )
        )
        == []
    )
