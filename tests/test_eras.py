"""Tests for era segmentation against a brute-force search over all segmentations of the decades."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.analysis.eras import (
    TIE_TOLERANCE,
    find_optimal_boundaries,
    language_eras,
)

COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"


@pytest.mark.parametrize(("n_decades", "n_eras"), [(12, 6), (9, 3), (4, 6)])
def test_eras_match_brute_force_segmentation(frame, n_decades, n_eras):
    rng = random.Random(n_decades)
    decades = rng.sample(range(0, 10_000, 10), n_decades + 1)
    pairs = [(w1, w2) for w1 in "abcdE" for w2 in "vwxyZ"]
    keys = [(decade, *pair) for decade in decades[1:] for pair in rng.sample(pairs, 15)]
    counts = [(*key, rng.choice([0, 1, 2, 30, 2**40])) for key in keys] + [
        (decades[0], "only", "zero", 0)
    ]
    selected = [row for row in counts if row[3] > 1]
    expected = brute_force.segment_language_eras(
        counts, [row[:3] for row in selected], n_eras, k=4
    )
    assert {row[0] for row in expected} == set(range(1, min(n_decades, n_eras) + 1))
    assert collect_sorted_rows(
        language_eras(
            frame(COUNTS_SCHEMA, counts), frame(COUNTS_SCHEMA, selected), n_eras, k=4
        )
    ) == approx_rows(expected)


def test_splits_eras_at_usage_change_and_excludes_stable_pairs(frame):
    rows = [
        (decade, "steam" if decade < 1930 else "jet", "engine", 2)
        for decade in range(1900, 2000, 10)
    ]
    counts_df = frame(
        COUNTS_SCHEMA, rows + [(decade, "cup", "tea", 1) for decade, *_ in rows]
    )
    assert collect_sorted_rows(
        language_eras(counts_df, counts_df, n_eras=2)
    ) == approx_rows(
        [
            (1, 1900, 1920, 1, "steam", "engine", 2 / 3 * np.log(10 / 3)),
            (2, 1930, 1990, 1, "jet", "engine", 2 / 3 * np.log(10 / 7)),
        ]
    )


@pytest.mark.parametrize(
    ("handicap", "cuts"), [(0, [0, 1, 2, 5]), (0.9, [0, 1, 2, 5]), (1.1, [0, 2, 3, 5])]
)
def test_ties_within_tolerance_prefer_earliest_boundaries(handicap, cuts):
    losses = np.where(np.tri(5, k=-1), np.inf, 0)
    losses[0, 0] = handicap * TIE_TOLERANCE
    assert find_optimal_boundaries(losses, 3) == cuts


@pytest.mark.parametrize(
    "rows", [[], [(1990, "a", "b", 0)], [(1990, "a", "b", 3), (1990, "a", "c", 4)]]
)
def test_returns_no_rows_for_fewer_than_two_decades(frame, rows):
    assert (
        collect_sorted_rows(
            language_eras(frame(COUNTS_SCHEMA, rows), frame(COUNTS_SCHEMA, rows))
        )
        == []
    )
