"""Tests for counting, pruning, scoring and selection."""

import math
from decimal import Decimal, localcontext

import pytest

from tests import brute_force, sample
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.functions.distributions import chi_square_tail
from wordpairs.functions.measures import g_squared
from wordpairs.operators.counting import bigram_counts
from wordpairs.operators.parsing import parse_ngrams
from wordpairs.operators.ranking import sort_collocations
from wordpairs.operators.scoring import explain_pairs, score_pairs
from wordpairs.operators.selection import (
    Thresholds,
    decade_npmi_sums,
    parse_threshold,
    select_collocations,
)
from wordpairs.plans.mining import build_mining_pipeline

COUNTS_SCHEMA = "c12 bigint, n bigint, c1 bigint, c2 bigint"
SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"


@pytest.fixture(scope="module")
def run(frame):
    records = parse_ngrams(frame("line string", sample.LINES))
    return build_mining_pipeline(
        records, frame("word string", sample.STOP_WORDS), Thresholds(0.5, 0.2)
    )


def test_sample_scores_match_expected_values(run):
    assert run.counts.count() == 18
    assert collect_sorted_rows(run.scores, "decade", "w1", "w2", "npmi") == approx_rows(
        sample.EXPECTED_SCORES, 1e-6
    )
    assert collect_sorted_rows(decade_npmi_sums(run.scores)) == approx_rows(
        [(1990, 1.953609), (2000, -0.261860)], 1e-6
    )


def test_pruned_pairs_still_count_towards_the_totals(run):
    pairs = collect_sorted_rows(
        explain_pairs(run.statistics), "w1", "w2", "c12", "n", "c1", "c2", "fate"
    )
    assert ("white", "wine", 3, 38, 4, 15, "scored") in pairs
    assert ("white", "car", 1, 38, 4, 11, "singleton") in pairs
    assert ("Hong", "Kong", 7, 38, 7, 7, "exclusive") in pairs
    assert ("aa", "xx", 2, 8, 4, 4, "independent") in pairs


@pytest.mark.parametrize(
    ("min_npmi", "rel_min_npmi", "expected"),
    [
        (0.5, 0.2, "red wine, fast food, fast car, cold tea"),
        (0.5, 2, "red wine, fast food"),
        (2, 0.25, "red wine, fast food, cold tea"),
        (0, 0, "red wine, fast food, fast car, The wine, white wine, cold tea"),
        (2, 2, ""),
    ],
)
def test_selects_pairs_meeting_either_threshold(run, min_npmi, rel_min_npmi, expected):
    selected = sort_collocations(
        select_collocations(run.scores, Thresholds(min_npmi, rel_min_npmi))
    )
    assert ", ".join(f"{row.w1} {row.w2}" for row in selected.collect()) == expected


def test_small_decade_scores_match_known_values(frame):
    expected = [
        (14, 3933, 14, 16, 0.9763162444552307),
        (4, 3933, 5, 4, 0.9676174757799001),
        (3, 3933, 4, 3, 0.959924740589517),
        (3, 3933, 3, 4, 0.9599247405895169),
        (2, 3933, 3, 2, 0.9465368483869576),
    ]
    assert collect_sorted_rows(
        score_pairs(frame(COUNTS_SCHEMA, [row[:4] for row in expected]))
    ) == approx_rows(expected, 1e-12)


def test_counts_aggregate_by_decade_without_int32_overflow(frame):
    records = [
        ("a", "b", 1990, 2_000_000_000),
        ("a", "b", 1999, 2_000_000_000),
        ("a", "b", 9, 0),
    ]
    counts = bigram_counts(
        frame("w1 string, w2 string, year int, occurrences bigint", records)
    )
    assert collect_sorted_rows(counts) == [
        (0, "a", "b", 0),
        (1990, "a", "b", 4_000_000_000),
    ]


def test_independence_check_uses_exact_arithmetic(frame):
    scale = 10**18
    assert (
        collect_sorted_rows(
            score_pairs(
                frame(
                    COUNTS_SCHEMA,
                    [
                        (2, 6, 3, 4),
                        (scale + 1, 4 * scale + 4, 2 * scale + 2, 2 * scale + 2),
                    ],
                )
            )
        )
        == []
    )


def test_scores_avoid_catastrophic_cancellation(frame):
    scale = 10**18
    counts = [
        (scale + 1, 4 * scale, 2 * scale, 2 * scale),
        (scale - 1, 4 * scale, 2 * scale, 2 * scale),
        (scale, scale + 3, scale + 1, scale),
    ]
    scored = collect_sorted_rows(score_pairs(frame(COUNTS_SCHEMA, counts)))
    assert len(scored) == len(counts)
    for c12, n, c1, c2, npmi in scored:
        with localcontext(prec=80):
            expected = (Decimal(c12 * n) / (c1 * c2)).ln() / (Decimal(n) / c12).ln()
        assert npmi == pytest.approx(float(expected), rel=1e-12, abs=0)


def test_undefined_values_are_null_and_never_scored(frame):
    counts = frame(
        COUNTS_SCHEMA,
        [(0, 0, 0, 0), (0, 9, 3, 4), (2, 8, 4, 4), (4, 4, 4, 4), (7, 28, 7, 7)],
    )
    assert collect_sorted_rows(score_pairs(counts)) == []
    assert [row[4:] for row in collect_sorted_rows(explain_pairs(counts))] == [
        (None, None, None, "zero"),
        (0.0, None, None, "zero"),
        (0.25, 0.0, 0.0, "independent"),
        (1.0, 0.0, None, "exclusive"),
        (0.25, pytest.approx(math.log(4)), 1.0, "exclusive"),
    ]


def test_selects_only_positive_scores_when_npmi_sum_is_zero(frame):
    values = [(1980, 0.25), (1980, -0.25), (1990, -0.1), (1990, -0.2), (1990, 0.3)]
    scores = frame(
        SCORES_SCHEMA, [(decade, "a", str(npmi), npmi) for decade, npmi in values]
    )
    assert collect_sorted_rows(
        select_collocations(scores, Thresholds(0.9, 0.9)), "npmi"
    ) == [(0.25,), (0.3,)]


def test_absolute_threshold_is_inclusive_within_floating_point_tolerance(frame):
    scores = frame(
        SCORES_SCHEMA,
        [
            (1990, "a", "equal", 0.5),
            (1990, "a", "noisy", 0.5 - 1e-15),
            (1990, "a", "low", 0.499999),
        ],
    )
    assert collect_sorted_rows(
        select_collocations(scores, Thresholds(0.5, 2)), "w2"
    ) == [("equal",), ("noisy",)]


def test_thresholds_are_finite_decimal_numbers():
    assert [parse_threshold(text) for text in (" 0.6 ", "5E-3", "-1", ".5", "+2.")] == [
        0.6,
        0.005,
        -1,
        0.5,
        2,
    ]
    for text in ("", "high", "0,5", "NaN", "inf", "1e999", "1_0", "0.5d", "٣"):
        with pytest.raises(ValueError, match="finite decimal number"):
            parse_threshold(text)
    for value in (None, "0.5", math.nan):
        with pytest.raises(ValueError, match="rel_min_npmi"):
            Thresholds(0.5, value)


def test_g_squared_with_empty_cells(frame):
    counts = [
        (10, 38, 12, 15),
        (5, 38, 13, 5),
        (2, 6, 4, 4),
        (7, 38, 7, 7),
        (2, 8, 4, 4),
    ]
    expected = [(*row, brute_force.compute_g_squared(*row)) for row in counts]
    assert collect_sorted_rows(
        frame(COUNTS_SCHEMA, counts).select("*", g_squared())
    ) == approx_rows(expected, 1e-12)


def test_chi_square_tail_matches_the_error_function(frame):
    statistics = [0.0, 1e-9, 0.3, 1.0, 3.84, 5.999, 6.0, 6.63, 10.0, 50.0, 700.0, 1e12]
    for statistic, p_value in collect_sorted_rows(
        frame("g2 double", statistics).select("g2", chi_square_tail("g2"))
    ):
        assert p_value == pytest.approx(
            math.erfc(math.sqrt(statistic / 2)), rel=1e-12, abs=0
        )
