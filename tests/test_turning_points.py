"""Tests for turning point detection, using synthetic shifts in word contexts."""

import random

from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.analysis.turning_points import detect_turning_points

SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"


def test_detects_decade_of_persistent_shift_despite_noise(frame):
    rng = random.Random(1)
    turning_decades = {"early": 1920, "late": 1970, "steady": 9999}
    # Even without a shift, a word's contexts overlap by only about a third between any two decades.
    rows = [
        (
            decade,
            word,
            f"{word}{decade >= turning_decade}{context_id}",
            rng.uniform(0.2, 0.6),
        )
        for word, turning_decade in turning_decades.items()
        for decade in range(1900, 2000, 10)
        for context_id in rng.sample(range(90), 30)
    ]
    early, late, steady = collect_sorted_rows(
        detect_turning_points(frame(SCORES_SCHEMA, rows)),
        "word",
        "turning_decade",
        "shift",
    )
    assert [early, late] == approx_rows([("early", 1920, 1.0), ("late", 1970, 1.0)])
    assert steady[2] < 0.15


def test_detects_turning_point_with_decade_gaps_and_word_position_change(frame):
    rows = [(decade, "word", "x", 0.5) for decade in (1800, 1900)] + [
        (1900, "word", "z", -0.9)
    ]
    rows += [(decade, "x", "word", 0.4) for decade in (1950, 1990)] + [
        (1990, "word", "x", 0.3)
    ]
    result_df = detect_turning_points(
        frame(SCORES_SCHEMA, rows), min_contexts=1
    ).filter("word = 'word'")
    assert collect_sorted_rows(result_df) == approx_rows(
        [("word", 1950, 2, 2, 0.9, 0.3, 2 / 3)]
    )


def test_no_turning_point_for_short_history_or_no_recurring_context(frame):
    rows = [(decade, "brief", "x", 0.5) for decade in (1900, 1910, 1920)]
    rows += [
        (decade, "restless", f"x{decade}", 0.5) for decade in range(1900, 2000, 10)
    ]
    assert (
        collect_sorted_rows(
            detect_turning_points(frame(SCORES_SCHEMA, rows), min_contexts=1)
        )
        == collect_sorted_rows(detect_turning_points(frame(SCORES_SCHEMA)))
        == []
    )
