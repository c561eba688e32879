"""Small test cases with hand-computed results, covering ties, boundaries and missing values."""

from math import log, log2

import pytest

from tests import sample
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.analysis import (
    calibration,
    comparison,
    history,
    reports,
    spelling,
    stop_words,
)
from wordpairs.analysis.gaps import count_skip_bigrams
from wordpairs.analysis.passages import extract_key_phrases
from wordpairs.analysis.significance import with_association_measures
from wordpairs.learning.next_words import predict_top_followers
from wordpairs.operators import periods
from wordpairs.operators.cleaning import clean_lines
from wordpairs.operators.counting import all_time_counts, bigram_counts, word_counts
from wordpairs.operators.joins import PERIOD_SCOPE
from wordpairs.operators.selection import filter_min_npmi, filter_rel_npmi
from wordpairs.plans.mining import top_pairs_per_period
from wordpairs.queries.catalog import QUERIES
from wordpairs.sources.tables import SCHEMAS

SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"
COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"
RECORDS_SCHEMA = "w1 string, w2 string, year int, occurrences bigint"
PAGES_SCHEMA = "page_id bigint, book_id bigint, page_no int, year int, text string"


def npmi(c12: int, c1: int, c2: int, n: int) -> float:
    return log(c12 * n / (c1 * c2)) / log(n / c12)


@pytest.fixture(scope="module")
def query(spark, frame, tmp_path_factory):
    """Return a function that runs a catalog query against the sample corpus and its supporting tables."""
    data_dir = tmp_path_factory.mktemp("sample")
    stop_lists = {
        "eng": sample.STOP_WORDS,
        "eng_revised": [*sample.STOP_WORDS, "food", None],
    }
    fiction = [
        ("white", "car", 1990, 1),
        ("white", "car", None, 9),
        ("white", "car", 1990, -1),
        ("a", "car", 1990, 9),
    ]
    reviewed = [
        (1990, "red", "wine"),
        (1990, "red", "car"),
        (1995, "red", "wine"),
        (1990, "Red", "wine"),
    ]
    reviewed += [(None, "red", "wine"), (1990, "Hong", "Kong"), (1990, "red", "wine")]
    tables = {
        "bigram_lines": [
            (i, "s", None, line) for i, line in enumerate([*sample.LINES, None])
        ],
        "stop_lines": [
            (name, *entry)
            for name, words in stop_lists.items()
            for entry in enumerate(words)
        ],
        "fiction_bigrams": fiction,
        "pair_reviews": [
            (i, None if i == 6 else f"label {i}", *pair)
            for i, pair in enumerate(reviewed)
        ],
    }
    for name, rows in tables.items():
        frame(SCHEMAS.get(name, RECORDS_SCHEMA), rows).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda name: QUERIES[name](spark, str(data_dir))


def test_top_score_changes_require_consecutive_decades_and_nonzero_change(frame):
    changes = {
        "b": (0.1, 0.4),
        "a": (0.2, 0.5),
        "c": (0.1, 0.2),
        "down": (0.5, -0.1),
        "flat": (0.3, 0.3 + 1e-11),
    }
    scores = [
        (1980 + 10 * i, word, "x", score)
        for word, series in changes.items()
        for i, score in enumerate(series)
    ]
    assert collect_sorted_rows(
        history.find_top_score_changes(
            frame(
                SCORES_SCHEMA,
                [*scores, (1970, "gap", "x", 0.0), (1990, "gap", "x", 0.9)],
            ),
            k=2,
        )
    ) == [
        (1990, "falling", 1, "down", "x", 0.5, -0.1),
        (1990, "rising", 1, "a", "x", 0.2, 0.5),
        (1990, "rising", 2, "b", "x", 0.1, 0.4),
    ]


def test_frequency_smoothing_window_spans_three_years_on_each_side(frame):
    pair_records = [
        ("a", "b", 1990, 1),
        ("a", "b", 1991, 0),
        ("a", "b", 1993, 2),
        ("a", "b", 1997, 5),
    ]
    yearly_counts = frame(
        RECORDS_SCHEMA,
        [*pair_records, ("x", "y", 1990, 9), ("x", "y", 1992, 8), ("x", "y", 1994, 20)],
    )
    series = history.compute_frequency_series(
        yearly_counts,
        frame(SCORES_SCHEMA, [(1520, "a", "b", 0.9), (1530, "a", "b", 0.9)]),
    )
    assert collect_sorted_rows(
        series, "year", "per_million", "smoothed"
    ) == approx_rows(
        [(1990, 1e5, 3e6 / 20), (1993, 1e6, 3e6 / 40), (1997, 1e6, 5e6 / 25)]
    )


def test_score_trends_skip_missing_decades_and_clamp_projection(frame):
    scores = [
        (1900 + 10 * step, "gaps", "x", 0.1 * step - 0.2) for step in (0, 1, 2, 5, 6)
    ]
    scores += [(1900 + 10 * step, "steep", "x", -0.24 * step) for step in range(5)]
    scores += [(1900 + 10 * step, "brief", "x", 0.5) for step in range(4)]
    expected = [("gaps", "x", 5, 1960, 0.1, 0.5), ("steep", "x", 5, 1940, -0.24, -1.0)]
    assert collect_sorted_rows(
        history.fit_score_trends(frame(SCORES_SCHEMA, scores))
    ) == approx_rows(expected)


def test_context_drift_distinguishes_word_position_and_ignores_negative_scores(frame):
    scores = [
        (1900, "w", "a", 0.3),
        (1900, "w", "b", 0.4),
        (1910, "w", "a", 0.8),
        (1910, "b", "w", 0.6),
    ]
    scores += [(1910, "w", "b", -0.9), (1920, "w", "c", 0.5), (1920, "w", "d", 0.5)]
    scores += [(1930, "w", "c", 0.5), (1940, "w", "c", 0.5), (1940, "w", "d", 0.5)]
    expected = [("w", 1910, 2, 2, 1, 0.3 * 0.8 / 0.5), ("w", 1920, 2, 2, 0, 0.0)]
    assert collect_sorted_rows(
        history.compute_context_drift(frame(SCORES_SCHEMA, scores), min_contexts=2)
    ) == approx_rows(expected)


def test_distinctive_pairs_require_shared_decade_and_min_count(frame):
    main = [
        ("b", "x", 1990, 20),
        ("a", "x", 1995, 20),
        ("even", "x", 1990, 10),
        ("rare", "x", 1990, 19),
    ]
    fiction = [("even", "x", 1999, 10), ("tale", "x", 1990, 59)]
    pooled = comparison.union_corpora(
        frame(RECORDS_SCHEMA, [*main, ("old", "x", 1900, 50)]),
        frame(RECORDS_SCHEMA, fiction),
    )
    assert collect_sorted_rows(
        comparison.find_distinctive_pairs(comparison.count_pooled_pairs(pooled))
    ) == approx_rows(
        [
            (1990, "fiction", 1, "tale", "x", 0, 59, log2(119)),
            (1990, "main", 1, "a", "x", 20, 0, -log2(41)),
            (1990, "main", 2, "b", "x", 20, 0, -log2(41)),
        ]
    )


def test_pooling_retains_pair_seen_once_in_each_corpus(query):
    pooled = query("pool_corpora").filter("w1 = 'white' OR w2 = 'food'")
    assert collect_sorted_rows(pooled) == approx_rows(
        [
            (1990, "fast", "food", 5, 0, npmi(5, 13, 5, 39)),
            (1990, "white", "car", 1, 1, npmi(2, 5, 12, 39)),
            (1990, "white", "wine", 3, 0, npmi(3, 5, 15, 39)),
        ]
    )


def test_sliding_period_spans_decade_boundary(frame):
    records = [
        ("a", "x", 1999, 1),
        ("a", "x", 2000, 1),
        ("a", "w", 1995, 1),
        ("a", "w", 2004, 1),
    ]
    records += [("b", "z", 1997, 4), ("a", "x", 1994, 0), ("c", "c", 2005, 9)]
    top_pairs = top_pairs_per_period(
        periods.with_sliding_periods(frame(RECORDS_SCHEMA, records)), PERIOD_SCOPE
    )
    assert collect_sorted_rows(top_pairs) == approx_rows(
        [(1995, 1, "a", "w", 2, 0.5), (1995, 2, "a", "x", 2, 0.5)]
    )


def test_pair_pruned_at_year_grain_still_counts_at_century_grain(frame):
    records = [
        ("a", "x", 1900, 1),
        ("a", "x", 1999, 1),
        ("a", "w", 1999, 2),
        ("b", "z", 1999, 4),
        ("a", "x", 2000, 2),
    ]
    top_pairs = top_pairs_per_period(
        periods.explode_time_grains(frame(RECORDS_SCHEMA, records)),
        periods.GRAIN_PERIOD,
        k=1,
    )
    assert collect_sorted_rows(top_pairs) == approx_rows(
        [
            ("all", 0, 1, "a", "x", 4, npmi(4, 6, 4, 10)),
            ("century", 1900, 1, "a", "w", 2, 0.5),
            ("year", 1999, 1, "a", "w", 2, npmi(2, 3, 2, 7)),
        ]
    )


def test_association_measures_and_their_ranks(frame):
    large_count = 10**12
    pairs = [
        (1990, "b", "x", 4, 10, 10, 100),
        (1990, "a", "x", 4, 10, 10, 100),
        (1990, "c", "x", 9, 10, 40, 200),
    ]
    pairs += [
        (1520, "d", "x", large_count, 2 * large_count, 2 * large_count, 8 * large_count)
    ]
    statistics = frame(f"{COUNTS_SCHEMA}, c1 bigint, c2 bigint, n bigint", pairs)
    measures = with_association_measures(statistics.selectExpr("*", "0D AS npmi"))
    assert collect_sorted_rows(measures, "w1", *measures.columns[4:]) == [
        pytest.approx(("a", 1.5, 0.4, 4 * log(4), 2, 1)),
        pytest.approx(("b", 1.5, 0.4, 4 * log(4), 3, 2)),
        pytest.approx(("c", 7 / 3, 0.36, 9 * log(4.5), 1, 3)),
        pytest.approx(("d", 500_000, 0.5, large_count * log(2), 1, 1)),
    ]


def test_decade_profile_includes_decades_without_scores(query):
    assert collect_sorted_rows(query("decade_profile")) == approx_rows(
        [
            (1970, 4, 1, 2, 0, 1, 0, 0, 0, None),
            (1980, 8, 4, 4, 0, 0, 4, 0, 0, None),
            (1990, 38, 8, 9, 1, 1, 0, 6, 5, 1.953610),
            (2000, 6, 5, 6, 4, 0, 0, 1, 1, -0.261860),
        ],
        1e-5,
    )


def test_well_attested_requires_twenty_occurrences_three_years_and_ten_books(frame):
    yearly_fields = {
        "just": ["1\t1\t4", "1\t1\t06", "18"],
        "rare": ["1\t1\t4", "1\t1\t6", "17"],
    }
    yearly_fields |= {
        "brief": ["0\t1\t4", "1\t1\t6", "19"],
        "narrow": ["1\t1\t9", "1\t1\t-5", "18\t1\tmany"],
    }
    lines = [
        f"{word} x\t{1990 + i}\t{fields}"
        for word, entries in yearly_fields.items()
        for i, fields in enumerate(entries)
    ]
    counts = bigram_counts(
        clean_lines(frame("line string", lines), frame("word string")),
        *reports.dispersion_aggregates(),
    )
    assert collect_sorted_rows(reports.filter_well_attested(counts)) == [
        (1990, "just", "x", 20, 3, 10)
    ]


def test_partner_lists_are_truncated_sorted_and_never_null(frame):
    scores = [
        (1990, "ha", "b", 0.6),
        (1990, "ha", "B", 0.6 - 1e-11),
        (1990, "ha", "ha", 0.7),
    ]
    assert collect_sorted_rows(
        reports.find_word_partners(frame(SCORES_SCHEMA, scores), k=2)
    ) == [
        ("B", 1990, 0, 1, [], ["ha"]),
        ("b", 1990, 0, 1, [], ["ha"]),
        ("ha", 1990, 3, 1, ["ha", "B"], ["ha"]),
    ]


def test_top_percent_thresholds_round_up_and_count_ties_separately(frame):
    values = [0.9, 0.50002, 0.50002, 0.50001, -0.40005]
    scores = frame(
        SCORES_SCHEMA,
        [(1990, f"w{i}", "x", score) for i, score in enumerate(values)]
        + [(2000, "a", "b", -0.2)],
    )
    assert collect_sorted_rows(
        calibration.compute_top_percent_thresholds(scores, [20, 60, 61])
    ) == approx_rows(
        [
            (1990, 20, 5, 1, 0.9, 0.45),
            (1990, 60, 5, 3, 0.50002, 0.25001),
            (1990, 61, 5, 4, 0.50001, 0.250005),
        ]
        + [(2000, percent, 1, 1, -0.2, None) for percent in (20, 60, 61)]
    )


def test_evaluate_settings_is_independent_of_batch_size(frame):
    scores = frame(
        SCORES_SCHEMA,
        [(1990, "a", "x", 0.75), (1990, "b", "x", 0.5), (1990, "c", "x", -0.25)],
    )
    settings = frame(
        SCHEMAS["run_settings"],
        [(1, "0.5", "0.75"), (2, "9", "-1"), (3, "2", "3"), (4, None, "0")],
    )
    for batch_size in (2, 256):
        result = calibration.evaluate_settings(scores, settings, batch_size)
        assert collect_sorted_rows(result) == [
            (1, 1990, 2, 1, 2),
            (2, 1990, 0, 3, 3),
            (3, 1990, 0, 0, 0),
        ]
    assert (
        collect_sorted_rows(
            calibration.evaluate_settings(scores, settings.filter("setting_id = 4"))
        )
        == []
    )


def test_replication_rates_are_bucketed_by_power_of_ten(frame):
    even = [
        ("again", 9, True),
        ("weaker", 2, True),
        ("gone", 10, True),
        ("unselected", 50, False),
    ]
    odd = [("again", 500, True), ("weaker", 2, False), ("unselected", 50, True)]
    rows = [
        (1990, word, "x", c12, selected, split is odd)
        for split in (even, odd)
        for word, c12, selected in split
    ]
    rates = calibration.compute_replication_rates(
        frame(f"{COUNTS_SCHEMA}, selected boolean, odd_years boolean", rows)
    )
    assert collect_sorted_rows(rates) == [
        (1990, 1, 2, 2, 1, 0.5),
        (1990, 10, 1, 0, 0, 0.0),
    ]


def test_stop_word_candidates_count_distinct_partners_on_both_sides(frame):
    records = [
        ("The", "a", 1900, 2),
        ("The", "a", 1990, 3),
        ("The", "b", 1990, 1),
        ("ha", "ha", 1990, 4),
    ]
    pairs = all_time_counts(frame(RECORDS_SCHEMA, [*records, ("b", "unseen", 1990, 0)]))
    candidates = stop_words.find_stop_word_candidates(
        pairs, frame("word string", ["the", "the"]), k=3
    )
    assert collect_sorted_rows(candidates) == [
        (1, "The", 2, 6, True),
        (2, "ha", 2, 8, False),
        (3, "a", 1, 5, False),
    ]


def test_pair_with_new_stop_word_is_reported_as_lost(query):
    expected = [(1990, "fast", "food", "lost", True, 0.528875, None)]
    assert collect_sorted_rows(query("stop_list_change_impact")) == approx_rows(
        expected, 1e-6
    )


def test_change_is_direct_only_if_word_is_in_exactly_one_stop_list(frame):
    old = [(1990, "both", "x", 0.4, False), (1990, "same", "x", 0.6, True)]
    new = [
        (1990, "both", "x", 0.5, True),
        (1990, "same", "x", 0.7, True),
        (1990, "x", "freed", 0.9, True),
    ]
    changes = comparison.diff_selections(
        *(frame(f"{SCORES_SCHEMA}, selected boolean", run) for run in (old, new))
    )
    stop_lists = frame("word string", ["both", "freed"]), frame("word string", ["both"])
    expected = [
        (1990, "both", "x", "gained", 0.4, 0.5, False),
        (1990, "x", "freed", "gained", None, 0.9, True),
    ]
    assert (
        collect_sorted_rows(stop_words.flag_direct_changes(changes, *stop_lists))
        == expected
    )


def test_suspect_collocations_are_flagged_by_spelling(frame):
    pairs = [
        "Ho ho",
        "brRrr x",
        "brrr rx",
        "OLD X",
        "Ada Lund",
        "Red Wine",
        "Blue Sky",
        "A Lund",
        "McAda Lund",
    ]
    counts = frame(
        COUNTS_SCHEMA,
        [(1990, "red", "wine", 1), (1990, "blue", "sky", 0), (1980, "ada", "lund", 5)],
    )
    suspects = spelling.find_suspect_collocations(
        frame(SCORES_SCHEMA, [(1990, *pair.split(), 0.6) for pair in pairs]), counts
    )
    assert collect_sorted_rows(suspects, "w1", *spelling.SUSPECT_FLAGS) == [
        ("Ada", False, False, False, True),
        ("Blue", False, False, False, True),
        ("Ho", True, False, False, False),
        ("OLD", False, False, True, False),
        ("brRrr", False, True, False, False),
    ]


def test_split_words_require_strictly_more_frequent_joined_form(frame):
    joined_forms = [
        (1990, "today", "x", 3),
        (1990, "x", "today", 3),
        (1990, "into", "x", 5),
        (1980, "onto", "x", 9),
    ]
    split_forms = [
        (1990, *pair.split(), 5, 0.6) for pair in ("to day", "To day", "in to", "on to")
    ]
    result = spelling.find_split_words(
        frame(f"{COUNTS_SCHEMA}, npmi double", split_forms),
        word_counts(frame(COUNTS_SCHEMA, joined_forms)),
    )
    assert collect_sorted_rows(result) == [(1990, "to", "day", 5, 0.6, "today", 6)]


def test_case_variants_require_two_observed_spellings_and_one_selected(frame):
    spellings = {
        "red wine": 4,
        "Red wine": 4,
        "RED WINE": 2,
        "old oak": 5,
        "Old oak": 0,
        "big cat": 2,
        "Big cat": 2,
    }
    counts = frame(
        COUNTS_SCHEMA, [(1990, *pair.split(), c12) for pair, c12 in spellings.items()]
    )
    selected = frame(
        SCORES_SCHEMA, [(1990, "RED", "WINE", 0.9), (1990, "old", "oak", 0.9)]
    )
    groups = spelling.group_case_variants(counts, selected)
    assert collect_sorted_rows(groups) == [
        (1990, "red", "wine", 3, 1, 10, "Red wine", 0.4)
    ]


def test_reviews_join_scores_on_exact_key_only(query):
    scores = [0.559711, -0.187495, None, None, None, None, 0.559711]
    expected = [(i, score, i in (0, 6)) for i, score in enumerate(scores)]
    assert collect_sorted_rows(
        query("reviewed_pair_scores"), "review_id", "npmi", "selected"
    ) == approx_rows(expected, 1e-6)
    assert [
        score
        for _, score in collect_sorted_rows(query("lookup_pairs"), "label", "npmi")
    ] == pytest.approx(scores, abs=1e-6)


def test_npmi_thresholds_are_inclusive_and_respect_sign_of_sum(frame):
    decade_scores = {1900: [0.5, 0.25, 0.25], 1910: [0.25, -0.25], 1920: [0.25, -0.5]}
    scores = frame(
        SCORES_SCHEMA,
        [
            (decade, "a", f"w{i}", x)
            for decade, values in decade_scores.items()
            for i, x in enumerate(values)
        ],
    )
    assert collect_sorted_rows(
        filter_min_npmi(
            scores.union(frame(SCORES_SCHEMA, [(1930, "a", "b", None)])), 0.5
        ),
        "npmi",
    ) == [(0.5,)]
    assert collect_sorted_rows(filter_rel_npmi(scores, 0.5), "decade", "npmi") == [
        (1900, 0.5),
        (1910, 0.25),
        (1920, -0.5),
    ]


def test_skip_bigram_distance_counts_all_tokens_and_is_limited_to_five(frame):
    pages = [
        (1, 1, 1, 1995, "take the , 1 the off"),
        (2, 1, 2, 1999, "take off"),
        (3, 1, 3, None, "take off"),
    ]
    pages += [
        (4, 1, 4, 1990, "take , , , , , off"),
        (5, 1, 5, 1990, "ha the ha"),
        (6, 1, 6, 1990, None),
    ]
    assert collect_sorted_rows(
        count_skip_bigrams(frame(PAGES_SCHEMA, pages), frame("word string", ["the"]))
    ) == [
        (1990, "ha", "ha", 1, [0, 1, 0, 0, 0], 2.0),
        (1990, "take", "off", 2, [1, 0, 0, 0, 1], 3.0),
    ]


def test_key_phrases_are_weighted_by_tf_idf(frame):
    pages = [
        (1, 1, 7, 1995, "ha ha ha red wine"),
        (2, 1, 3, 1995, "ha ha"),
        (3, 1, 7, 1995, "ha ha"),
    ]
    pages += [
        (4, 2, None, 1990, "red wine"),
        (5, 3, 1, None, "ha ha"),
        (6, 4, 1, 1995, None),
    ]
    phrases = extract_key_phrases(
        frame(PAGES_SCHEMA, pages),
        frame(SCORES_SCHEMA, [(1990, "ha", "ha", 0.9), (1990, "red", "wine", 0.9)]),
    )
    assert collect_sorted_rows(phrases) == [
        (1, 1, "ha", "ha", 4, 1, pytest.approx(4 * log(2)), [3, 7]),
        (1, 2, "red", "wine", 1, 2, 0.0, [7]),
        (2, 1, "red", "wine", 1, 2, 0.0, []),
    ]


def test_unseen_follower_with_high_continuation_count_outranks_seen_follower(frame):
    continuations = [(1990, w1, "the", 2) for w1 in "bcde"]
    counts = frame(
        COUNTS_SCHEMA, [(1990, "a", "odd", 1), *continuations, (1990, "f", "new", 1)]
    )
    assert collect_sorted_rows(
        predict_top_followers(counts).filter("w1 IN ('a', 'b')"),
        "w1",
        "rank",
        "w2",
        "c12",
        "probability",
    ) == [
        ("a", 1, "the", 0, 0.5),
        ("a", 2, "odd", 1, 0.375),
        ("a", 3, "new", 0, 0.125),
        ("b", 1, "the", 2, 0.875),
        ("b", 2, "new", 0, 0.0625),
        ("b", 3, "odd", 0, 0.0625),
    ]
