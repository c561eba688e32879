"""Tests for inducing word classes without shuffling the pairs on every iteration."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.learning import word_classes
from wordpairs.sources.scratch import materialize

COUNTS = [("The", f"noun{i}", i + 1) for i in range(12)] + [
    (f"noun{i}", f"verb{i % 3}", 2) for i in range(12)
]


@pytest.fixture(scope="module")
def pairs(frame):
    return frame("w1 string, w2 string, c12 bigint", COUNTS)


def test_context_count_update_does_not_shuffle_cached_pairs(pairs, monkeypatch):
    seeds = word_classes._seed_classes(pairs, n_classes=2, slice_size=5)
    endpoints = word_classes._cache_endpoints_by_partner(pairs, seeds)
    plans = []

    def spy_materialize(df, *args):
        plans.append(get_final_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(word_classes, "materialize", spy_materialize)
    context_counts = dict(
        collect_sorted_rows(
            word_classes._update_context_counts(endpoints, seeds, n_classes=2),
            "word",
            "company",
        )
    )
    endpoints.unpersist()
    assert (
        context_counts["The"],
        context_counts["noun4"],
        context_counts["verb0"],
    ) == ([78, 0, 0, 0], [2, 0, 0, 5], [0, 0, 8, 0])
    plan_between_join_and_scan, scan_node, _ = (
        plans[0].partition("ShuffledHashJoin")[2].partition("InMemoryTableScan")
    )
    assert scan_node and "Exchange" not in plan_between_join_and_scan


def test_class_patterns_are_unchanged_by_hot_key_salting(pairs):
    unsalted_df, salted_df = (
        word_classes.induce_classes(pairs, n_classes=3, slice_size=size)
        for size in (100, 5)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    patterns = collect_sorted_rows(
        word_classes.score_class_patterns(pairs, salted_df), "c12"
    )
    assert sum(count for (count,) in patterns) == sum(count for *_, count in COUNTS)


def test_context_count_update_uses_only_pairs_of_reassigned_words(pairs):
    seeds = word_classes._seed_classes(pairs, n_classes=2, slice_size=5)
    endpoints = word_classes._cache_endpoints_by_partner(pairs, seeds)
    counts_from_all, counts_from_reassigned = (
        word_classes._update_context_counts(df, seeds, 2)
        for df in (endpoints, endpoints.filter("partner = 'The'"))
    )
    endpoints.unpersist()
    assert collect_sorted_rows(counts_from_reassigned) == collect_sorted_rows(
        counts_from_all
    )


def test_context_counts_match_full_recompute_after_reassignments(pairs):
    classes = word_classes._seed_classes(pairs, n_classes=3, slice_size=5)
    endpoints = word_classes._cache_endpoints_by_partner(pairs, classes)
    for hash_seed in (1, 2, 2, 3):
        words = word_classes._update_context_counts(endpoints, classes, n_classes=3)
        class_by_word = dict(collect_sorted_rows(words, "word", "word_class"))
        expected = {word: [0] * 6 for word in class_by_word}
        for w1, w2, count in COUNTS:
            expected[w1][class_by_word[w2]] += count
            expected[w2][3 + class_by_word[w1]] += count
        assert dict(collect_sorted_rows(words, "word", "company")) == expected
        random_class = pmod(F.hash("word", lit(hash_seed)), lit(3))
        classes = words.withColumns(
            {"old_class": col("word_class"), "word_class": random_class}
        )
    endpoints.unpersist()
