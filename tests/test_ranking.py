"""Tests for sort order, top-k selection and full rankings."""

import random

from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from wordpairs.operators.joins import Scope
from wordpairs.operators.ranking import (
    rank_collocations,
    sort_collocations,
    top_k_per_decade,
    with_rank,
)

SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 9,
}


def make_tied_scores() -> list[tuple]:
    rng = random.Random(1)
    decades = [990, 1990, 1990, 2000]
    return [
        (rng.choice(decades), f"w{i % 7}", f"v{i}", rng.randint(-4, 4) / 5)
        for i in range(2500)
    ]


def reference_ranks(scores: list[tuple]) -> list[tuple]:
    sorted_scores = sorted(scores, key=lambda row: (-row[3], row[1], row[2]))
    decade_groups = (
        [row for row in sorted_scores if row[0] == decade]
        for decade in {row[0] for row in scores}
    )
    return sorted(
        (*row, rank) for rows in decade_groups for rank, row in enumerate(rows, 1)
    )


def test_ranking_ignores_floating_point_error_and_breaks_ties_by_code_point(frame):
    words = ["Zebra", "apple", "\uff5a", "\U0001d41a"]
    scores = frame(
        SCORES_SCHEMA,
        [(1990, word, "x", 0.7 + i * 1e-14) for i, word in enumerate(words)],
    )
    assert [row.w1 for row in sort_collocations(scores).collect()] == words
    assert collect_sorted_rows(top_k_per_decade(scores, 3), "rank", "w1") == list(
        enumerate(words[:3], 1)
    )


def test_ranks_are_consecutive_across_partitions(frame, configure):
    configure(MANY_PARTITIONS_CONF)
    scores = make_tied_scores()
    assert collect_sorted_rows(
        rank_collocations(frame(SCORES_SCHEMA, scores))
    ) == reference_ranks(scores)


def test_ranks_within_unbounded_groups(frame, configure):
    configure(MANY_PARTITIONS_CONF)
    scores = make_tied_scores()
    ranked = with_rank(
        frame(SCORES_SCHEMA, scores), col("npmi"), ["w1", "w2"], Scope(("decade",))
    )
    assert collect_sorted_rows(ranked) == reference_ranks(scores)


def test_top_k_matches_full_ranking_for_small_and_large_k(frame):
    scores = make_tied_scores()
    for k in (10, 1100):
        expected = [row for row in reference_ranks(scores) if row[-1] <= k]
        assert (
            collect_sorted_rows(top_k_per_decade(frame(SCORES_SCHEMA, scores), k))
            == expected
        )
