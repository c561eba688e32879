"""Tests for finding new rows in a batch without shuffling the history table."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.operators.novelty import (
    find_candidate_keys,
    probably_among,
    filter_new_rows,
)
from wordpairs.sources.scratch import materialize

KEY = ["id", "line"]
ROWS = "id bigint, line string"


@pytest.fixture(scope="module")
def history(spark):
    return materialize(spark.range(0, 400_000, 2).withColumn("line", lit("old")))


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(10**6, 3), (125, 10_000), (1, 199_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most_others
):
    candidates = probably_among(
        spark.range(200_000), spark.range(1000), 1000, max_words
    )
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert true_positives == 1000 and false_positives <= most_others


def test_old_duplicate_matches_one_row_without_shuffling_history(
    frame, history, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    new_rows = [(400_000 + i, "new") for i in range(100)] + [
        (4, "another line"),
        (200_001, "late"),
    ]
    batch = frame(ROWS, [*new_rows, (2, "old")])
    matches = find_candidate_keys(history, batch, KEY)
    assert collect_sorted_rows(matches) == [(2, "old")]
    assert collect_sorted_rows(filter_new_rows(batch, history, KEY)) == sorted(new_rows)
    above_scan, _, scan = get_final_plan(matches).partition("FileScan")
    assert "Exchange" not in above_scan
    pushed_ranges = re.findall(
        r"GreaterThanOrEqual\(id,(\d+)\),LessThanOrEqual\(id,(\d+)\)", scan
    )
    assert (
        pushed_ranges[:2] == [("2", "4"), ("200001", "200001")]
        and pushed_ranges[2][0] == "400000"
    )


@pytest.mark.parametrize(
    "ids", [[], [6], [7], [-(2**63), 6, 7, 2**63 - 1], range(0, 500_000, 333)]
)
def test_filter_new_rows_is_exact_for_any_id_distribution(frame, history, ids):
    new_rows = filter_new_rows(
        frame(ROWS, [(row_id, "old") for row_id in ids]), history, KEY
    )
    assert collect_sorted_rows(new_rows, "id") == [
        (row_id,) for row_id in ids if row_id not in range(0, 400_000, 2)
    ]


@pytest.mark.parametrize("outliers", [[], [-(2**63), 2**63 - 1]])
def test_batch_exceeding_filter_capacity_has_few_false_positives(
    frame, history, outliers
):
    duplicate_ids = range(0, 400_000, 100)
    batch = materialize(
        frame(ROWS, [(row_id, "old") for row_id in (*duplicate_ids, *outliers)])
    )
    candidate_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            find_candidate_keys(history, batch, KEY, max_words=400), "id"
        )
    ]
    assert len(set(candidate_ids)) == len(candidate_ids) < len(
        duplicate_ids
    ) + 200 and set(candidate_ids) >= set(duplicate_ids)
    assert (
        probably_among(history, batch, len(duplicate_ids), max_words=400).count()
        > len(duplicate_ids) + 5000
    )


@pytest.mark.parametrize("first_id", [6, 2**63 - 3])
def test_skewed_ids_exceeding_filter_capacity_have_no_false_negatives(frame, first_id):
    rows = [(first_id + i % 2, f"line {i}") for i in range(200)]
    matches = find_candidate_keys(
        frame(ROWS, rows[:150]), frame(ROWS, rows[100:]), KEY, max_words=2
    )
    assert set(rows[100:150]) <= set(collect_sorted_rows(matches)) <= set(rows[:150])
