"""Tests that the thesaurus and wording suggestions compute each intermediate result only once."""

from math import sqrt

import pytest

from tests.comparing import approx_rows, get_final_plan, collect_sorted_rows
from wordpairs.analysis.thesaurus import similar_words
from wordpairs.queries.pages import suggest_usual_wording

SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"


def test_wording_suggestions_select_collocations_once(
    spark, small_tables, stored_plans
):
    suggest_usual_wording(spark, small_tables)
    assert sum("npmi_sum" in plan for plan in stored_plans) == 1


def test_similar_words_uses_one_count_aggregation_and_one_scan(
    frame, configure, stored_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    scores = [
        (1990, w1, w2, 0.5) for w1 in ("red", "old") for w2 in ("tea", "wine", "oak")
    ]
    similarity_plan = get_final_plan(similar_words(frame(SCORES_SCHEMA, scores)))
    assert similarity_plan.count("FileScan") == 1
    assert sum(plan.count("partial_count(1)") for plan in stored_plans) == 1


@pytest.mark.parametrize("min_contexts", [1, 3])
def test_vectors_include_null_words_and_duplicate_pairs_but_neighbours_exclude_null(
    frame, min_contexts
):
    scores = [
        (1990, w1, w2, 0.5)
        for w1 in ("red", "old", None)
        for w2 in ("tea", "wine", None)
    ]
    edge_case_rows = [
        (1990, "red", "tea", 0.5),
        (1990, "old", "oak", None),
        (1990, "red", "oak", 0.0),
    ]
    null_decade_rows = [(None, *row[1:]) for row in scores]
    result = similar_words(
        frame(SCORES_SCHEMA, scores + edge_case_rows + null_decade_rows),
        min_contexts=min_contexts,
    )
    expected_pairs = [("red", "old"), ("old", "red"), ("tea", "wine"), ("wine", "tea")]
    assert collect_sorted_rows(result) == approx_rows(
        (1990, word, 1, neighbour, 3, sqrt(3) / 2) for word, neighbour in expected_pairs
    )


def test_similar_words_supports_single_context_and_empty_input(frame):
    scores = frame(SCORES_SCHEMA, [(1990, "red", "tea", 0.5), (1990, "", "tea", 0.7)])
    result = similar_words(scores, min_contexts=1, min_shared=1)
    assert collect_sorted_rows(result) == approx_rows(
        [(1990, "red", 1, "", 1, 1.0), (1990, "", 1, "red", 1, 1.0)]
    )
    assert collect_sorted_rows(similar_words(frame(SCORES_SCHEMA))) == []
