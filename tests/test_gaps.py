"""Tests that skip-bigram counting uses bounded memory per task."""

from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.analysis import gaps


def test_repartitions_pages_by_text_size_and_shuffles_only_five_aggregates(
    frame, monkeypatch
):
    monkeypatch.setattr(gaps, "_TASK_TEXT_BYTES", 100)
    pages_df = frame("year int, text string", [(1995, "red the wine wine")] * 40)
    counts_df = gaps.count_skip_bigrams(pages_df, frame("word string", ["the"]))
    plan = get_final_plan(counts_df)
    assert "RoundRobinPartitioning(7)" in plan and plan.count("partial_") == 5
    assert collect_sorted_rows(counts_df) == [
        (1990, "red", "wine", 80, [0, 40, 40, 0, 0], 2.5),
        (1990, "wine", "wine", 40, [40, 0, 0, 0, 0], 1.0),
    ]
