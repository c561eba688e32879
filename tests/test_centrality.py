"""Tests that source and sink nodes are excluded from PageRank iterations but still get exact scores."""

from tests import brute_force
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.analysis import network


def test_pagerank_iterations_exclude_source_and_sink_nodes(frame, monkeypatch):
    scores = [(1990, "a", "b", 0.5), (1990, "b", "a", 0.3), (2000, "x", "y", 0.2)]
    scores += [(1990, "a", f"end{i}", 0.1 + i / 99) for i in range(30)]
    scores += [(1990, f"start{i}", "b", 0.4) for i in range(30)]
    transition_counts = []
    original_pass_on = network._pass_on

    def spy_pass_on(ranks_df, transitions_df):
        transition_counts.append(transitions_df.count())
        return original_pass_on(ranks_df, transitions_df)

    monkeypatch.setattr(network, "_pass_on", spy_pass_on)
    centrality_df = network.compute_word_centrality(
        frame("decade int, w1 string, w2 string, npmi double", scores), steps=4
    )
    assert collect_sorted_rows(centrality_df) == approx_rows(
        brute_force.compute_page_rank(scores, steps=4)
    )
    assert transition_counts[:-1] == [13] * 3
