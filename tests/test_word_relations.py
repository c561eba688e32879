"""Tests for word networks and similarity that exercise the code paths for large or skewed data."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.comparing import (
    assert_interchangeable_words_recall,
    approx_rows,
    collect_sorted_rows,
)
from wordpairs.analysis import interchangeable, thesaurus
from wordpairs.analysis.interchangeable import (
    find_approx_interchangeable_words,
    interchangeable_words,
)
from wordpairs.analysis.network import compute_word_centrality, find_word_families
from wordpairs.analysis.thesaurus import similar_words

SCORES_SCHEMA = "decade int, w1 string, w2 string, npmi double"


def test_word_families_span_long_chains_and_multiple_blocks(frame):
    chain = [f"c{i:03}" for i in random.Random(1).sample(range(400), 400)]
    spokes = [f"s{i:03}" for i in range(200)]
    edges = [(1990, a, b) for a, b in zip(chain, chain[1:], strict=False)] + [
        (1990, "hub", spoke) for spoke in spokes
    ]
    edges += [
        (1990, "solo", "solo"),
        (1990, "x", "y"),
        (1990, "y", "x"),
        (1980, "hub", "c007"),
    ]
    families = find_word_families(
        frame("decade int, w1 string, w2 string", edges), block_size=100
    )

    expected = [(1990, word, "c000", 400) for word in chain] + [
        (1990, word, "hub", 201) for word in ["hub", *spokes]
    ]
    expected += [(1990, "solo", "solo", 1), (1990, "x", "x", 2), (1990, "y", "x", 2)]
    assert collect_sorted_rows(families) == sorted(
        [*expected, (1980, "c007", "c007", 2), (1980, "hub", "c007", 2)]
    )


def test_centrality_is_unchanged_by_hot_key_salting(frame):
    rng = random.Random(2)
    pairs = {(f"w{rng.randrange(15)}", f"w{rng.randrange(25)}") for _ in range(40)}
    pairs |= {("w0", f"w{i}") for i in range(30)}
    scores = [(1990, *pair, rng.uniform(-0.2, 1)) for pair in sorted(pairs)]
    scores += [(0, "ha", "ha", 0.5), (1970, "a", "b", 0.5), (1980, "a", "b", -0.5)]
    centrality = compute_word_centrality(
        frame(SCORES_SCHEMA, scores), steps=7, slice_size=4
    )
    assert collect_sorted_rows(centrality) == approx_rows(
        brute_force.compute_page_rank(scores, steps=7)
    )


@pytest.mark.parametrize("hot_contexts", [1, 3])
def test_similar_words_match_brute_force_with_frequent_contexts(frame, hot_contexts):
    rng = random.Random(hot_contexts)
    scores = {}
    for i in range(90):
        # Give a third of the words identical weights, so that the word itself is the only tiebreaker.
        sample_weight = (lambda: 0.5) if i % 3 == 0 else (lambda: rng.uniform(0.1, 1))
        scores |= {
            (f"hot{hot_id}", f"w{i}"): sample_weight()
            for hot_id in range(hot_contexts)
            if rng.random() < 0.9
        }
        scores |= {
            (f"w{i}", f"rare{rare_id}"): sample_weight()
            for rare_id in rng.sample(range(40), 2)
        }
    rows = [(1990, *pair, npmi) for pair, npmi in scores.items()] + [
        (1990, "w1", "negative", -0.3)
    ]
    assert collect_sorted_rows(
        similar_words(frame(SCORES_SCHEMA, rows), max_rare_users=12)
    ) == approx_rows(brute_force.find_similar_words(rows))


@pytest.mark.parametrize("min_jaccard", [0.5, 0.7])
def test_interchangeable_words_match_brute_force(frame, min_jaccard):
    rng = random.Random(4)
    pairs = [
        (f"w{i}", f"f{follower}")
        for i in range(80)
        for follower in rng.sample(range(18), rng.randint(3, 14))
    ]
    pairs += [(f"w{i}", "everywhere") for i in range(80)]
    pairs += [
        (f"first{size}", f"g{follower}")
        for size in (5, 7, 10)
        for follower in range(size)
    ]
    expected = brute_force.find_interchangeable_words(pairs, min_jaccard)
    assert any(jaccard == min_jaccard for *_, jaccard in expected)
    assert collect_sorted_rows(
        interchangeable_words(frame("w1 string, w2 string", pairs), min_jaccard)
    ) == approx_rows(expected)


def spy_on_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module function and return a list that records the row count of each DataFrame it returns."""
    row_counts = []
    original_func = getattr(module, func_name)

    def spy(*args):
        result_df = original_func(*args)
        row_counts.append(result_df.count())
        return result_df

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_lsh_banding_limits_candidates_when_all_followers_are_frequent(
    frame, monkeypatch
):
    rng = random.Random(5)
    follower_sets = [rng.sample(range(100), rng.randint(8, 12)) for _ in range(3600)]
    follower_sets += [
        {*follower_sets[i][i % 4 :], *rng.sample(range(100), i % 3)} for i in range(370)
    ] + [follower_sets[0]] * 30
    pairs = [
        (f"w{i}", f"f{follower}")
        for i, followers in enumerate(follower_sets)
        for follower in followers
    ]
    candidate_counts = spy_on_row_counts(
        monkeypatch, interchangeable, "_band_candidates"
    )
    actual = collect_sorted_rows(
        find_approx_interchangeable_words(frame("w1 string, w2 string", pairs))
    )
    assert_interchangeable_words_recall(
        actual, brute_force.find_interchangeable_words(pairs)
    )
    assert sum(jaccard == 1 for *_, jaccard in actual) >= 32 * 31 / 2
    assert sum(candidate_counts) < 100_000


def test_similar_words_prune_postings_when_all_contexts_are_frequent(
    frame, monkeypatch
):
    rng = np.random.default_rng(6)
    weights = rng.uniform(0.1, 1, (2400, 12)) * (rng.random((2400, 12)) < 0.5)
    weights = weights[(weights > 0).sum(axis=1) >= 3]
    rows = [
        (1990, f"w{word}", f"c{context}", weights[word, context])
        for word, context in np.argwhere(weights)
    ]
    postings_read = spy_on_row_counts(monkeypatch, thesaurus, "_read_band")
    result_df = similar_words(frame(SCORES_SCHEMA, rows)).filter("word LIKE 'w%'")

    unit_vectors = weights / np.linalg.norm(weights, axis=1, keepdims=True)
    context_mask = (weights > 0) * 1.0
    cosines = (
        unit_vectors
        @ unit_vectors.T
        * (context_mask @ context_mask.T >= 2)
        * (1 - np.eye(len(unit_vectors)))
    )
    top_cosines = -np.sort(-cosines, axis=1)[:, :5]
    expected = [
        (f"w{word}", rank + 1, cosine)
        for (word, rank), cosine in np.ndenumerate(top_cosines)
    ]
    assert collect_sorted_rows(result_df, "word", "rank", "cosine") == approx_rows(
        expected
    )
    # Reading every posting once per word would scan 17 million rows.
    assert sum(postings_read) < 5_000_000
