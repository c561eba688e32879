"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    lower,
    random_text,
    split_on_whitespace,
)
from wordpairs.llm.bottom_k import ShingleSimilarity
from wordpairs.llm.linking import Linker
from wordpairs.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace(lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_near_dedup(rows, width: int, threshold_percent: int) -> list[tuple]:
    shingle_sets = [build_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_percent * len(shingle_sets[a] | shingle_sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels, strict=True)
            if other_label == label and row[0] is not None
        ]
        result.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                min(member_ids, default=None) == doc_id,
            )
        )
    return sort_rows(result)


def test_edge_case_clusters_match_reference(odd_docs):
    assert collect_sorted_rows(
        cluster_near_duplicates(odd_docs)
    ) == reference_near_dedup(EDGE_CASE_ROWS, 5, 80)


def test_keeps_exactly_one_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.schema.names == odd_docs.schema.names
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        10,
        None,
        None,
    ]


@pytest.mark.parametrize("tile_docs", [512, 8])
def test_finds_all_matches_near_threshold_and_across_tiles(
    frame, monkeypatch, tile_docs
):
    monkeypatch.setattr("wordpairs.llm.linking._COPIES_PER_TASK", 4)
    base_text = random_text(1, 400)
    boilerplate = random_text(2, 70)
    edit_chain = [random_text(3, 200)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    texts = [
        replace_random_words(base_text, 100 + i, 2 + i % 12) for i in range(60)
    ] + edit_chain
    texts += [f"{boilerplate} {random_text(200 + i, 1 + i)}" for i in range(40)] + [
        base_text.upper(),
        "a b",
        "A  b",
        "a b c",
    ]
    rows = [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    expected = reference_near_dedup(rows, 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 80
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(
                frame(DOCS_SCHEMA, rows), ShingleSimilarity(3, 85), tile_docs
            )
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(frame):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = enumerate(
        [
            make_text("a", 1000),
            make_text("a", 800),
            make_text("b", 1000),
            make_text("b", 799),
            make_text("c", 5),
            make_text("c", 4),
        ]
    )
    clusters_df = cluster_near_duplicates(
        frame(DOCS_SCHEMA, rows), ShingleSimilarity(1, 80)
    )
    assert [
        component_id
        for _, component_id in collect_sorted_rows(
            clusters_df, "doc_id", "component_id"
        )
    ] == [0, 0, 2, 3, 4, 4]


BASE_TEXT = random_text(1, 300)
SKEWED_CORPORA = {
    "copies": (
        [replace_random_words(BASE_TEXT, i, 1) for i in range(600)]
        + [random_text(2, 100)] * 600,
        2,
    ),
    "boilerplate": (
        [f"{random_text(3, 60)} {random_text(10 + i, 100)}" for i in range(1200)],
        1200,
    ),
    # With 296 shared shingles, two pages match if they have at most 74 page-specific words combined.
    "template": (
        [
            BASE_TEXT + "".join(f" p{i}x{j}" for j in range(30 + i % 40))
            for i in range(1200)
        ],
        751,
    ),
    "near misses": (
        [BASE_TEXT]
        + [
            BASE_TEXT.replace(BASE_TEXT[:200], random_text(i, 45) + " ", 1)
            for i in range(2, 1201)
        ],
        1200,
    ),
    "odd guest": (
        [replace_random_words(BASE_TEXT, i, 2) for i in range(1199)]
        + [" ".join(BASE_TEXT.split()[:225])],
        2,
    ),
}


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of document-to-cell assignments in each comparison round."""
    counts, original_connect = [], Linker._connect

    def spy_connect(linker, cells, components):
        counts.append(cells.count())
        return original_connect(linker, cells, components)

    monkeypatch.setattr(Linker, "_connect", spy_connect)
    return counts


@pytest.mark.parametrize("crowd", SKEWED_CORPORA)
def test_cost_is_linear_on_skewed_corpora(frame, seats, crowd):
    texts, n_clusters = SKEWED_CORPORA[crowd]
    assert (
        cluster_near_duplicates(frame(DOCS_SCHEMA, enumerate(texts)), tile_docs=32)
        .filter("kept")
        .count()
        == n_clusters
    )
    # Comparing all tile pairs would replicate each document to 38 cells in each of its candidate buckets.
    assert sum(seats) < 8 * len(texts)


def make_mixed_texts(n_texts: int) -> list[str]:
    """Generate texts that each sample 8 of 20 passages, some with a few words replaced."""
    rng = random.Random(1)
    passages = [random_text(50 + i, 30 + i) for i in range(20)]
    return [
        replace_random_words(" ".join(rng.sample(passages, 8)), i, i % 3)
        for i in range(n_texts)
    ]


def reference_cluster_ids(texts: list[str]) -> list[int]:
    """Compute cluster IDs at the default similarity settings from a pairwise intersection matrix."""
    inverted_index: dict[tuple, list[int]] = {}
    for doc_id, text in enumerate(texts):
        for shingle in build_shingles(text, 5):
            inverted_index.setdefault(shingle, []).append(doc_id)
    sizes = np.bincount(
        [doc_id for doc_ids in inverted_index.values() for doc_id in doc_ids]
    )
    incidence = np.array(
        [
            np.bincount(doc_ids, minlength=len(texts))
            for doc_ids in inverted_index.values()
            if len(doc_ids) > 1
        ],
        np.float32,
    )
    intersections = incidence.T @ incidence
    src, dst = np.nonzero(
        100 * intersections >= 80 * (sizes[:, None] + sizes - intersections)
    )
    labels = np.arange(len(texts))
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
    return labels.tolist()


def test_clusters_mixed_passages_exactly_at_near_linear_cost(frame, seats):
    assignment_counts = []
    for n_texts in (1500, 6000):
        texts = make_mixed_texts(n_texts)
        clusters_df = cluster_near_duplicates(
            frame(DOCS_SCHEMA, enumerate(texts)), tile_docs=128
        )
        expected = reference_cluster_ids(texts)
        assert collect_sorted_rows(clusters_df, "doc_id", "component_id") == list(
            enumerate(expected)
        )
        assert len(set(expected)) < n_texts
        assignment_counts.append(sum(seats) - sum(assignment_counts))
    assert assignment_counts[1] <= 6 * assignment_counts[0]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAbéÉ \n\x00\N{NO-BREAK SPACE}", max_size=30), min_size=1, max_size=5
    ),
    st.integers(1, 6),
)
def test_exact_sets_preserve_shingle_counts_and_overlaps(texts, width):
    id_sets = [
        set(shingle_ids.tolist())
        for shingle_ids in ShingleSimilarity(width).exact_sets(pa.array(texts))
    ]
    shingle_sets = [build_shingles(text, width) for text in texts]
    assert [len(a & b) for a in id_sets for b in id_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_union_estimate_keeps_similar_pairs_and_prunes_dissimilar_pairs():
    base_text = random_text(1, 3000)
    similarity = ShingleSimilarity()
    hash_sets = list(
        similarity.hashed_sets(
            pa.array(
                [
                    base_text,
                    replace_random_words(base_text, 1, 60),
                    replace_random_words(base_text, 2, 400),
                    random_text(2, 3000),
                ]
            )
        )
    )
    sketches = pa.array([hashes[: similarity.sketch_size] for hashes in hash_sets])
    sizes = np.array([len(hashes) for hashes in hash_sets])
    candidate_mask = similarity.plausible_pairs(
        sketches, sizes, np.tri(4, k=-1, dtype=bool)
    )
    assert np.argwhere(candidate_mask).tolist() == [[1, 0]]


def test_empty_input_produces_no_clusters(no_docs):
    assert (
        collect_sorted_rows(cluster_near_duplicates(no_docs))
        == collect_sorted_rows(drop_near_duplicates(no_docs))
        == []
    )
