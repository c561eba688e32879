"""Tests that vector projection is independent of matrix block size and avoids unnecessary shuffles."""

import numpy as np
import pytest

from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.learning.projection import project_rows
from wordpairs.learning.vectors import build_decade_vectors, trace_semantic_drift


def test_blockwise_projection_matches_full_matrix_projection(frame):
    rng = np.random.default_rng(0)
    matrix = rng.random((60, 80)) * (rng.random((60, 80)) < 0.06)
    matrix[:2], matrix[:, 0] = rng.random((2, 80)), rng.random(60)
    nonzero_entries = [
        (f"w{row:02}", f"c{column}", float(matrix[row, column]))
        for row, column in np.argwhere(matrix)
    ]
    cells = frame("word string, context string, value double", nonzero_entries)

    def compute_gram_matrix(block_cells: int) -> np.ndarray:
        _, context_counts, vectors = zip(
            *collect_sorted_rows(
                project_rows(cells, ["word"], 3, block_cells=block_cells)
            ),
            strict=True,
        )
        assert list(context_counts) == np.count_nonzero(matrix, axis=1).tolist()
        return np.array(vectors) @ np.array(vectors).T

    blockwise_gram = compute_gram_matrix(block_cells=150)
    np.testing.assert_allclose(
        blockwise_gram, compute_gram_matrix(block_cells=10_000), atol=1e-4
    )
    assert (
        0.9 <= np.trace(blockwise_gram) / np.sum(np.linalg.svd(matrix)[1][:3] ** 2) <= 1
    )


def test_vector_assembly_and_drift_share_one_shuffle_by_word(frame):
    scores = [
        (decade, "hub", f"w{i}", 0.5) for decade in (1900, 1910) for i in range(6)
    ]
    vectors = build_decade_vectors(
        frame("decade int, w1 string, w2 string, npmi double", scores),
        1,
        hashed_dimensions=4,
    )
    plan = get_final_plan(trace_semantic_drift(vectors))
    # One shuffle partitions by word; the other sums the dense rows.
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2
    assert [
        np.linalg.norm(vector) for (vector,) in collect_sorted_rows(vectors, "vector")
    ] == pytest.approx([1] * 14)
