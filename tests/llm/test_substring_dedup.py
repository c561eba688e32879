"""Test that substring deduplication matches a brute-force reference regardless of sketch false positives."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    random_text,
    split_on_whitespace,
)
from wordpairs.llm import count_min
from wordpairs.llm.count_min import PIECE_SCHEMA, CountMinSketch
from wordpairs.llm.substring_dedup import _assign_partitions, remove_repeated_passages


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    window_counts = Counter(
        tuple(words[i : i + window])
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    result = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            i
            for i in range(len(words))
            if window_counts[tuple(words[i : i + window])] > 1
        ]
        removed_positions = {
            position
            for start in duplicate_starts
            for position in range(start, start + window)
        }
        result.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return sort_rows(result)


def collect_dedup_results(deduped_df) -> list[tuple]:
    return sort_rows(
        (row.original.doc_id, row.n_words, row.n_removed, split_on_whitespace(row.text))
        for row in deduped_df.collect()
    )


def test_removes_only_repeated_windows_from_edge_case_rows(odd_docs):
    deduped_df = remove_repeated_passages(odd_docs)
    assert collect_dedup_results(deduped_df) == reference_substring_dedup(
        EDGE_CASE_ROWS, 35
    )
    assert collect_sorted_rows(deduped_df.select("original.*")) == collect_sorted_rows(
        odd_docs
    )
    assert deduped_df.filter("n_removed = 0 AND NOT text <=> original.text").isEmpty()


@pytest.mark.parametrize(
    ("window", "costs"),
    [
        (12, {}),
        (12, {"cells_per_byte": 0}),
        (12, {"cells_per_byte": 0.2, "max_anchor_stretches": 2}),
        (1, {}),
        (3, {}),
    ],
)
def test_saturated_sketch_and_hot_anchors_do_not_change_results(frame, window, costs):
    rng = random.Random(1)
    passages = [
        random_text(seed, length) for seed, length in enumerate([11, 12, 13, 40, 40])
    ]
    rows = [
        (
            i,
            f"{random_text(100 + i, i % 20)}\n{rng.choice(passages)}  {random_text(300 + i, i % 7)}",
        )
        for i in range(90)
    ]
    rows += [(100 + i, " ".join(rng.choices("ab", k=80))) for i in range(10)]
    assert collect_dedup_results(
        remove_repeated_passages(
            frame(DOCS_SCHEMA, rows), window, part_bytes=3000, **costs
        )
    ) == reference_substring_dedup(rows, window)


def test_multi_level_sketch_merge_does_not_change_results(frame):
    rows = [
        (
            i,
            f"{random_text(100 + i, 60)} {random_text(i % 40, 14)} {random_text(1, 13 * (i % 2))}",
        )
        for i in range(60)
    ]
    assert collect_dedup_results(
        remove_repeated_passages(
            frame(DOCS_SCHEMA, rows), 12, part_bytes=1000, max_fan=3
        )
    ) == reference_substring_dedup(rows, 12)


def test_identical_rows_do_not_cause_partition_skew(frame):
    rows = [(None, random_text(1, 50))] * 500 + [
        (1, f"{random_text(1, 40)} end"),
        (2, random_text(2, 50)),
    ]
    assert (
        _assign_partitions(frame(DOCS_SCHEMA, rows), 35, part_bytes=3000)[0].count()
        == 4
    )
    assert collect_dedup_results(
        remove_repeated_passages(frame(DOCS_SCHEMA, rows), part_bytes=3000)
    ) == reference_substring_dedup(rows, 35)


def test_preserves_whitespace_around_removed_passages(frame):
    rows = [
        (1, " A\tb\nx y z  C\nd "),
        (2, "x\ny z E"),
        (3, "F\n\nx y z\n"),
        (4, "G x y z x y z H"),
        (5, "X y z"),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(frame(DOCS_SCHEMA, rows), window=3),
        "original.doc_id",
        "text",
        "removed",
    ) == [
        (1, " A\tb\nC\nd ", [(2, 5)]),
        (2, "E", [(0, 3)]),
        (3, "F", [(1, 4)]),
        (4, "G H", [(1, 7)]),
        (5, "X y z", []),
    ]


def test_handles_empty_input_and_null_or_empty_text(frame, no_docs):
    assert collect_sorted_rows(remove_repeated_passages(no_docs)) == []
    assert collect_sorted_rows(
        remove_repeated_passages(frame(DOCS_SCHEMA, [(1, None), (2, "")])),
        "text",
        "n_words",
    ) == [("", 0), (None, 0)]


@pytest.mark.parametrize(("max_fan", "levels"), [(1024, 1), (6, 2), (3, 3)])
def test_merged_sketches_find_all_duplicates_within_fan_in_limit(
    spark, monkeypatch, max_fan, levels
):
    sketch = CountMinSketch(10**12, n_parts=27, max_fan=max_fan)
    original_map_groups = count_min.map_groups
    group_sizes = []

    def spy_map_groups(df, key, *args):
        group_sizes.extend(
            size for (size,) in collect_sorted_rows(df.groupBy(key).count(), "count")
        )
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(count_min, "map_groups", spy_map_groups)
    hashes = np.random.default_rng(0).integers(0, 2**63, (27, 1000)).astype(np.uint64)
    hashes[:, 900:], hashes[26, :10], hashes[0, 21] = (
        hashes[0, 900],
        hashes[0, 10:20],
        hashes[0, 20],
    )
    pieces = pa.concat_tables(
        pa.table(sketch.sketch(partition_id, partition_hashes))
        for partition_id, partition_hashes in enumerate(hashes)
    )
    assert len(count_min._decode_pieces(pieces)[0]) == 2 * 27 * 902

    saturated_cells = (
        sketch.full_cells(spark.createDataFrame(pieces, PIECE_SCHEMA))
        .filter("source = 0")
        .toArrow()
    )
    assert sketch.maybe_repeated(hashes[0], saturated_cells).tolist() == [
        *range(10, 22),
        *range(900, 1000),
    ]
    assert sketch.levels == levels and max(group_sizes) <= max_fan


@pytest.mark.parametrize("corpus_bytes", [5 * 10**8, 3 * 10**10, 10**12, 10**14])
def test_shuffle_size_per_partition_is_bounded_for_any_corpus_size(corpus_bytes):
    hashes = np.random.default_rng(0).integers(0, 2**63, 670_000).astype(np.uint64)
    pieces = CountMinSketch(4 * corpus_bytes, n_parts=corpus_bytes >> 22).sketch(
        0, hashes
    )["gaps"]
    assert len(pieces) <= 1024 and sum(map(len, pieces)) <= 10 * len(hashes)
