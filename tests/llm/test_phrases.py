"""Test phrase mining against brute-force n-gram counts."""

import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_ROWS, lower, random_text
from wordpairs.llm.key_filter import KeyFilter
from wordpairs.llm.pair_tiles import count_pairs
from wordpairs.llm.phrases import frequent_phrases, score_phrases, top_phrases

TEXTS_SCHEMA = "text string, lang string"
PHRASES_SCHEMA = "lang string, phrase string, count long, n long, heads array<long>, tails array<long>, longer_count long"
RESULT_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "head_count",
    "tail_count",
    "n",
    "score",
)


def reference_phrases(
    rows, min_count: int, max_words: int = 5, inside_percent: int = 100, k: int = 2000
) -> list[tuple]:
    counts_by_lang: dict[str, Counter] = {}
    for text, lang in rows:
        lang_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            sizes = range(1, max_words + 1)
            lang_counts.update(
                tuple(words[i : i + size])
                for size in sizes
                for i in range(len(words) - size + 1)
            )
    result = []
    for lang, freq in counts_by_lang.items():
        n_words = sum(count for ngram, count in freq.items() if len(ngram) == 1)
        candidates = [
            ngram
            for ngram, count in freq.items()
            if len(ngram) > 1 and count >= min_count
        ]
        subsumed = {
            subphrase
            for ngram in candidates
            for subphrase in (
                ngram[start:end]
                for end in range(len(ngram) + 1)
                for start in range(end)
            )
            if subphrase != ngram
            and 100 * freq[ngram] >= inside_percent * freq[subphrase]
        }
        scored = []
        for ngram in set(candidates) - subsumed:
            score, split = min(
                (1000 * freq[ngram] * n_words // (freq[ngram[:i]] * freq[ngram[i:]]), i)
                for i in range(1, len(ngram))
            )
            scored.append(
                (
                    " ".join(ngram),
                    freq[ngram],
                    freq[ngram[:split]],
                    freq[ngram[split:]],
                    n_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:k], 1)]
    return sorted(result)


@pytest.mark.parametrize("tile_bits", [1, 3, 6])
def test_dense_and_sparse_tiles_count_every_pair(tile_bits):
    rng = np.random.default_rng(tile_bits)
    left, right = (
        np.append(rng.zipf(1.3, 50_000) % 10**6, [2 ** (31 + tile_bits) - 1] * 2)
        for _ in range(2)
    )
    pair_counts = count_pairs(left, right, tile_bits)
    actual = sorted(
        zip(
            zip(pair_counts["left"], pair_counts["right"], strict=True),
            pair_counts["count"],
            strict=True,
        )
    )
    assert actual == sorted(Counter(zip(left, right, strict=True)).items())
    assert [len(column) for column in count_pairs(left[:0], right[:0]).values()] == [
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("max_broadcast_rows", "inside_percent"), [(10**6, 100), (20, 80), (0, 100)]
)
def test_phrases_match_reference_for_any_broadcast_limit(
    frame, max_broadcast_rows, inside_percent
):
    rng, long_word = random.Random(1), "x" * 100
    common_phrases = [
        "New York",
        "new\tYORK city",
        "as far as I can tell",
        "ha ha ha ha",
        "a\x00 b",
    ]
    common_phrases += [f"{long_word} É\x01 é\x85z"]
    separators = [" ", " ", " ", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def make_text(seed: int) -> str:
        parts = [
            rng.choice(
                [*common_phrases, random_text(rng.randrange(10**6), 12, 300)] * 2
            )
            for _ in range(seed % 9)
        ]
        return "".join(
            part + rng.choice(separators)
            for part in [random_text(seed, 30, 300), *parts]
        )

    rows = [
        (make_text(i), ["en", "en", "e n", "", None, "und"][i % 6]) for i in range(400)
    ]
    phrases_df = frequent_phrases(
        frame(TEXTS_SCHEMA, rows).repartition(3),
        4,
        max_broadcast_rows=max_broadcast_rows,
    )
    expected = reference_phrases(rows, 4, inside_percent=inside_percent, k=150)
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4, 5} and max(
        row[1] for row in expected
    ) == 150
    assert (
        collect_sorted_rows(
            top_phrases(score_phrases(phrases_df, inside_percent), 150), *RESULT_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize(
    ("n_keys", "max_words", "most_others"),
    [(0, 10**6, 0), (8000, 10**6, 100), (8000, 1000, 5000), (8000, 1, 10**5)],
)
def test_key_filter_has_no_false_negatives_and_few_false_positives_until_saturated(
    frame, n_keys, max_words, most_others
):
    keys = [i.to_bytes(16 + 70 * (i % 50 == 0)) for i in range(n_keys + 10**5)]
    key_filter = KeyFilter(frame("key binary", keys[:n_keys]), max_words)
    match_mask = key_filter.may_hold(pa.array(keys))
    assert match_mask[:n_keys].all() and match_mask[n_keys:].sum() <= most_others
    assert len(key_filter.may_hold(pa.array([], pa.binary()))) == 0


def test_saturated_key_filter_does_not_change_results(frame, monkeypatch):
    monkeypatch.setattr(
        "wordpairs.llm.id_runs.KeyFilter", partial(KeyFilter, max_words=1)
    )
    rows = [(random_text(i, 200, 2000), "en") for i in range(100)]
    phrases_df = frequent_phrases(
        frame(TEXTS_SCHEMA, rows), 3, max_words=3, max_broadcast_rows=5
    )
    assert collect_sorted_rows(
        top_phrases(score_phrases(phrases_df)), *RESULT_COLUMNS
    ) == reference_phrases(rows, 3, max_words=3)


def test_counts_every_edge_case_row(odd_docs):
    phrases_df = frequent_phrases(
        odd_docs.withColumn("lang", lit(None)), min_count=2, max_words=3
    )
    expected = reference_phrases(
        [(text, None) for _, text in EDGE_CASE_ROWS], 2, max_words=3, k=10**6
    )
    assert (
        collect_sorted_rows(
            top_phrases(score_phrases(phrases_df), 10**6), *RESULT_COLUMNS
        )
        == expected
    )


def test_scores_are_exact_beyond_64_bits_and_use_first_lowest_scoring_split(frame):
    count, n_words = 10**13, 10**15
    rows = [("en", "a b", count, n_words, [10 * count + 1], [10 * count - 1], 0)]
    rows += [("en", "c d", count, n_words, [n_words], [count + 1], 0)]
    rows += [("en", "e f g", 100, 10**6, [30_000, 30_001], [30_000, 30_000], 99)]
    scored_df = score_phrases(frame(PHRASES_SCHEMA, rows))
    assert collect_sorted_rows(scored_df, "phrase", "score", "cut") == [
        ("a b", 1000, 1),
        ("c d", 999, 1),
        ("e f g", 111, 1),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", "en"), ("?!", "en")], [("word. word", "en")] * 100]
)
def test_input_without_phrases_returns_no_rows(frame, rows):
    assert (
        collect_sorted_rows(
            top_phrases(score_phrases(frequent_phrases(frame(TEXTS_SCHEMA, rows))))
        )
        == []
    )
