"""Test retrieval against exhaustive scoring, and leak detection against a reference version. All items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparing import approx_rows, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
)
from wordpairs.llm import bm25
from wordpairs.llm.decontamination import (
    DEFAULT_LEAK_CRITERIA,
    _build_searchers,
    to_completion_items,
    contamination_report,
    drop_contaminated,
    find_leaks,
    item_report,
)
from wordpairs.llm.overlap import ANSWER, FULL, LEAK_KINDS, QUESTION, LeakCriteria

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"


def reference_tokenize(text: str | None) -> list[str]:
    return regex.findall(
        rf"(?V1)[{UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED_SCRIPTS}]]+",
        (text or "").lower(),
    )


def word_ngrams(words: list, n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n)), strict=False))


def reference_overlap(part: list, span: list, ngram_size: int) -> float:
    n = min(ngram_size, len(part))
    span_ngrams = set(word_ngrams(span, n))
    covered = {
        i + offset
        for i, ngram in enumerate(word_ngrams(part, n))
        if ngram in span_ngrams
        for offset in range(n)
    }
    return len(covered) / max(len(part), 1)


def reference_verdict(
    question: list,
    answer: list,
    passage: list,
    criteria: LeakCriteria = DEFAULT_LEAK_CRITERIA,
) -> tuple | None:
    span_size = criteria.stretch * (len(question) + len(answer)) + criteria.slack_words
    verdicts = []
    for start in range(max(len(passage) - span_size, 0) + 1):
        q_overlap, a_overlap = (
            reference_overlap(part, passage[start:][:span_size], criteria.run_words)
            for part in (question, answer)
        )
        is_full = (
            min(q_overlap, a_overlap) >= 0.5
            if question and answer
            else max(q_overlap, a_overlap) >= 0.8
        )
        conditions = a_overlap >= 0.8, q_overlap >= 0.8, is_full
        verdicts += [
            (kind, q_overlap, a_overlap)
            for kind, is_met in enumerate(conditions)
            if is_met
        ]
    return max(verdicts, default=None)


def reference_leaks(rows, items) -> list[tuple]:
    """Score every passage against every item with BM25, then verify every span of passages that reach the threshold."""
    tokenized_items = [
        (item_id, reference_tokenize(question), reference_tokenize(answer))
        for item_id, question, answer in items
    ]
    term_freqs = [
        Counter(word_ngrams(question + answer, 1) + word_ngrams(question + answer, 2))
        for _, question, answer in tokenized_items
    ]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])
    items_by_stride: dict[int, list] = {}
    for (item_id, question, answer), tf in zip(
        tokenized_items, term_freqs, strict=True
    ):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            term: math.log(
                1 + (len(items) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in tf
        }
        weights = {
            term: idf[term] * count * 2.2 / (count + length_norm)
            for term, count in tf.items()
        }
        stride = next(
            size
            for size in (128, 512, 2048, 8192)
            if size >= 2 * len(question + answer) + 8
        )
        items_by_stride.setdefault(stride, []).append(
            (item_id, question, answer, weights, sum(weights.values()))
        )
    best_matches = {}
    for doc_id, text in rows:
        words = reference_tokenize(text)
        for stride, bucket in items_by_stride.items():
            for start in range(0, max(len(words) - stride, 1), stride):
                passage = words[start : start + 2 * stride]
                terms = {*word_ngrams(passage, 1), *word_ngrams(passage, 2)}
                for item_id, question, answer, weights, max_score in bucket:
                    score = (
                        sum(weights[term] for term in terms.intersection(weights))
                        / max_score
                    )
                    if score >= 0.5 - 1e-9 and (
                        verdict := reference_verdict(question, answer, passage)
                    ):
                        best_matches[doc_id, item_id] = max(
                            best_matches.get((doc_id, item_id), ()), (*verdict, score)
                        )
    return sorted(
        (*key, LEAK_KINDS[kind], *metrics)
        for key, (kind, *metrics) in best_matches.items()
    )


def collect_leaks(leaks) -> list[tuple]:
    return collect_sorted_rows(
        leaks,
        "key.doc_id",
        "item_id",
        "kind",
        "question_overlap",
        "answer_overlap",
        "score",
    )


@pytest.mark.parametrize("block_items", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.3, 2.5, 5.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block_items, threshold):
    monkeypatch.setattr(bm25, "_BATCH_ENTRIES", 2000)
    rng = np.random.default_rng(block_items)
    weights = rng.random((60, 150)) * (
        rng.random((60, 150)) < 1 / np.sqrt(np.arange(2, 62))[:, None]
    )
    query_term_mask = rng.random((80, 60)) < rng.random((80, 1)) ** 2
    terms, items = np.nonzero(weights)
    index = bm25.BlockMaxIndex(
        terms,
        items,
        weights[terms, items],
        rng.random(len(terms)),
        threshold,
        block_items,
    )
    offsets = 2 * np.append(0, query_term_mask.sum(axis=1).cumsum())
    scores = query_term_mask @ weights
    expected = [
        (int(query), int(item), scores[query, item])
        for query, item in np.argwhere(scores >= threshold)
    ]
    actual = index.search(
        np.repeat(np.nonzero(query_term_mask)[1], 2), offsets[:-1], offsets[1:]
    )
    assert expected and sorted(actual) == approx_rows(expected)


def test_search_reads_few_postings_when_many_items_share_common_words(frame):
    texts = [random_text(-1 - i, 1000, 100_000) for i in range(100)]
    batch = pa.record_batch({"key": range(100), "text": texts})
    postings_per_word = []
    for n_items in (2000, 20_000):
        items = frame(
            ITEMS_SCHEMA,
            [
                (i, random_text(1000 + i, 15 + i % 40, 100_000), None)
                for i in range(n_items)
            ],
        )
        (searcher,) = _build_searchers(items, DEFAULT_LEAK_CRITERIA, 10**7)
        assert searcher.leaks(batch)["item_id"] == []
        postings_per_word.append(
            sum(bucket.index.entries_read for bucket in searcher.shelves) / 100_000
        )
    # Scanning the most frequent word's posting list alone would read 4 and 40 postings per word, respectively.
    assert postings_per_word[0] < 0.5 and postings_per_word[1] < 2


WORD_LISTS = st.lists(st.integers(1, 3), max_size=7)


@settings(deadline=None, max_examples=300)
@given(
    WORD_LISTS,
    WORD_LISTS,
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 4),
    st.integers(0, 2),
)
def test_verification_matches_exhaustive_span_search(
    question, answer, passage, run_words, slack_words
):
    criteria = LeakCriteria(run_words=run_words, stretch=1, slack_words=slack_words)
    verdict = criteria.verify(
        *(np.array(words, np.uint64) for words in (question, answer, passage))
    )
    assert verdict == reference_verdict(question, answer, passage, criteria)


def test_verifies_long_repetitive_item_without_all_pairs_comparison():
    repeated_words = np.ones(200_000, np.uint64)
    assert DEFAULT_LEAK_CRITERIA.verify(
        repeated_words[:50_000], repeated_words[:9] + 1, repeated_words
    ) == (LEAK_KINDS.index(QUESTION), 1, 0)


@pytest.mark.parametrize("max_index_terms", [10**6, 4000])
def test_find_leaks_matches_reference_across_item_sizes(frame, max_index_terms):
    rng = random.Random(1)
    sizes = [1, 2, 3, 5, 9, 20, 30, 45, 48, 49, 100, 250, 2400]
    items = [
        (i, random_text(1000 + i, size), random_text(2000 + i, size // 4))
        for i, size in enumerate(sizes)
    ]
    items += [
        (20, "日本で一番高い山は何ですか。", "富士山です。"),
        (21, "Name it!", random_text(3000, 40)),
        (22, None, "ภาษาไทย"),
    ]
    rows = []
    for _, question, answer in items:
        question, full_text = question or "", f"{question or ''} {answer}"
        fragments = [
            " ".join(full_text.split()[i : i + 6])
            for i in range(0, len(full_text.split()), 6)
        ]
        variants = [
            full_text,
            question,
            answer,
            *(
                replace_random_words(full_text, i, len(full_text.split()) // i)
                for i in (4, 6, 12)
            ),
        ]
        variants += [
            f" {random_text(gap, gap)} ".join(fragments)
            for gap in (4, 9, 20)
            if len(fragments) < 100
        ]
        rows += [
            f"{random_text(rng.random(), rng.randrange(300))} {variant} {random_text(rng.random(), 30)}"
            for variant in variants
        ]
    rows = list(
        enumerate([*rows, "「クイズ」日本で一番高い山は何ですか？答えは富士山です！"])
    )
    expected = reference_leaks(rows, items)
    assert {row[1] for row in expected} == {item[0] for item in items} and {
        row[2] for row in expected
    } == {*LEAK_KINDS}
    assert (rows[-1][0], 20, FULL) in [row[:3] for row in expected]
    leaks = find_leaks(
        frame(DOCS_SCHEMA, rows),
        frame(ITEMS_SCHEMA, items),
        max_index_terms=max_index_terms,
    )
    assert collect_leaks(leaks) == approx_rows(expected)


def test_detects_injected_leaks_without_false_positives(frame):
    items = [
        (i, random_text(1000 + i, 30), random_text(2000 + i, 10)) for i in range(30)
    ]
    question, answer = items[0][1:]
    variants = {
        "verbatim": f"{question} {answer}",
        "restyled": f"“{question.upper().replace(' ', ', ')}?”\nAnswer: {answer}.",
        "edited": f"{replace_random_words(question, 1, 2)} {answer}",
        "question": question,
        "answer": answer,
        "fragment": " ".join(question.split()[:9]),
        "shuffled": " ".join(sorted(f"{question} {answer}".split())),
    }
    rows = [
        (i, f"{random_text(i, 200)} {variant} {random_text(50 + i, 200)}")
        for i, variant in enumerate(variants.values())
    ]
    rows += [
        (
            100 + i,
            f"{random_text(i, 90 + i)} {items[7][1]} {items[7][2]} {random_text(i, i % 3)}",
        )
        for i in range(180)
    ]
    rows += [(300, " ".join(f"{item[1]} {item[2]}" for item in items))]
    rows += [(400 + i, random_text(i, 900)) for i in range(50)]
    docs = frame(DOCS_SCHEMA, rows)
    leaks = find_leaks(docs, frame(ITEMS_SCHEMA, items))

    expected = (
        [(i, [0]) for i in range(3)]
        + [(100 + i, [7]) for i in range(180)]
        + [(300, [*range(30)])]
    )
    report = contamination_report(docs, leaks)
    assert (
        collect_sorted_rows(report.filter("contaminated"), "doc_id", "item_ids")
        == expected
    )
    assert collect_leaks(leaks)[0] == (0, 0, FULL, 1, 1, pytest.approx(1))

    assert collect_sorted_rows(
        report.filter("size(question_only_ids) > 0").drop("score")
    ) == [(3, False, [], [0], [], 1, 0)]
    strict_report = contamination_report(docs, leaks, [FULL, QUESTION]).filter(
        "contaminated"
    )
    assert collect_sorted_rows(strict_report, "doc_id", "item_ids") == sorted(
        [*expected, (3, [0])]
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, leaks).subtract(
            drop_contaminated(docs, leaks, LEAK_KINDS)
        )
    ) == [rows[3]]


def test_long_item_does_not_affect_matching_of_fragmented_item(frame):
    item = (1, random_text(1, 30), random_text(2, 10))
    long_item = (2, random_text(3, 3000), random_text(4, 5))
    words = f"{item[1]} {item[2]}".split()
    fragments = [" ".join(words[i : i + 4]) for i in range(0, 40, 4)]
    docs = frame(
        DOCS_SCHEMA,
        [(gap, f" {'filler ' * gap}".join(fragments)) for gap in (1, 20, 300)],
    )
    for items in ([item], [item, long_item]):
        # With 20-word gaps, a span contains four fragments: enough to cover the answer but not the question.
        leaks = find_leaks(docs, frame(ITEMS_SCHEMA, items))
        assert collect_sorted_rows(leaks, "key.doc_id", "item_id", "kind") == [
            (1, 1, FULL),
            (20, 1, ANSWER),
        ]


def test_handles_edge_case_documents_and_items(frame, odd_docs):
    passages = [
        (1, random_text(10, 40)),
        (1, random_text(10, 40)),
        (None, random_text(12, 30)),
        (2, None),
        (3, "?!"),
        (4, "one"),
    ]
    leaks = find_leaks(
        odd_docs, to_completion_items(frame("item_id bigint, text string", passages))
    )
    report = contamination_report(odd_docs, leaks)
    clean_df = drop_contaminated(odd_docs, leaks)
    assert report.count() == len(EDGE_CASE_ROWS)
    actual = collect_sorted_rows(
        report.filter("contaminated"), "doc_id", "item_ids", "answer_overlap"
    )
    assert (
        actual == [(4, [4], 0), (5, [4], 0)] + [(10, [1], 1)] * 2 + [(None, [], 1)] * 2
    )
    contaminated_texts = random_text(10, 60), random_text(12, 60), "One", "one"
    assert collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(odd_docs) if row[1] not in contaminated_texts
    ]


def test_item_report_covers_leaked_clean_common_and_empty_items(frame, odd_docs):
    question = random_text(101, 30)
    answer = random_text(102, 10)
    rows = [(20, f"{question} {answer}"), (21, question), (22, f"{question} one")]
    docs = odd_docs.unionByName(frame(DOCS_SCHEMA, rows), allowMissingColumns=True)
    item_rows = [(1, question, answer)] * 2 + [
        (2, None, None),
        (3, "?!", ""),
        (4, "one", None),
        (5, "富士山", "です"),
    ]
    items = frame(
        ITEMS_SCHEMA,
        [
            *item_rows,
            (None, random_text(12, 30), None),
            (None, random_text(103, 9), None),
        ],
    )
    items = items.withColumns(
        {name: lit("extra") for name in ("text", "kind", "n_words", "doc_id")}
    )
    assert collect_sorted_rows(item_report(items, find_leaks(docs, items))) == [
        (1, 40, 1, 2, 0, 20),
        (2, 0, 0, 0, 0, None),
        (3, 0, 0, 0, 0, None),
        (4, 1, 3, 0, 0, 4),
        (5, 5, 0, 0, 0, None),
        (None, 9, 1, 0, 0, None),
    ]
    assert (
        collect_sorted_rows(
            item_report(frame(ITEMS_SCHEMA), find_leaks(docs, frame(ITEMS_SCHEMA)))
        )
        == []
    )


def test_empty_items_or_documents_produce_no_leaks(frame, odd_docs, no_docs):
    assert drop_contaminated(
        odd_docs, find_leaks(odd_docs, frame(ITEMS_SCHEMA))
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(
            contamination_report(
                no_docs,
                find_leaks(no_docs, frame(ITEMS_SCHEMA, [(1, "a b c d", None)])),
            )
        )
        == []
    )
