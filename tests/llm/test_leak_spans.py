"""Test leak spans against a brute-force search and known injected positions. All benchmark items are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.test_decontamination import ITEMS_SCHEMA, reference_overlap, word_ngrams
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    random_text,
)
from wordpairs.llm.decontamination import tokenize_for_matching, find_leaks
from wordpairs.llm.leak_spans import redact_leak_spans, find_leak_spans, word_offsets
from wordpairs.llm.overlap import ANSWER, FULL, LEAK_KINDS, QUESTION, LeakCriteria

SHORT_TEST = LeakCriteria(run_words=2, stretch=1, slack_words=2)
# Some fragments are intentionally invalid UTF-8, and some change length when lowercased.
BYTE_FRAGMENTS = [
    b"\xff",
    b"\xe8\xaa",
    *map(str.encode, "aZ1 .\x00é语—😀İ\N{KELVIN SIGN}\N{COMBINING ACUTE ACCENT}"),
]


def reference_spans(
    question: list, answer: list, passage: list, kinds
) -> set[tuple[int, int]]:
    spans = set()
    for offset in range(len(passage)):
        window = passage[offset:][: len(question) + len(answer) + 2]
        question_overlap, answer_overlap = (
            reference_overlap(part, window, 2) for part in (question, answer)
        )
        is_full = (
            min(question_overlap, answer_overlap) >= 0.5
            if question and answer
            else max(question_overlap, answer_overlap) >= 0.8
        )
        if any(
            {
                FULL: is_full,
                QUESTION: question_overlap >= 0.8,
                ANSWER: answer_overlap >= 0.8,
            }[kind]
            for kind in kinds
        ):
            ngrams = [
                ngram
                for part in (question, answer)
                for ngram in word_ngrams(part, min(2, len(part)))
            ]
            matches = [
                (i, i + len(ngram))
                for ngram in ngrams
                for i, candidate in enumerate(word_ngrams(window, len(ngram)))
                if candidate == ngram
            ]
            spans.add(
                (
                    offset + min(start for start, _ in matches),
                    offset + max(end for _, end in matches),
                )
            )
    return spans


@settings(deadline=None, max_examples=300)
@given(
    *(st.text("abcd", max_size=size) for size in (6, 3, 30)),
    st.sets(st.sampled_from(LEAK_KINDS)),
)
def test_spans_match_brute_force_search(question, answer, passage, kinds):
    hashes = (
        tokenize_for_matching(pa.array([" ".join(text)])).hashes()
        for text in (question, answer, passage)
    )
    assert SHORT_TEST.locate(*hashes, kinds) == reference_spans(
        [*question], [*answer], [*passage], kinds
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12).map(b"".join))
def test_word_offsets_align_with_tokens(text):
    def tokenize(part: bytes) -> list[bytes]:
        return (
            tokenize_for_matching(pa.array([part]).view(pa.string()))
            .strings()
            .to_pylist()
        )

    parts = [text[start:end] for start, end in zip(*word_offsets(text), strict=True)]
    assert [tokenize(part) for part in parts] == [[word] for word in tokenize(text)]


@pytest.mark.parametrize("max_index_terms", [400, 10**6])
def test_redacts_injected_leaks_at_exact_byte_offsets(frame, max_index_terms):
    items = [
        (1, random_text(1, 30), random_text(2, 10)),
        (2, random_text(3, 300), random_text(4, 90)),
        (3, "日本の首都はどこですか", "東京です"),
    ]
    short_leak, long_leak, cjk_leak = (
        f"{question}? {answer}" for _, question, answer in items
    )
    edited_leak = " ".join(
        "autre" if i == 12 else word.upper()
        for i, word in enumerate(short_leak.split())
    )
    leaks_by_doc = {
        1: [(1, short_leak)],
        2: [(1, edited_leak), (2, long_leak), (1, short_leak)],
        3: [(3, cjk_leak)],
        4: [],
    }
    clean_segments = {
        doc_id: [
            f" é {random_text(9 * doc_id + i, 243)}. "
            for i in range(len(leaks_by_doc[doc_id]) + 1)
        ]
        for doc_id in leaks_by_doc
    }
    clean_segments |= {
        1: ["", ""],
        3: ["昨日は", "と聞いた"],
        4: [f"{random_text(5, 50)} {items[0][1]}"],
    }
    texts = {
        doc_id: "{}".join(clean_segments[doc_id]).format(
            *(leak for _, leak in leaks_by_doc[doc_id])
        )
        for doc_id in leaks_by_doc
    }
    docs_df = frame(DOCS_SCHEMA, texts.items())
    benchmark_df = frame(ITEMS_SCHEMA, items)

    spans_df = find_leak_spans(docs_df, benchmark_df, max_index_terms=max_index_terms)
    actual = collect_sorted_rows(
        spans_df, "key.doc_id", "start", "end", "item_id", "excerpt"
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        (doc_id, *leak) for doc_id in leaks_by_doc for leak in leaks_by_doc[doc_id]
    ]
    assert all(
        texts[doc_id].encode()[start:end].decode() == excerpt
        for doc_id, start, end, _, excerpt in actual
    )
    redacted_df = redact_leak_spans(docs_df, spans_df, "[…]")
    assert collect_sorted_rows(redacted_df) == [
        (doc_id, "[…]".join(segments)) for doc_id, segments in clean_segments.items()
    ]
    assert "hashpartitioning" not in get_final_plan(redacted_df)
    assert collect_sorted_rows(
        find_leaks(redacted_df, benchmark_df), "key.doc_id", "kind"
    ) == [(4, QUESTION)]
    assert collect_sorted_rows(
        find_leak_spans(redacted_df, benchmark_df, [QUESTION]), "excerpt"
    ) == [(items[0][1],)]


def test_merges_overlapping_spans_and_preserves_invalid_utf8(frame):
    words = random_text(1, 60).split()
    items_df = frame(
        ITEMS_SCHEMA,
        [
            (item_id, " ".join(part), None)
            for item_id, part in enumerate([words[:40], words[20:], words[25:35]])
        ],
    )
    # The text is intentionally invalid UTF-8.
    text = b"\xff\xe8 " + " ".join(words).encode() + b" \xaa"
    docs_df = frame("doc_id bigint, text binary", [(1, text)]).withColumn(
        "text", expr("string(text)")
    )
    spans_df = find_leak_spans(docs_df, items_df)
    assert collect_sorted_rows(spans_df, "item_id") == [(0,), (1,), (2,)]
    assert collect_sorted_rows(
        redact_leak_spans(docs_df, spans_df, "#").select(expr("binary(text)"))
    ) == [(b"\xff\xe8 # \xaa",)]


def test_preserves_edge_case_rows_and_redacts_only_leaks(frame, odd_docs):
    leaked_texts = random_text(10, 60), random_text(12, 60)
    items_df = frame(
        ITEMS_SCHEMA,
        [
            (None, leaked_texts[0], None),
            (None, None, leaked_texts[1]),
            (None, None, leaked_texts[1]),
            (1, None, ""),
        ],
    )
    docs_df = odd_docs.withColumns({"starts": lit("extra"), "a.b": lit("extra")})
    redacted_df = redact_leak_spans(docs_df, find_leak_spans(docs_df, items_df))
    extra_values = ["extra"] * (len(CONFLICTING_COLUMNS) + 2)
    expected = [
        (doc_id, " " if text in leaked_texts else text, *extra_values)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert redacted_df.columns == docs_df.columns and sort_rows(
        map(tuple, redacted_df.collect())
    ) == sort_rows(expected)


def test_handles_empty_documents_or_benchmark(frame, no_docs):
    docs_df = frame(DOCS_SCHEMA, [(1, "a b")])
    items_df = frame(ITEMS_SCHEMA, [(1, "a", "b")])
    assert (
        collect_sorted_rows(
            redact_leak_spans(no_docs, find_leak_spans(no_docs, items_df))
        )
        == []
    )
    assert collect_sorted_rows(
        redact_leak_spans(docs_df, find_leak_spans(docs_df, frame(ITEMS_SCHEMA)))
    ) == [(1, "a b")]
