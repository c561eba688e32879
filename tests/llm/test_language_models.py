"""Test PPM and unigram scores against textbook reference implementations."""

from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    lower,
    random_text,
    split_on_whitespace,
)
from wordpairs.llm.ppm import END, START, ppm_scores
from wordpairs.llm.unigram import unigram_scores


class ReferencePpm:
    """Reference PPM model that stores byte counts per context and backs off with symbol exclusion."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for offset in range(order + 1):
                    self.followers[context[offset:]][byte] += 1

    def steps(self, text: str | None):
        data = bytes([START] * self.order) + lower(text).encode() + bytes([END])
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for offset in range(self.order + 1):
            if counts := self.followers.get(context[offset:]):
                denominator = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(log10(self.probability(*step)) for step in self.steps(text))


def reference_unigram_scores(rows, is_training_doc) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            sum(log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def approx_score_rows(rows) -> list[tuple]:
    return [
        (*row[:-1], pytest.approx(row[-1], rel=1e-9, abs=1e-12))
        for row in sort_rows(rows)
    ]


def is_even(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 2 == 0


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePpm(["abracadabra", "cadre"], order=2)
    for context in (b"ra", b"ca", b"za", b"zz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_escape_excludes_bytes_seen_in_longer_context(frame):
    scores = ppm_scores(
        frame(DOCS_SCHEMA, [(0, "aab"), (1, "b")]), col("doc_id") == 0, order=1
    )
    # Only "a" follows START in training, so P(escape) = 1/2. Excluding "a" leaves "b", END and three escape counts.
    # After "b", P(END) = 1/2.
    assert collect_sorted_rows(scores, "key.doc_id", "score")[1] == (
        1,
        pytest.approx(log10(1 / 2 * 1 / 5 * 1 / 2)),
    )


@pytest.mark.parametrize(("order", "max_broadcast_grams"), [(4, 50), (0, 1000), (6, 0)])
def test_ppm_scores_match_reference(frame, odd_docs, order, max_broadcast_grams):
    extra_rows = [(100 + i, random_text(i, 50)) for i in range(20)] + [
        (99, "Never SEEN ü")
    ]
    docs = odd_docs.unionByName(
        frame(DOCS_SCHEMA, extra_rows), allowMissingColumns=True
    )
    rows = EDGE_CASE_ROWS + extra_rows
    model = ReferencePpm((text for doc_id, text in rows if is_even(doc_id)), order)
    scores = ppm_scores(docs, col("doc_id") % 2 == 0, order, max_broadcast_grams)
    assert collect_sorted_rows(scores, "key.doc_id", "score") == approx_score_rows(
        (key, model.score(text)) for key, text in rows
    )


def test_untrained_model_scores_eight_bits_per_byte(frame, no_docs):
    scores = ppm_scores(frame(DOCS_SCHEMA, [(1, "é"), (2, None)]), lit(False))
    assert collect_sorted_rows(scores, "bits_per_byte") == [(pytest.approx(8),)] * 2
    assert (
        collect_sorted_rows(ppm_scores(no_docs, lit(True)))
        == collect_sorted_rows(unigram_scores(no_docs, lit(True)))
        == []
    )


@pytest.mark.parametrize("max_broadcast_words", [30, 100_000])
def test_unigram_scores_match_reference(odd_docs, max_broadcast_words):
    scores = unigram_scores(
        odd_docs, col("doc_id") % 2 == 0, max_broadcast_words=max_broadcast_words
    )
    assert collect_sorted_rows(
        scores, "key.doc_id", *scores.columns[1:]
    ) == approx_score_rows(reference_unigram_scores(EDGE_CASE_ROWS, is_even))
