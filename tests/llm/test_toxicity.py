"""Tests for the toxicity classifier on held-out texts. Both languages and their toxic words are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, random_text
from wordpairs.llm import text_cnn, toxicity
from wordpairs.llm.languages import discover_languages
from wordpairs.llm.text_cnn import TextCnn, word_buckets
from wordpairs.llm.toxicity import (
    _materialize_bounded_blocks,
    calibrate,
    fit_toxicity,
    score_toxicity,
    train_model,
)
from wordpairs.sources.scratch import materialize

LABELS_SCHEMA = "doc_id bigint, toxic int"


def text(seed: int, toxic: bool) -> str:
    rng, prefix = random.Random(seed), "wv"[seed % 2]
    words = (
        random_text(seed, rng.randint(40, 200), vocabulary=500)
        .replace("w", prefix)
        .split()
    )
    if toxic:
        words.insert(rng.randint(0, len(words)), f"{prefix}grr{rng.randrange(5)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(frame):
    labels = [(i, int(i % 7 == 0)) for i in range(1000)]
    bad_labels = [(None, 1), (1, None), (2, 7), (3, 1), labels[0]]
    return fit_toxicity(
        frame(DOCS_SCHEMA, [(i, text(i, toxic)) for i, toxic in labels]),
        frame(LABELS_SCHEMA, labels + bad_labels),
    )


def test_classifies_unseen_texts_and_separates_languages(frame, model):
    docs_df = frame(DOCS_SCHEMA, [(i, text(i, i % 3 == 0)) for i in range(2000, 2300)])
    scored = score_toxicity(docs_df, model).toPandas()
    assert (scored.predicted == (scored.doc_id % 3 == 0)).mean() >= 0.98
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert (
        len(set(zip(scored.doc_id % 2, scored.language, strict=True)))
        == scored.language.nunique()
        == 2
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(
    frame, odd_docs, no_docs, model
):
    scores = collect_sorted_rows(score_toxicity(odd_docs, model), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1
    assert collect_sorted_rows(
        score_toxicity(
            frame(DOCS_SCHEMA, [(1, f"{random_text(1, 70_000)} WGRR1!")]), model
        ),
        "predicted",
    ) == [(1,)]
    assert collect_sorted_rows(score_toxicity(no_docs, model)) == []


@pytest.mark.parametrize("labels", [[], [(7, 0), (9, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(frame, odd_docs, labels):
    scored_df = score_toxicity(
        odd_docs, fit_toxicity(odd_docs, frame(LABELS_SCHEMA, labels))
    )
    assert collect_sorted_rows(scored_df.select("predicted").distinct()) == [(0,)]


def test_blocks_respect_size_limits_without_splitting_texts(frame):
    sample_df = frame(
        "text string, label int",
        [(f"{i:010}", 0) for i in range(50)] + [("x" * 500, 1)],
    )
    for limits, max_block_rows in (((7, 400), 7), ((99, 125), 12), ((99, 1000), 51)):
        blocks_df = _materialize_bounded_blocks(sample_df, *limits)
        assert collect_sorted_rows(blocks_df, "text", "label") == collect_sorted_rows(
            sample_df
        )
        blocks = blocks_df.toPandas().groupby(["part", "block"]).text.agg(list)
        assert all(len(texts) <= max_block_rows for texts in blocks)
        assert all(
            len("".join(texts)) <= limits[1] or texts == ["x" * 500] for texts in blocks
        )
    duplicates_df = frame("text string, label int", [("x" * 10, 0)] * 30)
    for limits, expected_sizes in (
        ((7, 400), [2, 7, 7, 7, 7]),
        ((99, 125), [6, 12, 12]),
        ((99, 1000), [30]),
    ):
        assert (
            sorted(
                _materialize_bounded_blocks(duplicates_df, *limits)
                .toPandas()
                .groupby(["part", "block"])
                .size()
            )
            == expected_sizes
        )


def test_training_uses_all_labelled_texts_with_small_blocks(frame):
    def make_toxic_text(seed: int, toxic_word_id: int) -> str:
        return f"{text(seed, False)} {toxic_word_id}grr"

    docs = [
        (i, make_toxic_text(i, i // 3 % 70) if i % 3 == 0 else text(i, False))
        for i in range(2400)
    ]
    labels_df = frame(LABELS_SCHEMA, [(i, int(i % 3 == 0)) for i in range(2400)])
    model = fit_toxicity(frame(DOCS_SCHEMA, docs), labels_df, max_docs=500)
    test_texts = [make_toxic_text(5000 + i, i) for i in range(70)] + [
        text(6000 + i, False) for i in range(70)
    ]
    scores, languages = model.scores(word_buckets(pa.array(test_texts)))
    assert (scores >= 0.5).tolist() == [True] * 70 + [False] * 70
    assert (
        len(set(zip(np.arange(140) % 2, languages, strict=True)))
        == len(set(languages))
        == 2
    )


@pytest.fixture
def training_rows(frame, monkeypatch):
    """Provide a function that fits a model and returns its materialized training DataFrame."""

    def fit(docs: list[tuple], labels: list[tuple], **limits: int):
        captured_dfs = []

        def spy_materialize(df, *args):
            captured_dfs.append(df)
            return materialize(df, *args)

        monkeypatch.setattr(toxicity, "materialize", spy_materialize)
        fit_toxicity(frame(DOCS_SCHEMA, docs), frame(LABELS_SCHEMA, labels), **limits)
        return captured_dfs[0]

    return fit


def test_texts_are_shuffled_once_without_broadcast_join(
    training_rows, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    training_rows(
        [(i, f"text {i}") for i in range(20)], [(i, 0) for i in range(10)]
    ).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_block_assignment_is_independent_of_partition_count(
    training_rows, no_docs, monkeypatch
):
    docs = [(i, f"text {i}") for i in range(60)]
    labels = [(i, 0) for i in range(60)]
    baseline = collect_sorted_rows(training_rows(docs, labels, max_docs=50))
    repartition = type(no_docs).repartition
    monkeypatch.setattr(
        type(no_docs), "repartition", lambda df, _, *cols: repartition(df, 13, *cols)
    )
    assert collect_sorted_rows(training_rows(docs, labels, max_docs=50)) == baseline
    assert (
        len(baseline) == 60
        and len({(part, block) for *_, part, block in baseline}) == 2
    )


def test_materializes_only_labelled_rows_and_keeps_duplicates(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        [
            (1, "one"),
            (1, "one"),
            (1, "again"),
            (2, ""),
            (3, "no label"),
            (None, "no id"),
        ],
    )
    blocks_df = _materialize_bounded_blocks(
        docs_df, 2, 100, frame("doc_id bigint, label int", [(1, 1), (2, 0), (4, 1)])
    )
    assert collect_sorted_rows(blocks_df, "text", "label") == [
        ("", 0),
        ("again", 1),
        ("one", 1),
        ("one", 1),
    ]


def test_wide_filters_learn_word_order():
    texts = [
        f"{random_text(i, 4, 30)} {'not fine' if i % 2 else 'fine not'} {random_text(-i, 4, 30)}"
        for i in range(600)
    ]
    buckets = word_buckets(pa.array(texts))
    labels = np.arange(600) % 2
    network = TextCnn()
    network.fit((buckets[:400], labels[:400]), (buckets[400:500], labels[400:500]))
    assert ((network.logits(buckets[500:]) > 0) == labels[500:]).mean() >= 0.95


def test_logits_are_independent_of_slice_size(model, monkeypatch):
    texts = word_buckets(pa.array([text(i, i % 2) for i in range(10)]))
    expected = model.network.logits(texts)
    monkeypatch.setattr(text_cnn, "_SLICE_WORDS", 7)
    np.testing.assert_allclose(model.network.logits(texts), expected, atol=1e-4)


def test_calibrates_threshold_per_language():
    rng = np.random.default_rng(0)
    languages = np.arange(4000) % 2
    logits = rng.uniform(-8, 8, 4000)
    thresholds, _ = calibrate(
        logits,
        languages,
        logits + rng.logistic(size=4000) > 4 * languages - 1,
        n_languages=3,
    )
    assert thresholds == pytest.approx([-1, 3, 0.7], abs=0.4)


def make_noisy_examples(seeds: range) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashed texts and their labels, with every eleventh label flipped."""
    texts = word_buckets(pa.array([text(seed, seed % 4 == 0) for seed in seeds]))
    return texts, np.array([(seed % 4 == 0) != (seed % 11 == 0) for seed in seeds], int)


def test_early_stopping_uses_validation_loss_and_keeps_best_weights():
    network = TextCnn()
    validation_set = make_noisy_examples(range(1000, 1300))
    losses = network.fit(make_noisy_examples(range(1000)), validation_set)
    assert (
        network.loss(*validation_set) == pytest.approx(min(losses))
        and min(losses) < 0.8 * losses[0]
    )
    no_improvement = [
        loss > 0.99 * min(losses[:epoch]) - 1e-4
        for epoch, loss in enumerate(losses)
        if epoch
    ]
    assert sum(no_improvement) == 3 and no_improvement[-1]


def test_thresholds_are_calibrated_on_final_network():
    texts, labels = validation_set = make_noisy_examples(range(1000, 1300))
    model = train_model(
        make_noisy_examples(range(1000)), validation_set, max_languages=8
    )
    thresholds, slope = calibrate(
        model.network.logits(texts),
        model.languages.of(texts),
        labels,
        len(model.languages),
    )
    assert (model.thresholds.tolist(), model.slope) == (thresholds.tolist(), slope)
    scores, languages = model.scores(texts)
    for language in set(languages):
        assert scores[languages == language].mean() == pytest.approx(
            labels[languages == language].mean(), abs=0.02
        )


def test_rare_languages_get_separate_clusters():
    prefixes = (
        "a" * 2000 + "b" * 600 + "c" * 300 + "d" * 45 + "e" * 30 + "f" * 15 + "g" * 10
    )
    texts = [
        random_text(i, 30 + i % 300).replace("w", prefix)
        for i, prefix in enumerate(prefixes)
    ]
    buckets = word_buckets(pa.array([*texts, ""]))
    *languages, empty_text_language = discover_languages(buckets, max_languages=64).of(
        buckets
    )
    assert sorted(set(zip(prefixes, languages, strict=True))) == list(
        zip("abcdefg", range(1, 8), strict=True)
    )
    assert empty_text_language == 0


@pytest.fixture
def random_network() -> TextCnn:
    """Return a network with random double-precision weights."""
    rng = np.random.default_rng(0)
    network = TextCnn(filters=2, dimensions=3)
    for name in ("_table", "_filters", "_biases", "_output", "_intercept"):
        setattr(network, name, rng.normal(0, 0.5, getattr(network, name).shape))
    network._table[0], network._filters = 0, network._filters * network._taps
    return network


def test_logits_match_reference_forward_pass(random_network):
    network = random_network
    texts = word_buckets(pa.array([random_text(i, i * i) for i in range(6)]))
    for buckets, logit in zip(texts, network.logits(texts), strict=True):
        embeddings, expected = [
            sum(network._table[row] for row in rows) for rows in buckets
        ], network._intercept[0]
        for filter_index, width in enumerate([1, 1, 2, 2, 3, 3]):
            kernel = network._filters[filter_index].reshape(3, 3)[:width]
            feature_map = [
                sum(map(np.dot, kernel, embeddings[start:]))
                for start in range(len(embeddings) + 1)
            ]
            expected += network._output[filter_index] * max(
                0, max(feature_map) + network._biases[filter_index]
            )
        assert logit == pytest.approx(expected)


def test_gradients_match_finite_differences(random_network):
    network = random_network
    labels = np.array([0, 1, 1, 0])
    texts = word_buckets(
        pa.array([random_text(i, 1 + 3 * i, vocabulary=9) for i in range(4)])
    )
    rows, row_grads, dense_grads = network._gradients(
        texts, labels, np.zeros((2, len(network._table)))
    )
    embedding_grad = np.zeros_like(network._table)
    np.add.at(embedding_grad, rows, row_grads)

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            weights[index] += delta
            losses.append(network.loss(texts, labels))
        return (losses[0] - losses[1]) / 2e-6

    embedding_indices = [
        (row, dimension)
        for row in np.unique(np.concatenate(texts))
        for dimension in range(3)
    ]
    params = (
        network._table,
        network._filters,
        network._biases,
        network._output,
        network._intercept,
    )
    param_indices = [
        embedding_indices,
        [*map(tuple, np.argwhere(network._taps))],
        *([*np.ndindex(param.shape)] for param in params[2:]),
    ]
    for weights, gradient, indices in zip(
        params, (embedding_grad, *dense_grads), param_indices, strict=True
    ):
        assert [gradient[index] for index in indices] == pytest.approx(
            [estimate_gradient(weights, index) for index in indices], abs=1e-5
        )
