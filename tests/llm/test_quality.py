"""Test text statistics against a pure-Python reference, and quality rules learned from labels."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    random_text,
    split_on_whitespace,
)
from wordpairs.llm.decision_list import Condition, Rule, learn_rules
from wordpairs.llm.quality import drop_low_quality, fit_quality_rules, judge_quality

LABELS_SCHEMA = "doc_id bigint, quality int"
BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference(frame, odd_docs):
    rng = random.Random(1)
    passage = "a b c d e f g h i j k l m n o"
    texts = [
        "x\n\n \nx\nx \n \nx\r\nx",
        "#*$%&|<>!",
        "a " * 8,
        "a " * 9,
        random_text(1, 19),
        random_text(1, 20),
    ]
    texts += [f"{passage} {random_text(2, gap)} {passage}" for gap in (69, 70)]
    extra_rows = list(
        enumerate(texts + [" ".join(rng.choices("ab", k=40)) for _ in range(30)], 100)
    )
    docs_df = odd_docs.unionByName(
        frame(DOCS_SCHEMA, extra_rows), allowMissingColumns=True
    )
    assert collect_sorted_rows(judge_quality(docs_df, []), *BASE_COLUMNS) == sort_rows(
        reference_counts(*row) for row in EDGE_CASE_ROWS + extra_rows
    )


def reference_rules(rows: list[tuple[dict, bool]]) -> list[Rule]:
    """Learn rules by brute-force sequential covering, evaluating every condition on every row."""

    def foil_gain(condition: Condition, samples: list) -> float:
        covered = [target for values, target in samples if condition.holds(values)]
        base_rate = sum(target for _, target in samples) / len(samples)
        return (
            sum(covered) * np.log2(sum(covered) / len(covered) / base_rate)
            if any(covered)
            else 0
        )

    def score_rule(rule: Rule, samples: list) -> int:
        return sum(
            1 if target else -1 for values, target in samples if rule.holds(values)
        )

    grow_set, conditions = [row for i, row in enumerate(rows) if i % 3 < 2], []
    while grow_set:
        distinct_values = {
            name: sorted({values[name] for values, _ in grow_set})
            for name in grow_set[0][0]
        }
        comparisons = [
            (name, above) for name in distinct_values for above in (False, True)
        ]
        candidates = [
            Condition(*comparison, (low + high) / 2)
            for comparison in comparisons
            for low, high in pairwise(distinct_values[comparison[0]])
        ]
        gains = [foil_gain(candidate, grow_set) for candidate in candidates]
        if max(gains, default=0) <= 1e-9:
            break
        conditions.append(candidates[gains.index(max(gains))])
        grow_set = [row for row in grow_set if conditions[-1].holds(row[0])]
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    rule = max(
        prefixes, key=lambda prefix: score_rule(prefix, rows[2::3]), default=None
    )
    if not rule or score_rule(rule, rows[2::3]) < 0 or score_rule(rule, rows) < 3:
        return []
    return [rule, *reference_rules([row for row in rows if not rule.holds(row[0])])]


@pytest.mark.parametrize("seed", range(5))
def test_learned_rules_match_reference(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.integers(0, 12, 300).astype(float) for name in "abc"}
    targets = ((features["a"] > 9) | (features["b"] > 5) & (features["c"] < 4)) ^ (
        rng.random(300) < 0.05
    )
    rows = [
        ({name: values[i] for name, values in features.items()}, targets[i])
        for i in range(300)
    ]
    assert learn_rules(features, targets) == reference_rules(rows) != []


def test_recovers_true_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )

    def ground_truth(values):
        return (values["a"] > 0.8) | (values["b"] > 0.6) & (values["c"] <= 0.3)

    rules = learn_rules(
        train_features, ground_truth(train_features) ^ (rng.random(3000) < 0.03)
    )
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0)
        == ground_truth(test_features)
    ).mean() > 0.985
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) <= 4


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.random(2000), "b": rng.random(2000)}, rng.random(2000) < 0.1
        )
        == []
    )
    assert learn_rules({"a": np.ones(30)}, np.arange(30) % 2 == 0) == []


def test_learned_rules_reject_unseen_low_quality_documents(frame):
    # Low-quality documents are built by intentionally corrupting clean text.
    transforms = [lambda text: text.replace(" ", " | "), str.upper, str, str, str]
    rows = [
        (doc_id, transforms[doc_id % 5](random_text(doc_id, 30 + doc_id % 90)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(300)] + [
        (None, 0),
        (2, None),
        (3, 0),
        (4, 1),
        (9999, 0),
    ]
    docs_df = frame(DOCS_SCHEMA, rows)
    rules = fit_quality_rules(docs_df, frame(LABELS_SCHEMA, labels), max_docs=200)
    assert collect_sorted_rows(judge_quality(docs_df, rules), "doc_id", "kept") == [
        (doc_id, doc_id % 5 > 1) for doc_id in range(400)
    ]


def test_reports_first_matching_rule_and_filter_matches_verdicts(odd_docs):
    is_long = Condition("words", True, 1000)
    is_repetitive = Condition("distinct_word_share", False, 0.5)
    rules = [Rule((is_long, is_repetitive)), Rule((is_repetitive,))]
    verdicts_df = judge_quality(odd_docs, rules)
    filtered_df = drop_low_quality(odd_docs, rules)
    matched_rules = collect_sorted_rows(verdicts_df.filter("doc_id IN (7, 9)"), "rule")
    assert matched_rules == [
        ("distinct_word_share <= 0.5",),
        ("words > 1000 AND distinct_word_share <= 0.5",),
    ]
    assert filtered_df.schema == odd_docs.schema and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == collect_sorted_rows(verdicts_df.filter("kept"), "doc_id")


@pytest.mark.parametrize("apply", [judge_quality, drop_low_quality])
def test_computes_statistics_once_without_python_udf_or_shuffle(
    spark, small_tables, apply
):
    rules = [
        Rule((Condition("symbol_share", True, 0.1),)),
        Rule((Condition("words", False, 30),)),
    ]
    plan = get_final_plan(
        apply(spark.read.parquet(f"{small_tables}/documents.parquet"), rules)
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.partition("FileScan")[0].count("[#*$%&|<>]") == 1


def test_learns_no_rules_without_labels_or_documents(frame, odd_docs, no_docs):
    assert (
        fit_quality_rules(odd_docs, frame(LABELS_SCHEMA))
        == fit_quality_rules(no_docs, frame(LABELS_SCHEMA, [(1, 0)]))
        == []
    )
    assert (
        fit_quality_rules(odd_docs, frame(LABELS_SCHEMA, [(7, 1), (10, 1), (1, 0)]))
        == []
    )
    assert collect_sorted_rows(judge_quality(no_docs, [])) == []
