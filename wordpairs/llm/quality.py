"""Quality filtering with a learned decision list. Features and rules are evaluated using only SQL expressions."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from wordpairs.llm.decision_list import Rule, learn_rules
from wordpairs.llm.labelled import sample_labelled_docs
from wordpairs.llm.text_statistics import let, text_statistics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _fails_base_checks(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )


def _feature_columns(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts.n_words.cast("double"),
    }


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from at most `max_docs` documents with a `quality` of 0 or 1 in `labels`.

    Documents that fail the base checks are excluded from training, since they are rejected regardless of the rules.
    No rules are returned unless both classes are present.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_docs)
    sort_key = xxhash64("doc_id", "text").alias("shuffle")
    doc_stats = sample.select(
        "label", sort_key, text_statistics(col("text")).alias("counts")
    )
    counts = col("counts")
    features = _feature_columns(counts)
    training_stats = doc_stats.orderBy("shuffle").limit(max_docs)
    rows = training_stats.select(
        _fails_base_checks(counts), "label", *features.values()
    ).collect()
    columns = (
        np.array([row[1:] for row in rows if not row[0]], float)
        .reshape(-1, len(features) + 1)
        .T
    )
    return learn_rules(dict(zip(features, columns[1:], strict=True)), columns[0] == 0)


def _first_matching_rule(counts: Column, rules: Sequence[Rule]) -> Column:
    """Build a CASE expression that returns the description of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(_feature_columns(counts)), str(rule))
    return case_expr


def judge_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, `base_failed`, `kept` and the first `rule` that rejects it.

    A text fails the base checks if it has fewer than 20 words (including null and empty texts) or more than 30% of
    its words are in repeated runs. A document is kept if it passes the base checks and matches no rule.
    """
    counts = col("counts")
    doc_stats = docs.select("doc_id", text_statistics(col("text")).alias("counts"))
    failed = _fails_base_checks(counts)
    rule = _first_matching_rule(counts, rules)
    result_columns = (
        failed.alias("base_failed"),
        (~failed & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )
    return doc_stats.select("doc_id", "counts.*", *result_columns)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `judge_quality` keeps, unchanged. Runs as a filter on the scan, without a shuffle."""

    def passes_quality_checks(counts: Column) -> Column:
        return (
            ~_fails_base_checks(counts) & _first_matching_rule(counts, rules).isNull()
        )

    return docs.filter(let(text_statistics(col("text")), passes_quality_checks))
