"""Find word pairs in text that are unseen in their decade and suggest common collocations to replace them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from wordpairs.functions.measures import round_score
from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import clean_ngrams
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY, join_aggregate
from wordpairs.operators.text import tokenize_dated_pages, explode_token_windows
from wordpairs.sources.scratch import materialize

_SUGGESTED_COLUMNS = ["suggested_w1", "suggested_w2"]


def find_best_rewordings(
    pairs: DataFrame, collocations: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return the best rewording, if any, for each distinct pair and decade, with its `score` and `n_candidates`.

    A candidate is a collocation from the same decade with positive NPMI that keeps one word in place and replaces the
    other with one of its `neighbours` (the output of `similar_words`). Its score is NPMI times the neighbour's cosine.
    Each word has few neighbours, so joining on the full pair avoids fanning out to all collocations of a common word.
    """
    substitutions = (
        explode_by_word(pairs)
        .join(neighbours, ["decade", "word"])
        .selectExpr(
            "decade",
            "IF(is_first, word, partner) AS w1",
            "IF(is_first, partner, word) AS w2",
            "IF(is_first, neighbour, partner) AS suggested_w1",
            "IF(is_first, partner, neighbour) AS suggested_w2",
            "cosine",
        )
    )
    positive_collocations = (
        collocations.filter("npmi > 0")
        .select(*DECADE_PAIR_KEY, "npmi")
        .toDF("decade", *_SUGGESTED_COLUMNS, "npmi")
    )
    candidates = substitutions.join(
        positive_collocations, ["decade", *_SUGGESTED_COLUMNS]
    ).withColumn("score", expr("npmi * cosine"))
    best_candidate = F.min(struct(-round_score("score"), *_SUGGESTED_COLUMNS, "score"))
    best_cols = (
        best_candidate[name].alias(name) for name in (*_SUGGESTED_COLUMNS, "score")
    )
    return candidates.groupBy(DECADE_PAIR_KEY).agg(
        count("*").cast("int").alias("n_candidates"), *best_cols
    )


def suggest_wording(
    pages: DataFrame,
    stopwords: DataFrame,
    counts: DataFrame,
    collocations: DataFrame,
    neighbours: DataFrame,
    alphabet: str = ENGLISH,
) -> DataFrame:
    """Return each occurrence on a dated page of a cleaned pair that is unseen in its decade and has a rewording.

    Pairs are deduplicated before scoring. The pages are then rescanned to locate the few pairs with a suggestion.
    """
    occurrences = clean_ngrams(
        explode_token_windows(tokenize_dated_pages(pages), "decade", "page_id"),
        stopwords,
        alphabet,
    )
    unseen_pairs = (
        occurrences.select(DECADE_PAIR_KEY)
        .distinct()
        .join(counts.filter("c12 > 0"), DECADE_PAIR_KEY, "left_anti")
    )
    suggestions = materialize(
        find_best_rewordings(unseen_pairs, collocations, materialize(neighbours))
    )
    with_suggestions = join_aggregate(occurrences, suggestions, DECADE_PAIR_KEY)
    return with_suggestions.select(
        "page_id", "position", *PAIR_KEY, "n_candidates", *_SUGGESTED_COLUMNS, "score"
    )
