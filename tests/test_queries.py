"""Validate catalog queries on the test tables against reference SQL, brute-force results or accuracy bounds."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import StopWordsRemover

from tests import brute_force
from tests.comparing import (
    assert_interchangeable_words_recall,
    approx_rows,
    connect_duckdb,
    query_main_corpus,
)
from tests.odd_tables import write_edge_case_tables
from wordpairs.learning.word_classes import mutual_information
from wordpairs.queries.catalog import QUERIES
from wordpairs.queries.sql import load_sql

PAIR_KEY = ["decade", "w1", "w2"]

# Minimum mutual information between adjacent word classes, in nats.
MIN_CLASS_INFORMATION = 0.9

# Accuracy is only meaningful with enough held-out rows.
MEDIUM_TABLE_QUERIES = {
    "classify_collocations",
    "cluster_pair_histories",
    "date_books",
    "approx_vocabulary_growth",
}

# Queries with their own handling of raw rows or boundary dates.
EDGE_CASE_QUERIES = """
    extract_collocations parse_bigram_lines load_stop_lists year_totals_from_text_files audit_line_fates
    audit_resent_records merge_new_delivery rescore_after_corrections pages_to_bigrams document_collocations
    case_folded_collocations any_script_collocations sliding_period_top_pairs multi_grain_top_pairs pool_corpora
    stop_word_impact stop_list_change_impact reviewed_pair_scores collocation_frequency_series
    collocation_concordance stream_intake_health stream_totals_without_resends count_pairs
    extract_hebrew_collocations stream_pair_counts gapped_collocations book_key_phrases predict_next_words
""".split()


def to_sorted_tuples(table: pd.DataFrame) -> list[tuple]:
    return sorted(table.itertuples(index=False, name=None))


def check_extract_with_builtin_stop_list(result, tables):
    stopwords = StopWordsRemover.loadDefaultStopWords("english")
    connection = connect_duckdb(tables)
    connection.register(
        "stop_lines", pd.DataFrame({"list_name": "eng", "line": stopwords})
    )
    assert to_sorted_tuples(result) == approx_rows(
        connection.sql(load_sql("extract_collocations")).fetchall()
    )


def check_significant_pairs(result, tables):
    scores = query_main_corpus(
        tables, "SELECT decade, w1, w2, c12, n, c1, c2, npmi FROM scores"
    )
    assert to_sorted_tuples(result) == approx_rows(
        brute_force.find_significant_pairs(to_sorted_tuples(scores)), 1e-6
    )


def check_word_centrality(result, tables):
    scores = query_main_corpus(tables, "SELECT decade, w1, w2, npmi FROM scores")
    assert to_sorted_tuples(result) == approx_rows(
        brute_force.compute_page_rank(to_sorted_tuples(scores)), 1e-12
    )


def check_language_eras(result, tables):
    counts = to_sorted_tuples(
        query_main_corpus(tables, "SELECT decade, w1, w2, c12 FROM counts")
    )
    collocations = to_sorted_tuples(
        query_main_corpus(tables, "SELECT decade, w1, w2 FROM collocations")
    )
    assert to_sorted_tuples(result) == approx_rows(
        brute_force.segment_language_eras(counts, collocations)
    )


def check_grow_phrases(result, tables):
    texts = query_main_corpus(tables, "SELECT text FROM dated_pages", "pages").text
    assert to_sorted_tuples(result) == brute_force.learn_phrases(
        texts, set(query_main_corpus(tables, "FROM stop").word)
    )
    assert result.n_words.max() > 2


def check_approx_interchangeable_words(result, tables):
    pairs = query_main_corpus(tables, "SELECT w1, w2 FROM counts WHERE c12 > 0")
    assert_interchangeable_words_recall(
        to_sorted_tuples(result),
        brute_force.find_interchangeable_words(to_sorted_tuples(pairs)),
    )


def check_approx_vocabulary_growth(result, tables):
    seen_words = set()
    seen_pairs = set()
    expected = []
    for decade, records in query_main_corpus(
        tables, "SELECT decade, w1, w2 FROM clean"
    ).groupby("decade"):
        decade_words = {*records.w1, *records.w2}
        decade_pairs = set(zip(records.w1, records.w2, strict=True))
        seen_words |= decade_words
        seen_pairs |= decade_pairs
        expected.append(
            (
                decade,
                len(records),
                len(decade_words),
                len(decade_pairs),
                len(seen_words),
                len(seen_pairs),
            )
        )
    assert [row[:2] for row in to_sorted_tuples(result)] == [
        row[:2] for row in expected
    ]
    assert to_sorted_tuples(result) == [
        pytest.approx(row, rel=0.05, abs=2) for row in expected
    ]


def check_approx_score_quantiles(result, tables):
    scores = (
        query_main_corpus(tables, "SELECT decade, npmi FROM scores")
        .groupby("decade")
        .npmi.apply(np.sort)
    )
    assert len(result) == 7 * len(scores)
    for decade, percent, n_scores, npmi in to_sorted_tuples(result):
        n_below, n_at_or_below = np.searchsorted(
            scores[decade], [npmi - 1e-9, npmi + 1e-9]
        )
        rank_tolerance = 1 + n_scores / 1000
        assert n_scores == len(scores[decade]) and n_at_or_below > n_below
        assert (
            n_below + 1 - rank_tolerance
            <= n_scores * percent / 100
            <= n_at_or_below + rank_tolerance
        )


def check_approx_frequent_pairs(result, tables):
    exact_counts = query_main_corpus(
        tables, "SELECT decade, w1, w2, c12, n FROM totals WHERE n > 0"
    )
    reported = result.merge(exact_counts, on=[*PAIR_KEY, "n"], validate="1:1")
    assert len(reported) == len(result)
    assert (reported.c12 * 1000 >= reported.n).sum() == (
        exact_counts.c12 * 1000 >= exact_counts.n
    ).sum()
    assert (reported.c12 * 2000 >= reported.n).all()
    assert ((reported.c12 - reported.estimate).abs() * 2000 <= reported.n).all()


def check_review_sample(result, tables):
    candidates = query_main_corpus(
        tables,
        """SELECT decade, w1, w2, CASE WHEN round(npmi, 9) < 0.7 THEN 'low' WHEN round(npmi, 9) < 0.9 THEN 'middle'
           ELSE 'high' END AS band FROM collocations ANTI JOIN pair_reviews USING (decade, w1, w2)""",
    )
    stratum_sizes = Counter(zip(candidates.decade, candidates.band, strict=True))
    expected_draws = [
        (*stratum, draw + 1, size)
        for stratum, size in stratum_sizes.items()
        for draw in range(min(5, size))
    ]
    assert to_sorted_tuples(
        result[["decade", "band", "draw", "n_candidates"]]
    ) == sorted(expected_draws)
    assert len(result.merge(candidates, validate="1:1")) == len(result)


def check_classify_collocations(result, tables):
    expected_splits = query_main_corpus(
        tables,
        """SELECT decade, w1, w2, verdict,
             CASE WHEN verdict IS NULL THEN 'unlabelled' WHEN first_id % 5 = 0 THEN 'test' ELSE 'train' END
           FROM collocations LEFT JOIN verdicts USING (decade, w1, w2)
           LEFT JOIN (SELECT w1, w2, min(review_id) AS first_id FROM pair_reviews GROUP BY ALL) USING (w1, w2)""",
        "verdicts",
    )
    assert to_sorted_tuples(result.drop(columns="p_good")) == to_sorted_tuples(
        expected_splits
    )
    assert result.p_good.between(0, 1).all()
    held_out = result[result.role == "test"]
    positive_scores, negative_scores = (
        held_out.p_good[held_out.verdict == verdict].to_numpy()
        for verdict in ("GOOD", "BAD")
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.75


def check_date_books(result, tables):
    known_pairs = set(
        to_sorted_tuples(
            query_main_corpus(tables, "SELECT w1, w2 FROM counts WHERE c12 > 0")
        )
    )
    books = connect_duckdb(tables).sql(
        """SELECT book_id, coalesce(min(year // 10 * 10) FILTER (year BETWEEN 0 AND 9999), -1), list(coalesce(text, ''))
           FROM book_pages GROUP BY ALL"""
    )
    expected = [
        (
            book_id,
            len(
                known_pairs
                & {pair for text in texts for pair in brute_force.extract_bigrams(text)}
            ),
            decade,
        )
        for book_id, decade, texts in books.fetchall()
    ]
    assert to_sorted_tuples(
        result[["book_id", "n_known", "catalog_decade"]].fillna(-1)
    ) == sorted(expected)
    assert (result.predicted_decade.isna() == (result.n_known == 0)).all()
    eval_books = result[(result.n_known >= 30) & result.catalog_decade.notna()]
    assert len(eval_books) >= 20
    assert (
        (eval_books.predicted_decade - eval_books.catalog_decade).abs() <= 10
    ).mean() >= 0.9


def check_cluster_pair_histories(result, tables):
    shares = query_main_corpus(
        tables,
        """SELECT w1, w2, c12 / n AS share, min(decade) OVER life AS born,
             5 * (decade - born) // (max(decade) OVER life - born + 10) AS phase
           FROM totals WHERE c12 > 0 WINDOW life AS (PARTITION BY w1, w2) QUALIFY count(*) OVER life >= 5""",
    ).pivot_table("share", ["w1", "w2"], "phase", "sum", fill_value=0)
    result = result.set_index(["w1", "w2"]).sort_index()
    profiles = np.stack(result.profile)
    clusters = result.cluster.to_numpy()
    assert result.index.equals(shares.index)
    np.testing.assert_allclose(
        profiles, shares.div(shares.sum(axis=1), axis=0), atol=1e-12
    )
    assert set(clusters) == set(range(6))
    centroids = np.stack(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((profiles - centroids[clusters]) ** 2).sum() <= 0.4 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def check_word_vectors(result, tables):
    scores = query_main_corpus(tables, "SELECT w1, w2, npmi FROM scores WHERE npmi > 0")
    pivoted_scores = scores.pivot_table("npmi", "w1", "w2", "sum", fill_value=0)
    result = result.sort_values("word")
    matrix = pivoted_scores.to_numpy()
    vectors = np.stack(result.vector)
    assert list(result.word) == list(pivoted_scores.index)
    assert list(result.n_contexts) == list((matrix > 0).sum(axis=1))
    basis = np.linalg.lstsq(matrix, vectors)[0]
    np.testing.assert_allclose(matrix @ basis, vectors, atol=1e-9)
    np.testing.assert_allclose(basis.T @ basis, np.eye(16), atol=1e-9)
    assert (vectors**2).sum() >= 0.95 * (
        np.linalg.svd(matrix, compute_uv=False)[:16] ** 2
    ).sum()


def check_aligned_decade_vectors(result, tables):
    context_counts = query_main_corpus(
        tables, "SELECT word, decade, count(*) FROM contexts GROUP BY ALL"
    )
    assert to_sorted_tuples(
        result[["word", "decade", "n_contexts"]]
    ) == to_sorted_tuples(context_counts)
    assert np.isfinite(np.stack(result.vector)).all()
    for _, trajectory in result.sort_values("decade").groupby("word"):
        np.testing.assert_array_equal(
            trajectory.previous_decade, trajectory.decade.shift()
        )
        np.testing.assert_allclose(
            trajectory.path_length, trajectory.step.fillna(0).cumsum()
        )
    with_exact_drift = result.merge(
        connect_duckdb(tables).sql(load_sql("word_context_drift")).df(),
        on=["word", "decade"],
    )
    assert with_exact_drift.cosine.corr(1 - with_exact_drift.step) > 0.7


def check_word_classes(result, tables):
    pairs = query_main_corpus(tables, "SELECT w1, w2, c12 FROM counts WHERE c12 > 0")
    class_by_word = dict(zip(result.word, result.word_class, strict=True))
    assert sorted(result.word) == sorted({*pairs.w1, *pairs.w2})
    class_pair_counts = Counter()
    for w1, w2, count in to_sorted_tuples(pairs):
        class_pair_counts[class_by_word[w1], class_by_word[w2]] += count
    scores = brute_force.compute_npmi(class_pair_counts)
    total = class_pair_counts.total()
    mutual_info = sum(
        count / total * scores[key] * np.log(total / count)
        for key, count in class_pair_counts.items()
    )
    random_class_by_word = dict(
        zip(
            np.random.default_rng(0).permutation(result.word),
            result.word_class,
            strict=True,
        )
    )
    baseline_counts = (
        pairs.groupby(
            [pairs.w1.map(random_class_by_word), pairs.w2.map(random_class_by_word)]
        )
        .c12.sum()
        .unstack(fill_value=0)
    )
    assert (
        mutual_info
        >= MIN_CLASS_INFORMATION
        > mutual_information(baseline_counts.to_numpy(float))
    )
    for word_class, patterns in result.groupby("word_class").patterns.first().items():
        top_patterns = sorted(
            (-score, class2)
            for (class1, class2), score in scores.items()
            if class1 == word_class
        )[:3]
        assert [
            (-pattern["npmi"], pattern["next_class"]) for pattern in patterns
        ] == approx_rows(top_patterns)


def check_word_class_patterns(result, tables):
    class_pair_counts = {
        (class1, class2): count
        for class1, class2, count in to_sorted_tuples(
            result[["class1", "class2", "c12"]]
        )
    }
    assert (
        sum(class_pair_counts.values())
        == query_main_corpus(tables, "FROM counts").c12.sum()
    )
    expected = [
        (*class_pair, score)
        for class_pair, score in brute_force.compute_npmi(class_pair_counts).items()
    ]
    assert to_sorted_tuples(result[["class1", "class2", "npmi"]]) == approx_rows(
        expected
    )


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in globals().items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def outcomes(request, spark, small_tables, medium_tables, tmp_path_factory):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    edge_case_tables = write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), like=small_tables
    )
    table_dirs = {
        "small": small_tables,
        "medium": medium_tables,
        "odd": edge_case_tables,
    }

    def run_query(name, data):
        return QUERIES[name](spark, table_dirs[data]).toArrow(), table_dirs[data]

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "data"),
    [(name, "medium" if name in MEDIUM_TABLE_QUERIES else "small") for name in CHECKS],
)
def test_query_result_passes_validation(outcomes, name, data):
    result, tables = outcomes[name, data].result()
    assert result.num_rows > 0
    CHECKS[name](result.to_pandas(), tables)
