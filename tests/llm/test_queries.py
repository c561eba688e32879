"""Run every query on the test tables and validate it against SQL, a reference implementation or held-out labels."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_matches_sql, approx_rows, collect_sorted_rows
from tests.llm.test_byte_bpe import library
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_language_models import (
    ReferencePpm,
    approx_score_rows,
    reference_unigram_scores,
)
from tests.llm.test_tokens import ids_of
from tests.llm.test_url_filter import reference_verdicts
from tests.llm.texts import split_on_whitespace
from wordpairs.llm import expected_sql, queries


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 0


@pytest.fixture(scope="module")
def documents(small_tables) -> list[tuple]:
    return sorted(
        table(small_tables, "documents")[["doc_id", "text"]].itertuples(
            index=False, name=None
        )
    )


def test_language_model_scores(spark, small_tables, documents):
    rows = collect_sorted_rows(queries.language_model_scores(spark, small_tables))
    baseline = reference_unigram_scores(
        documents, lambda doc_id: not is_held_out(doc_id, 10)
    )
    assert [(row[0], *row[2:6]) for row in rows] == approx_score_rows(baseline)
    model = ReferencePpm(
        (text for doc_id, text in documents if not is_held_out(doc_id, 10)), order=4
    )
    expected = [
        (doc_id, is_held_out(doc_id, 10), model.score(text))
        for doc_id, text in documents
    ]
    assert [(*row[:2], row[6]) for row in rows] == approx_score_rows(expected)


def test_repeated_passage_removal(spark, small_tables):
    result = queries.repeated_passage_removal(spark, small_tables).toArrow()
    assert_matches_sql(result, expected_sql.REPEATED_PASSAGE_REMOVAL_SQL, small_tables)


def test_benchmark_contamination(spark, medium_tables):
    items_pdf = table(medium_tables, "benchmark").sort_values("item_id")
    docs_pdf = table(medium_tables, "documents")
    exact_matches = [
        [item.item_id for item in items_pdf.itertuples() if item.text in text]
        for text in docs_pdf.text
    ]
    expected = sorted(
        (doc_id, bool(item_ids), item_ids)
        for doc_id, item_ids in zip(docs_pdf.doc_id, exact_matches, strict=True)
    )
    report_df = queries.benchmark_contamination(spark, medium_tables)
    assert (
        any(exact_matches)
        and collect_sorted_rows(report_df, "doc_id", "contaminated", "item_ids")
        == expected
    )

    item_words = [
        (item_id, split_on_whitespace(text))
        for item_id, text in zip(items_pdf.item_id, items_pdf.text, strict=True)
    ]
    item_splits = [
        (item_id, words, len(words) - len(words) // 4) for item_id, words in item_words
    ]
    qa_items = [
        (item_id, " ".join(words[:split]), " ".join(words[split:]))
        for item_id, words, split in item_splits
    ]
    expected_scores_pdf = (
        pd.DataFrame(
            reference_leaks(zip(docs_pdf.doc_id, docs_pdf.text, strict=True), qa_items)
        )
        .groupby(0)[[3, 4, 5]]
        .max()
    )
    actual_scores = collect_sorted_rows(
        report_df.where("score > 0"),
        "doc_id",
        "question_overlap",
        "answer_overlap",
        "score",
    )
    assert actual_scores == approx_rows(expected_scores_pdf.itertuples(name=None))


def test_token_counts(spark, small_tables, documents):
    sizes = [
        (doc_id, len(text.encode()), len(ids_of(text))) for doc_id, text in documents
    ]
    assert collect_sorted_rows(queries.token_counts(spark, small_tables)) == [
        (*size, size[2] > 1024) for size in sizes
    ]


def test_token_file_index(spark, small_tables, documents):
    expected, start = [], 0
    for doc_id, text in documents:
        token_ids = [*ids_of(text, queries.FOLDED_TOKENIZER), 2]
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert (
        collect_sorted_rows(queries.token_file_index(spark, small_tables)) == expected
    )


def test_near_duplicates(spark, medium_tables):
    result = queries.near_duplicates(spark, medium_tables).toArrow()
    assert_matches_sql(result, expected_sql.NEAR_DUPLICATES_SQL, medium_tables)


def test_toxicity_scores(spark, large_tables):
    scored_pdf = (
        queries.toxicity_scores(spark, large_tables)
        .toPandas()
        .merge(table(large_tables, "documents"))
    )
    assert scored_pdf.held_out.tolist() == [
        is_held_out(doc_id, 5) for doc_id in scored_pdf.doc_id
    ]
    assert pd.crosstab(scored_pdf.language, scored_pdf.lang).max(
        axis=1
    ).sum() >= 0.9 * len(scored_pdf)
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(table(large_tables, "labels"))
    true_positives = (held_out_pdf.predicted & held_out_pdf.toxic).sum()
    assert (
        2 * true_positives / (held_out_pdf.predicted.sum() + held_out_pdf.toxic.sum())
        >= 0.9
    )


def test_packed_pieces(spark, small_tables, documents):
    pieces_pdf = (
        queries.packed_pieces(spark, small_tables)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    token_ids_by_doc = {doc_id: [*ids_of(text), 2] for doc_id, text in documents}
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert all(
        checksum(token_ids_by_doc[row.doc_id][row.start :][: row.length])
        == row.ids_crc32
        for row in pieces_pdf.itertuples()
    )
    end_offsets = pieces_pdf.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == pieces_pdf.offset + pieces_pdf.length
    ).all() and end_offsets.max() == 1024
    assert pieces_pdf.sequence_id.nunique() <= 1.015 * pieces_pdf.length.sum() / 1024


def test_url_verdicts(spark, large_tables):
    pages_pdf = table(large_tables, "pages")
    assert not pages_pdf.html.str.contains("canonical|http-equiv").any()
    verdicts = collect_sorted_rows(
        queries.url_verdicts(spark, large_tables),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert verdicts == reference_verdicts(
        dict(zip(pages_pdf.page_id, pages_pdf.url, strict=True))
    )


def test_quality_verdicts(spark, medium_tables):
    result = queries.quality_verdicts(spark, medium_tables).toArrow()
    assert_matches_sql(
        result.drop_columns(["kept", "rule"]),
        expected_sql.BASE_QUALITY_COUNTS_SQL,
        medium_tables,
    )
    verdicts_pdf = result.to_pandas().merge(table(medium_tables, "labels"))
    assert (
        verdicts_pdf.kept == (verdicts_pdf.quality == 1) & ~verdicts_pdf.base_failed
    ).mean() >= 0.99


def test_bpe_round_trip(spark, small_tables, documents):
    expected = []
    for doc_id, text in documents:
        token_ids = library().encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_rows(queries.bpe_round_trip(spark, small_tables)) == expected


def test_filter_interactions(spark, medium_tables):
    result = queries.filter_interactions(spark, medium_tables).toArrow()
    assert_matches_sql(result, expected_sql.FILTER_INTERACTIONS_SQL, medium_tables)


def test_phrase_collocations(spark, large_tables):
    result = queries.phrase_collocations(spark, large_tables).toArrow()
    assert_matches_sql(result, expected_sql.PHRASE_COLLOCATIONS_SQL, large_tables)
