"""Test the five pipeline stages on a corpus with data for each filter to remove."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import assert_true, expr, isnull, length, lit

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.test_tokens import ids_of, library
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    sort_rows,
    random_text,
)
from wordpairs.llm.queries import CASED_TOKENIZER

PASSAGE = random_text(1000, 60)
ITEM = random_text(1001, 25)
CLEAN_DOCS = {doc_id: random_text(doc_id, 40 + 7 * doc_id) for doc_id in range(60)}
# Low-quality documents are built by intentionally corrupting clean text.
LOW_QUALITY_DOCS = {
    doc_id: random_text(doc_id, 50).replace(" ", "### ") for doc_id in range(100, 130)
} | {130: "too short", 131: None}
DUPLICATE_DOCS = {200: CLEAN_DOCS[50], 201: replace_random_words(CLEAN_DOCS[50], 1, 2)}
SHARED_PASSAGE_DOCS = {
    doc_id: f"start{doc_id} {random_text(doc_id, 30)} x{doc_id} {PASSAGE} end{doc_id}"
    for doc_id in (300, 301)
}
CONTAMINATED_DOCS = {
    400: f"{random_text(400, 80)} {ITEM}",
    401: f"{ITEM.rsplit(' ', 6)[0]} {random_text(401, 80)}",
}
EXPECTED_DOCS = CLEAN_DOCS | {
    doc_id: text.replace(f"{PASSAGE} ", "")
    for doc_id, text in SHARED_PASSAGE_DOCS.items()
}


@pytest.fixture(scope="module")
def tables(frame, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = frame(
        DOCS_SCHEMA,
        (
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
    )
    docs_df.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS]
        if doc_id % 4
    ]
    frame("doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    frame(
        "item_id bigint, text string", [(0, ITEM), (1, random_text(1002, 30))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def decode_documents(pieces_df) -> dict[int, str]:
    token_ids_by_doc: dict[int, list[int]] = {}
    for doc_id, _, piece_bytes in collect_sorted_rows(
        pieces_df, "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece_bytes, "<u4").tolist()
        )
    return {
        doc_id: library(CASED_TOKENIZER).decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }


def test_packs_only_clean_text_and_removes_intermediate_outputs(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "shared_folder", lambda spark: str(tmp_path))
    assert decode_documents(corpus_pipeline.run(spark, tables)) == EXPECTED_DOCS
    assert [output.name for output in tmp_path.glob("*/*")] == ["packing"]


def test_resumed_run_skips_completed_stages_unless_input_changed(
    spark, frame, tables, tmp_path, monkeypatch
):
    tables = shutil.copytree(tables, f"{tmp_path}/tables")
    stage_names = [*dict(corpus_pipeline.STAGES)]
    calls = []

    def instrument_stage(name, stage):
        def wrapper(*args):
            calls.append(name)
            # Fail the first attempt at the fourth stage while its output is being written.
            return stage(*args).filter(
                isnull(assert_true(lit(calls != stage_names[:4]), "stopped"))
            )

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, tables, f"{tmp_path}/work")
    assert (
        decode_documents(corpus_pipeline.run(spark, tables, f"{tmp_path}/work"))
        == EXPECTED_DOCS
    )
    assert calls == stage_names[:4] + stage_names[3:]

    frame("item_id bigint, text string", [(2, CLEAN_DOCS[0])]).write.mode(
        "append"
    ).parquet(f"{tables}/benchmark.parquet")
    assert decode_documents(
        corpus_pipeline.run(spark, tables, f"{tmp_path}/work")
    ).keys() == EXPECTED_DOCS.keys() - {0}
    assert calls[6:] == stage_names[3:]


@pytest.mark.parametrize(
    ("n_chars", "after_cut"),
    [("n_chars", 300), ("tinyint(7)", None), ("array(7)", [7]), ("'seven'", "seven")],
)
def test_passage_removal_updates_n_chars_only_for_integer_types(
    spark, frame, tables, n_chars, after_cut
):
    docs_df = frame(
        DOCS_SCHEMA, [(1, f"{'x' * 300} {PASSAGE}"), (2, PASSAGE), (3, "uncut")]
    ).withColumn("n_chars", lit(7))
    docs_df = docs_df.withColumn("n_chars", expr(n_chars))
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, tables)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df) == [
        (1, "x" * 300, after_cut),
        collect_sorted_rows(docs_df)[2],
    ]


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    [
        ("quality_rules", 8),
        ("near_dedup", 13),
        ("substring_dedup", 10),
        ("decontamination", 17),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_columns(
    spark, tables, odd_docs, stage, n_kept
):
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, odd_docs, tables)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert (
        collect_sorted_rows(filtered_df.drop("doc_id", "text"))
        == collect_sorted_rows(odd_docs.drop("doc_id", "text"))[:n_kept]
    )


def test_packing_stage_packs_every_edge_case_row(spark, tables, odd_docs):
    pieces_df = corpus_pipeline.pack_sequences(spark, odd_docs, tables)
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    token_counts = [(doc_id, len(ids_of(text)) + 1) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, min(remaining, 1024))
        for doc_id, n_tokens in token_counts
        for remaining in range(n_tokens, 0, -1024)
    ]
    assert collect_sorted_rows(pieces_df, "doc_id", "length") == sort_rows(expected)


def test_every_stage_handles_empty_input(spark, tables, no_docs):
    assert [
        stage(spark, no_docs, tables).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
