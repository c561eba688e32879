"""Tests for ingestion, incremental merges, corrections and published tables."""

from datetime import UTC, datetime, timedelta

import pytest

from tests import sample
from tests.comparing import get_final_plan, collect_sorted_rows
from wordpairs.operators.parsing import parse_ngrams
from wordpairs.operators.selection import Thresholds
from wordpairs.plans.corrections import PublishedCollocations, YearlyCorpus
from wordpairs.plans.deliveries import PairCountStore, split_latest_day
from wordpairs.plans.intake import (
    validate_typed_corpus,
    load_lines,
    read_loaded_records,
    read_rejected_lines,
    store_clean_corpus,
)
from wordpairs.plans.publishing import WordIndex
from wordpairs.sources.tables import CORRECTIONS_SCHEMA

RECORDS_SCHEMA = "w1 string, w2 string, year int, occurrences bigint"


def make_timestamp(day: int) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC)


def test_every_line_is_either_loaded_or_quarantined(spark, frame, tmp_path):
    rows = [
        (1, "s", "a b\t0995\t07"),
        (1, "s", "a b\t0995\t07"),
        (2, "t", None),
        (3, "t", "a b\t1995\t-1"),
    ]
    load_lines(
        frame("record_id bigint, shard string, line string", rows), f"{tmp_path}/out"
    )
    assert (
        collect_sorted_rows(read_loaded_records(spark, f"{tmp_path}/out"))
        == [(1, "a", "b", 995, 7)] * 2
    )
    assert collect_sorted_rows(read_rejected_lines(spark, f"{tmp_path}/out")) == [
        (*rows[2], "null_line"),
        (*rows[3], "bad_count"),
    ]


def test_typed_corpus_validation_checks_schema_and_quarantines_invalid_rows(
    spark, frame, tmp_path
):
    delivery = frame(
        RECORDS_SCHEMA,
        [
            ("a", "b", 0, 0),
            (None, "b", 1995, 1),
            ("a", "b", -1, 1),
            ("a", "b", 1995, -1),
        ],
    )
    assert collect_sorted_rows(validate_typed_corpus(delivery, f"{tmp_path}/bad")) == [
        ("a", "b", 0, 0)
    ]
    reasons = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"), "reason")
    assert reasons == [("bad_count",), ("bad_year",), ("missing_value",)]
    with pytest.raises(ValueError, match="'w2': 'missing', 'year': 'string'"):
        validate_typed_corpus(frame("w1 string, year string, occurrences bigint"))


def test_store_clean_corpus_is_idempotent(frame, tmp_path):
    records = frame(
        RECORDS_SCHEMA,
        [
            ("a", "b", 1995, 2),
            ("a", "b", 1995, 3),
            ("a", "c", 2001, 0),
            ("the", "b", 1995, 9),
        ],
    )
    for _ in range(2):
        table = store_clean_corpus(
            records, frame("word string", ["the"]), f"{tmp_path}/table"
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", "b", 1995, 5, 1990),
        ("a", "c", 2001, 0, 2000),
    ]


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, frame, tmp_path
):
    store = PairCountStore(spark, f"{tmp_path}/counts")
    stopwords = frame("word string", ["the"])
    backlog = frame(
        "line string", ["a b\t1985\t1", "a b\t1995\t2", "a c\t1995\t3", "a d\t1995\t0"]
    )
    delivery = frame(
        "line string",
        [
            "a b\t1996\t5",
            "a b\t1996\t5",
            "a d\t1995\t0",
            "x y\t2001\t7",
            "the c\t1985\t9",
        ],
    )
    assert store.merge("backlog", backlog, stopwords)
    files_before = set(store.table.read().inputFiles())
    assert store.merge("monday", delivery, stopwords)
    assert not store.merge("monday", delivery, stopwords)
    assert not store.merge("backlog", backlog, stopwords)

    assert collect_sorted_rows(store.after("monday")) == [
        (1980, "a", "b", 1, 0, "untouched"),
        (1990, "a", "b", 12, 10, "updated"),
        (1990, "a", "c", 3, 0, "untouched"),
        (1990, "a", "d", 0, 0, "updated"),
        (2000, "x", "y", 7, 7, "inserted"),
    ]
    assert [
        "decade=1980" in path
        for path in files_before & set(store.table.read().inputFiles())
    ] == [True]


def test_split_latest_day_uses_utc_and_predicate_pushdown(
    spark, frame, configure, tmp_path
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.sql.maxMetadataStringLength": 500,
        }
    )
    timestamps = [
        make_timestamp(1),
        make_timestamp(14) - timedelta(microseconds=1),
        make_timestamp(14),
        make_timestamp(15) - timedelta(microseconds=1),
    ]
    frame(
        "record_id bigint, exported_at timestamp", enumerate(timestamps)
    ).write.parquet(f"{tmp_path}/lines")
    delivery_name, backlog, delivery = split_latest_day(
        spark.read.parquet(f"{tmp_path}/lines")
    )
    assert delivery_name == "2024-03-14"
    assert (
        collect_sorted_rows(backlog, "record_id"),
        collect_sorted_rows(delivery, "record_id"),
    ) == ([(0,), (1,)], [(2,), (3,)])
    assert (
        "GreaterThanOrEqual(exported_at"
        in get_final_plan(delivery).partition("PushedFilters")[2]
    )
    assert (
        "LessThan(exported_at" in get_final_plan(backlog).partition("PushedFilters")[2]
    )


def test_latest_correction_takes_precedence_across_runs_and_retries(
    spark, frame, tmp_path
):
    corpus = YearlyCorpus(spark, f"{tmp_path}/yearly")
    corpus.load(
        frame(
            RECORDS_SCHEMA,
            [("a", w2, 1995, 4) for w2 in ("kept", "kept", "same", "gone", "tied")],
        )
    )
    corrections = [
        (1, "a", "same", 1995, "set", 4, make_timestamp(5)),
        (2, "a", "gone", 1995, "delete", 99, make_timestamp(5)),
        (3, "a", "tied", 1995, "delete", None, make_timestamp(5)),
        (4, "a", "tied", 1995, "set", 0, make_timestamp(5)),
        (5, "a", "new", 2001, "set", 8, make_timestamp(5)),
        (6, "a", "never", 2001, "delete", None, make_timestamp(5)),
        (7, "a", "kept", 1995, "SET", 1, make_timestamp(9)),
        (8, "a", "kept", 1995, "set", -1, make_timestamp(9)),
        (9, "a", None, 1995, "set", 1, make_timestamp(9)),
        (10, "a", "kept", None, "set", 1, make_timestamp(9)),
    ]
    late_corrections = [
        (11, "a", "gone", 1995, "set", 1, make_timestamp(1)),
        (12, "a", "new", 2001, "set", 1, make_timestamp(1)),
    ]
    expected = [
        ("a", "kept", 1995, 8, False),
        ("a", "new", 2001, 8, True),
        ("a", "same", 1995, 4, True),
        ("a", "tied", 1995, 0, True),
    ]
    for batch_name, batch_rows in (
        ("first", corrections),
        ("first", corrections),
        ("second", corrections[:1] + late_corrections),
    ):
        assert corpus.correct(batch_name, frame(CORRECTIONS_SCHEMA, batch_rows)) == [
            1990,
            2000,
        ]
        assert collect_sorted_rows(corpus.read()) == expected
    reasons = collect_sorted_rows(corpus.quarantine.read(), "correction_id", "reason")
    assert reasons == [
        (7, "bad_change_type"),
        (8, "bad_count"),
        (9, "missing_word"),
        (10, "bad_year"),
    ]


def test_refresh_overwrites_corrected_decades_even_when_result_is_empty(
    spark, frame, tmp_path
):
    corpus = YearlyCorpus(spark, f"{tmp_path}/yearly")
    corpus.load(parse_ngrams(frame("line string", sample.LINES)))
    published = PublishedCollocations(
        f"{tmp_path}/out", frame("word string", sample.STOP_WORDS), Thresholds(0.5, 0.9)
    )
    published.publish(corpus)
    corrections = [
        (1, "cold", "tea", 2001, "delete", None, make_timestamp(1)),
        (2, "Hong", "Kong", 1997, "set", 10, make_timestamp(1)),
    ]
    changes = published.refresh(
        corpus, corpus.correct("monday", frame(CORRECTIONS_SCHEMA, corrections))
    )

    assert [row[:4] for row in collect_sorted_rows(changes)] == [
        (1990, "fast", "car", "gained"),
        (2000, "cold", "tea", "lost"),
    ]
    assert collect_sorted_rows(published.read(), "w1", "w2") == [
        ("fast", "car"),
        ("fast", "food"),
        ("red", "wine"),
    ]


def test_word_lookup_uses_partition_pruning(spark, frame, tmp_path):
    index = WordIndex(spark, f"{tmp_path}/index")
    index.publish(
        frame(
            "word string, decade int",
            [(f"w{i // 2}", 1990 + i % 2 * 10) for i in range(20)],
        )
    )
    assert collect_sorted_rows(index.lookup("w7")) == [("w7", 1990), ("w7", 2000)]
    assert collect_sorted_rows(index.lookup("unknown")) == []
    plan = get_final_plan(index.lookup("w7"))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,w7)" in plan
