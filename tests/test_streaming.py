"""Tests for how streaming jobs handle crashes, replayed batches and late data."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial
from itertools import product
from pathlib import Path
from string import ascii_lowercase

import pytest

from tests import sample
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.operators.novelty import probably_among
from wordpairs.operators.selection import Thresholds
from wordpairs.session import ROCKSDB_STATE_SETTINGS
from wordpairs.sources.stored_table import StoredTable
from wordpairs.sources.tables import CORRECTIONS_SCHEMA, LINES_SCHEMA, PAGES_SCHEMA
from wordpairs.streaming import corpus
from wordpairs.streaming.corrections import maintain_latest_corrections
from wordpairs.streaming.feeds import read_feed, replay_as_feed
from wordpairs.streaming.job import StreamJob
from wordpairs.streaming.pages import maintain_match_counts


def make_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def make_raw_records(*texts: str | None, first_id: int = 0) -> list[tuple]:
    return [
        (record_id, "shard", make_timestamp(1), text)
        for record_id, text in enumerate(texts, first_id)
    ]


@pytest.fixture
def job(spark, tmp_path: Path) -> StreamJob:
    return StreamJob(spark, f"{tmp_path}/job")


@pytest.fixture
def arrive(spark, frame, tmp_path: Path) -> Callable:
    """Provide a function that appends one file to the feed and returns the feed as a streaming DataFrame."""

    def append_file(schema: str, rows: list[tuple]):
        frame(schema, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        return read_feed(spark, f"{tmp_path}/feed", schema, files_per_batch=1)

    return append_file


@pytest.fixture
def stopwords(frame):
    return frame("word string", sample.STOP_WORDS)


def stop(run_job: Callable, moment: str = "after", table: str = "") -> None:
    """Run a job and crash it just before or after a table commit, so that Spark replays the batch on restart."""
    original_commit = StoredTable._commit

    def failing_commit(stored_table, *args, **kwargs):
        should_fail = stored_table.path.endswith(table)
        if moment == "after" or not should_fail:
            original_commit(stored_table, *args, **kwargs)
        if should_fail:
            raise ConnectionError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(StoredTable, "_commit", failing_commit)
        run_job()


@pytest.mark.parametrize("moment", ["before", "after"])
def test_pair_counts_apply_each_batch_exactly_once(job, arrive, stopwords, moment):
    lines = arrive(
        LINES_SCHEMA,
        make_raw_records(
            "x y\t1995\t1", "x y\t1995\t1", "the y\t1995\t1", "broken", None
        ),
    )
    stop(lambda: corpus.maintain_pair_counts(job, lines, stopwords), moment, "counts")
    lines = arrive(LINES_SCHEMA, make_raw_records("x y\t1990\t10", "x z\t1520\t0"))
    counts = corpus.maintain_pair_counts(job, lines, stopwords)

    assert collect_sorted_rows(counts.read()) == [
        (1520, "x", "z", 0, 1),
        (1990, "x", "y", 12, 3),
    ]
    quarantined = job.table("quarantine").read()
    assert collect_sorted_rows(quarantined, "record_id", "reason") == [
        (3, "few_fields"),
        (4, "null_line"),
    ]


def test_pair_counts_write_batch_deltas_with_logarithmic_write_amplification(
    spark, job, stopwords
):
    word_expr = "translate(md5(string(id % 9000)), '0123456789', 'ghijklmnop')"
    line_expr = f"concat({word_expr}, ' x\\t', 1500 + id % 500, '\\t2') AS line"
    source_df = spark.range(32 * 300, numPartitions=1).selectExpr(
        "id AS record_id", line_expr
    )
    counts = corpus.maintain_pair_counts(
        job, replay_as_feed(source_df, f"{job.folder}/feed", min_batches=32), stopwords
    )

    assert collect_sorted_rows(counts.read().groupBy("c12", "n_records").count()) == [
        (2, 1, 8400),
        (4, 2, 600),
    ]
    rows_per_write = [
        n_rows
        for (n_rows,) in collect_sorted_rows(
            spark.read.parquet(counts.log.path).groupBy("_write").count(), "count"
        )
    ]
    # Rewriting the table for every batch would write each pair sixteen times.
    assert rows_per_write[:32] == [300] * 32 and sum(rows_per_write) <= 4 * 32 * 300
    assert len(counts.log.live_writes()) <= 6


def test_top_collocations_evict_outranked_pair_and_preserve_other_decades(
    job, arrive, stopwords
):
    def run_job():
        return collect_sorted_rows(
            corpus.maintain_top_collocations(
                job, lines, stopwords, Thresholds(0.5, 0.2), k=1
            ).read()
        )

    lines = arrive(LINES_SCHEMA, make_raw_records(*sample.LINES))
    stop(run_job)
    lines = arrive(
        LINES_SCHEMA, make_raw_records("Hong Kong\t1997\t1", "Hong Li\t1997\t1")
    )
    assert run_job() == approx_rows(
        [(1990, 1, "Hong", "Kong", 0.926817), (2000, 1, "cold", "tea", -0.261860)], 1e-6
    )


def test_single_decade_batch_rewrites_only_its_partition_without_state_store(
    job, arrive, stopwords
):
    def ingest_and_list_files(*texts: str) -> set[str]:
        corpus.maintain_top_collocations(
            job,
            arrive(LINES_SCHEMA, make_raw_records(*texts)),
            stopwords,
            Thresholds(0.5, 0.2),
        )
        return set(job.table("counts").read().inputFiles())

    before = ingest_and_list_files(*sample.LINES)
    after = ingest_and_list_files("Hong Li\t1997\t1")
    assert before != after and all("decade=1990" in path for path in before ^ after)
    assert ingest_and_list_files("nothing clean") == after
    assert not list(Path(job.folder).glob("progress/*/state"))


def test_top_collocations_write_batch_deltas_and_recover_from_crash_before_compaction(
    job, arrive, stopwords
):
    def run_job():
        return collect_sorted_rows(
            corpus.maintain_top_collocations(
                job, lines, stopwords, Thresholds(0.5, 0.2), k=1
            ).read()
        )

    for texts in (
        sample.LINES,
        ["Hong Li\t1997\t0"],
        ["Hong Li\t1998\t0"],
        ["Hong Li\t1997\t1"],
    ):
        lines = arrive(LINES_SCHEMA, make_raw_records(*texts))
    run_job()
    lines = arrive(LINES_SCHEMA, make_raw_records("Hong Kong\t1997\t1"))
    stop(run_job, table="top")
    assert run_job() == approx_rows(
        [(1990, 1, "Hong", "Kong", 0.926817), (2000, 1, "cold", "tea", -0.261860)], 1e-6
    )
    counts = job.table("counts")
    rows_per_write = collect_sorted_rows(
        job.spark.read.parquet(counts.path).groupBy("_write").count()
    )
    # Compaction merges the four small writes into two rows, one per pair, and leaves the initial write untouched.
    assert [n_rows for _, n_rows in rows_per_write] == [18, 1, 1, 1, 1, 2] and len(
        counts.live_writes()
    ) == 2


def test_uses_rocksdb_state_store_with_default_session_config(
    spark, job, arrive, stopwords, configure
):
    configure(ROCKSDB_STATE_SETTINGS)
    for key in ROCKSDB_STATE_SETTINGS:
        spark.conf.unset(key)
    corpus.maintain_intake_metrics(
        job, arrive(LINES_SCHEMA, make_raw_records("x y\t1995\t1")), stopwords
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(f"{job.folder}/progress/health/offsets/0").read_text()
    )
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [None, None]


def test_deduplicates_redelivered_records_after_restart(job, arrive):
    lines = arrive(
        LINES_SCHEMA, make_raw_records("x y\t1995\t1", "the 1\t1995\t10", "broken") * 2
    )
    stop(lambda: corpus.maintain_distinct_records(job, lines))
    duplicate = (0, "other", make_timestamp(14), "x y\t1995\t1")
    lines = arrive(
        LINES_SCHEMA,
        [duplicate, *make_raw_records("x y\t1995\t1", "x y\t2001\t5", first_id=1)],
    )

    assert collect_sorted_rows(corpus.maintain_distinct_records(job, lines).read()) == [
        (1995, 3, 12),
        (2001, 1, 5),
    ]
    assert collect_sorted_rows(job.table("records").read(), "record_id", "w1") == [
        (0, "x"),
        (1, "the"),
        (1, "x"),
        (2, "x"),
    ]


def test_record_compaction_preserves_totals_after_crash(job, arrive):
    for i in range(4):
        lines = arrive(
            LINES_SCHEMA,
            make_raw_records("x y\t1995\t1")
            + make_raw_records("x y\t1995\t10", first_id=1 + i),
        )
    original_compact = StoredTable.compact

    def fail_after_compaction(table, *args):
        n_writes = len(table.live_writes())
        original_compact(table, *args)
        if table.path.endswith("records") and len(table.live_writes()) < n_writes:
            raise ConnectionError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setattr(StoredTable, "compact", fail_after_compaction)
        corpus.maintain_distinct_records(job, lines)
    totals = corpus.maintain_distinct_records(
        job, arrive(LINES_SCHEMA, make_raw_records("x y\t1995\t1", "x y\t1995\t100"))
    )
    assert collect_sorted_rows(totals.read()) == [(1995, 6, 141)]
    assert (
        job.table("records").read().count(),
        len(job.table("records").live_writes()),
    ) == (6, 2)


def test_very_late_rows_update_their_hourly_utc_window(
    job, arrive, stopwords, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    arrive(
        LINES_SCHEMA,
        [
            (1, "s", make_timestamp(1, 3, 0), "x y\t1995\t1"),
            (2, "s", make_timestamp(14), None),
        ],
    )
    lines = arrive(
        LINES_SCHEMA,
        [
            (3, "s", make_timestamp(1, 3, 59), "the y\t1995\t1"),
            (3, "s", make_timestamp(1, 3, 59), "x\t1995\t1"),
        ],
    )
    hourly_metrics = (
        corpus.maintain_intake_metrics(job, lines, stopwords)
        .read()
        .toArrow()
        .sort_by("hour_start")
        .to_pylist()
    )
    assert [tuple(row.values()) for row in hourly_metrics] == [
        (make_timestamp(1, 3), 3, 1, 1, 1),
        (make_timestamp(14), 1, 1, 0, 0),
    ]


def test_only_new_or_changed_attestations_are_written(job, arrive, stopwords):
    second_words = ("older", "later", "same", "lower")
    lines = arrive(
        LINES_SCHEMA,
        make_raw_records(*(f"x {w2}\t1900\t1" for w2 in second_words), first_id=10),
    )
    stop(lambda: corpus.maintain_first_attestations(job, lines, stopwords))
    new_records = make_raw_records(
        "x older\t1800\t1",
        "x later\t2000\t1",
        "x same\t1900\t1",
        "x same\t1700\t0",
        first_id=20,
    )
    table = corpus.maintain_first_attestations(
        job,
        arrive(LINES_SCHEMA, new_records + make_raw_records("x lower\t1900\t1")),
        stopwords,
    )

    changed_rows = [
        ("x", "later", 1900, 2000, 11),
        ("x", "lower", 1900, 1900, 0),
        ("x", "older", 1800, 1900, 20),
    ]
    assert collect_sorted_rows(table.log.read_last_change()) == changed_rows
    assert collect_sorted_rows(table.read()) == [
        *changed_rows,
        ("x", "same", 1900, 1900, 12),
    ]


@pytest.mark.parametrize(("max_words", "moved"), [(10**6, [100]), (1, range(101, 677))])
def test_attestations_prefilter_by_batch_pairs_and_stay_exact_despite_false_positives(
    job, arrive, stopwords, monkeypatch, max_words, moved
):
    def spy_probably_among(*args):
        filtered_df = probably_among(*args, max_words)
        row_counts.append(filtered_df.count())
        return filtered_df

    row_counts = []
    second_words = [
        f"q{first}{second}" for first, second in product(ascii_lowercase, repeat=2)
    ]
    monkeypatch.setattr(corpus, "probably_among", spy_probably_among)
    arrive(LINES_SCHEMA, make_raw_records(*(f"x {w2}\t1900\t1" for w2 in second_words)))
    lines = arrive(
        LINES_SCHEMA,
        make_raw_records(*(f"x {w2}\t1800\t1" for w2 in second_words[:100])),
    )
    table = corpus.maintain_first_attestations(job, lines, stopwords)

    assert row_counts[-1] in moved and table.log.read_last_change().count() == 100
    assert collect_sorted_rows(
        table.read().groupBy("first_year", "last_year").count()
    ) == [(1800, 1900, 100), (1900, 1900, 576)]


def test_stale_correction_does_not_restore_deleted_key(job, arrive):
    feed = arrive(
        CORRECTIONS_SCHEMA,
        [
            (1, "a", "b", 1995, "delete", 3, make_timestamp(5)),
            (2, "a", "c", 1995, "set", 3, make_timestamp(5)),
        ],
    )
    stop(lambda: maintain_latest_corrections(job, feed))
    late_rows = [
        (3, "a", "b", 1995, "set", 9, make_timestamp(1)),
        (4, "a", "c", 1995, "set", 7, make_timestamp(5)),
    ]
    invalid_rows = [(5, "a", "c", 1995, "hold", 1, make_timestamp(9))]
    table = maintain_latest_corrections(
        job, arrive(CORRECTIONS_SCHEMA, late_rows + invalid_rows)
    )
    assert collect_sorted_rows(
        table.read(), "correction_id", "change_type", "occurrences"
    ) == [(1, "delete", None), (4, "set", 7)]


def test_match_counts_accumulate_across_batches(job, arrive, frame):
    collocations = frame(
        "decade int, w1 string, w2 string",
        [(1990, "ha", "ha"), (1990, "never", "seen")],
    )
    pages = arrive(
        PAGES_SCHEMA,
        [
            (1, 1, 1, 1995, make_timestamp(5), "ha ha ha"),
            (2, 1, 2, 1985, make_timestamp(9), "ha ha"),
        ],
    )
    stop(lambda: maintain_match_counts(job, pages, collocations))
    pages = arrive(
        PAGES_SCHEMA,
        [
            (3, 1, 1, 1999, make_timestamp(2), "ha\nha, ha"),
            (4, 1, 2, None, make_timestamp(9), "ha ha"),
        ],
    )
    match_counts = (
        maintain_match_counts(job, pages, collocations).read().toArrow().to_pylist()
    )
    assert [tuple(row.values()) for row in match_counts] == [
        (1990, "ha", "ha", 3, 2, make_timestamp(2), make_timestamp(5))
    ]


def test_match_counts_exclude_bloom_filter_false_positives(
    job, arrive, frame, monkeypatch
):
    monkeypatch.setattr(
        "wordpairs.streaming.pages.probably_among", partial(probably_among, max_words=1)
    )
    collocations = frame(
        "decade int, w1 string, w2 string",
        [(1990, "aa", "ab"), (1990, "never", "seen")],
    )
    text = " ".join(map("".join, product(ascii_lowercase, repeat=2)))
    match_counts = maintain_match_counts(
        job,
        arrive(PAGES_SCHEMA, [(1, 1, 1, 1995, make_timestamp(5), text)]),
        collocations,
    )
    assert collect_sorted_rows(match_counts.read(), "w1", "w2", "n_hits") == [
        ("aa", "ab", 1)
    ]


@pytest.mark.parametrize(("max_batch_rows", "n_batches"), [(1000, 3), (10, 10)])
def test_backfill_runs_in_multiple_batches_of_bounded_size(
    spark, job, tmp_path, max_batch_rows, n_batches
):
    table = job.table("rows")
    job.run(
        replay_as_feed(
            spark.range(100), f"{tmp_path}/feed", max_batch_rows=max_batch_rows
        ),
        "rows",
        table.append,
    )
    assert len(table.live_writes()) == n_batches
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(100)]
