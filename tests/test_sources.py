"""Tests for corpus files, stop lists, stage output directories and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparing import read_output_lines, collect_sorted_rows
from wordpairs.sources import scratch
from wordpairs.sources.corpus import (
    scan_sequencefile,
    scan_text,
    write_sequencefile,
    write_text,
)
from wordpairs.sources.filesystem import exists
from wordpairs.sources.scratch import materialize, release, scratch_scope, shared_folder
from wordpairs.sources.stage_text import (
    COUNTS_C1,
    COUNTS_N,
    SCORES,
    read_stage_text,
    write_stage_text,
)
from wordpairs.sources.stop_lists import (
    load_named_lists,
    load_stopwords,
    create_stopwords,
    write_named_lists,
)


def write_completed_folder(folder: Path, text: str) -> str:
    (folder / "part-00000").write_text(text)
    (folder / "_SUCCESS").touch()
    return str(folder)


def test_sequencefile_round_trip_preserves_lines(spark, frame, tmp_path):
    texts = [
        "x" * 20_000,
        "short",
        "",
        "שלום 😀\t1\t2",
        "two\nlines",
        "nul\x00",
        "short",
    ]
    write_sequencefile(
        frame("record_id bigint, line string", enumerate([*texts, None])),
        f"{tmp_path}/corpus",
    )
    assert b"LongWritable" in (tmp_path / "corpus/part-00000").read_bytes()[:100]
    assert [
        line
        for (line,) in collect_sorted_rows(
            scan_sequencefile(spark, f"{tmp_path}/corpus")
        )
    ] == sorted(texts)


def test_text_files_split_on_line_endings_regardless_of_quotes(spark, frame, tmp_path):
    write_text(
        frame("line string", ['"a b\t1\t2', "c\\ d", "e\rf\ng", None]),
        f"{tmp_path}/corpus",
    )
    lines = scan_text(spark, f"{tmp_path}/corpus")
    assert [line for (line,) in collect_sorted_rows(lines)] == [
        '"a b\t1\t2',
        "c\\ d",
        "e",
        "f",
        "g",
    ]


def test_stop_list_entries_are_trimmed_but_not_otherwise_changed(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_bytes(
        "\tthe \nthe\r\nThe\n\n  \nof course\nso\u00a0\n\x01a\x00".encode()
    )
    words = load_stopwords(spark, str(path))
    assert [word for (word,) in collect_sorted_rows(words)] == [
        "The",
        "a",
        "of course",
        "so\u00a0",
        "the",
    ]


def test_creates_stopwords_from_python_list(spark):
    assert collect_sorted_rows(create_stopwords(spark, ["it's", "a", "a"])) == [
        ("a",),
        ("it's",),
    ]
    assert collect_sorted_rows(create_stopwords(spark, [])) == []


def test_named_lists_preserve_numeric_empty_and_special_character_names(
    spark, frame, tmp_path
):
    lines = [
        ("007", "a\rb"),
        ("007", "a"),
        ("en/GB=x", "a"),
        ("", "c"),
        ("idle", None),
        ("idle", " "),
    ]
    write_named_lists(
        frame("list_name string, line string", lines), f"{tmp_path}/lists"
    )
    words = load_named_lists(spark, f"{tmp_path}/lists")
    assert collect_sorted_rows(words) == [
        ("", "c"),
        ("007", "a"),
        ("007", "b"),
        ("en/GB=x", "a"),
    ]


def test_load_named_lists_handles_empty_directory(spark, tmp_path):
    assert collect_sorted_rows(load_named_lists(spark, str(tmp_path))) == []


def test_stage_output_matches_line_format(frame, tmp_path):
    counts = frame(
        "decade int, w1 string, w2 string, c12 bigint, n bigint, c1 bigint",
        [(1990, "a", "b", 2, 2**40, 3)],
    )
    write_stage_text(counts, f"{tmp_path}/n", COUNTS_N)
    write_stage_text(counts, f"{tmp_path}/c1", COUNTS_C1)
    assert read_output_lines(tmp_path / "n") == ["1990 a b\t2 1099511627776"]
    assert read_output_lines(tmp_path / "c1") == ["1990 a b\t2 1099511627776 3"]


def test_scores_round_trip_without_precision_loss(spark, frame, tmp_path):
    scores = [
        (0, "אב", f"w{i}", npmi)
        for i, npmi in enumerate([0.1 + 0.2, -1 / 3, 5e-4, 1.2345e-300, 1 - 2**-53])
    ]
    write_stage_text(
        frame("decade int, w1 string, w2 string, npmi double", scores),
        f"{tmp_path}/scores",
        SCORES,
    )
    assert (
        collect_sorted_rows(read_stage_text(spark, f"{tmp_path}/scores", SCORES))
        == scores
    )


@pytest.mark.parametrize(
    "line",
    [
        "1990 a b 0.5",
        "1990 a\t0.5",
        "1990 a b\tNaN",
        "1990 a b\t1e999",
        "1990 a b\t1 2",
        "",
    ],
)
def test_malformed_stage_line_raises_even_on_count(spark, tmp_path, line):
    scores = read_stage_text(
        spark, write_completed_folder(tmp_path, f"1990 a b\t5.0E-4\n{line}\n"), SCORES
    )
    with pytest.raises(PySparkException, match="is not 'decade w1 w2<TAB>npmi'"):
        scores.count()


def test_rejects_directory_without_success_marker(spark, tmp_path):
    (tmp_path / "part-00000").write_text("1990 a b\t0.5\n")
    with pytest.raises(FileNotFoundError, match="not written to its end"):
        read_stage_text(spark, str(tmp_path), SCORES)


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(shared_folder(spark) in path for path in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert scoped_df.count() == 5
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert materialize(outer_df).count() == 5


def test_release_accepts_only_materialized_dataframes(spark):
    materialized_df = materialize(spark.range(5))
    other_df = materialize(spark.range(3))
    with pytest.raises(KeyError):
        release(other_df.select("id"))
    release(materialized_df)
    assert not any(exists(spark, path) for path in materialized_df.inputFiles())
    assert other_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir_or_shared_default_filesystem(
    master, monkeypatch
):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/x"}, sparkContext=context
            )
        )
        == "hdfs:/x"
    )
    monkeypatch.setattr(
        scratch, "on_default_file_system", lambda _, path: f"hdfs://main{path}"
    )
    assert (
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
        == "hdfs://main/tmp"
    )
    monkeypatch.setattr(
        scratch, "on_default_file_system", lambda _, path: f"file:{path}"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
