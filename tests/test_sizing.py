"""Tests for input-size-based partitioning in jobs that produce many pairs per input row."""

import re

from pyspark.sql.functions import spark_partition_id

from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.functions.words import LETTERS
from wordpairs.operators import periods, sizing
from wordpairs.operators.cleaning import filter_alphabetic
from wordpairs.operators.counting import (
    clean_pair_counts,
    pair_counts,
    sum_with_totals,
    with_totals,
    word_counts,
)
from wordpairs.operators.joins import Scope
from wordpairs.operators.text import tokenize
from wordpairs.plans.mining import top_pairs_per_period
from wordpairs.queries import variants
from wordpairs.sources.filesystem import folder_bytes
from wordpairs.sources.tables import SCHEMAS

RECORDS_SCHEMA = "w1 string, w2 string, year int, occurrences bigint"


def force_task_count(n_tasks: int, spark, table_path: str, monkeypatch) -> None:
    """Lower the target bytes per task so that the table requires `n_tasks` tasks."""
    monkeypatch.setattr(
        sizing, "_TASK_BYTES", int(folder_bytes(spark, table_path) / (n_tasks - 0.5))
    )


def get_shuffle_partition_counts(plan: str, last_key: str) -> list[int]:
    """Return the partition count of each shuffle whose last partitioning column is `last_key`."""
    return [
        int(count)
        for count in re.findall(
            rf"Exchange hashpartitioning\([^)]*\b{last_key}#\d+L?, (\d+)\)", plan
        )
    ]


def count_rows_per_partition(df) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_task_count_scales_with_file_size_only_inside_context_manager(
    spark, frame, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.openCostInBytes": 1})
    spark.range(5000, numPartitions=1).write.parquet(path := f"{tmp_path}/with space")
    df = spark.read.parquet(path)
    with sizing.small_tasks(df) as n_tasks:
        assert n_tasks == 4
    force_task_count(9, spark, path, monkeypatch)
    with sizing.small_tasks(df.repartition(2)) as n_tasks:
        assert n_tasks == 9 and df.filter("id > 1").rdd.getNumPartitions() >= 9
    assert df.filter("id > 2").rdd.getNumPartitions() <= 3
    with sizing.small_tasks(frame("id bigint", [1]).union(spark.range(9))) as n_tasks:
        assert n_tasks == 4


def test_top_pairs_aggregate_once_and_scale_shuffle_partitions_with_input_size(
    spark, small_tables, monkeypatch, stored_plans
):
    expected = collect_sorted_rows(variants.multi_grain_top_pairs(spark, small_tables))
    force_task_count(9, spark, f"{small_tables}/bigram_lines.parquet", monkeypatch)
    assert collect_sorted_rows(
        variants.multi_grain_top_pairs(spark, small_tables)
    ) == approx_rows(expected)
    count_plan, rank_plan = stored_plans[-2:]
    # The stop list files also count toward the input size.
    assert get_shuffle_partition_counts(count_plan, "w2") == [
        10
    ] and get_shuffle_partition_counts(rank_plan, "salt") == [10, 10]
    assert not any(
        "HashAggregate" in line and "salt" in line for line in rank_plan.splitlines()
    )


def test_preaggregated_counts_give_same_totals_with_null_keys_zeros_and_duplicates(
    frame,
):
    edge_cases = [
        (None, "tea", 1900, 4),
        ("red", None, 1900, 3),
        ("red", "tea", None, 2),
        ("old", "tea", 1901, 0),
    ]
    records = frame(
        RECORDS_SCHEMA,
        [("red", "tea", 1900, 2), ("red", "wine", 1901, None), *edge_cases] * 2,
    )
    scope = periods.GRAIN_PERIOD
    counts = pair_counts(periods.explode_time_grains(records), scope)
    totals = sum_with_totals(counts, scope, summed=True)
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        sum_with_totals(counts, scope)
    )
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        with_totals(counts, word_counts(counts, scope), scope)
    )
    assert collect_sorted_rows(
        totals.filter("grain = 'all' AND c12 > 0"), "c12", "n", "c1", "c2"
    ) == [(4, 18, 10, 12)]
    assert (
        collect_sorted_rows(
            top_pairs_per_period(
                periods.explode_time_grains(frame(RECORDS_SCHEMA)), scope
            )
        )
        == []
    )


def test_large_row_group_is_split_evenly_despite_short_first_row(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.files.openCostInBytes": 1})
    text_expr = "array_join(transform(sequence(0, IF(id = 0, 0, 30)), at -> md5(concat(id, ' ', at))), ' ') AS text"
    spark.range(900, numPartitions=1).selectExpr(text_expr).write.parquet(
        path := f"{tmp_path}/texts"
    )
    force_task_count(9, spark, path, monkeypatch)
    materialized_df = sizing.materialize_small_row_groups(
        source_df := spark.read.parquet(path)
    )
    with sizing.small_tasks(source_df):
        assert (
            count_rows_per_partition(source_df) == [900]
            and max(count_rows_per_partition(materialized_df)) < 150
        )
    assert (
        collect_sorted_rows(materialized_df) == collect_sorted_rows(source_df)
        and spark.conf.get("parquet.block.size", None) is None
    )


def test_document_scan_partitions_scale_with_input_size(
    spark, small_tables, configure, monkeypatch
):
    expected = collect_sorted_rows(variants.document_collocations(spark, small_tables))
    configure({"spark.sql.files.openCostInBytes": 1})
    force_task_count(9, spark, f"{small_tables}/documents.parquet", monkeypatch)
    scans = []

    def spy_tokenize(documents):
        scans.append(
            (documents.rdd.getNumPartitions(), count_rows_per_partition(documents))
        )
        return tokenize(documents)

    monkeypatch.setattr(variants, "tokenize", spy_tokenize)
    assert collect_sorted_rows(
        variants.document_collocations(spark, small_tables)
    ) == approx_rows(expected)
    [(n_tasks, row_counts)] = scans
    assert n_tasks >= 9 and max(row_counts) < sum(row_counts) / 4


def test_clean_pair_counts_match_pair_counts_with_shorter_grouping_key(frame):
    invalid_rows = [
        (None, "tea", 1900, 4),
        ("red", None, 1900, 3),
        ("", "tea", 1900, 1),
        ("red hot", "tea", 1900, 1),
    ]
    valid_rows = [
        ("ab", "c", 1900, 2),
        ("a", "bc", 1900, 3),
        ("thé", "שחור", None, 1),
        ("old", "old", 1901, None),
    ]
    clean_df = filter_alphabetic(
        frame(RECORDS_SCHEMA, [*invalid_rows, *valid_rows] * 2), LETTERS
    )
    scope = Scope(("year",))
    counts = clean_pair_counts(clean_df, scope)
    assert counts.dtypes == pair_counts(
        clean_df, scope
    ).dtypes and counts.count() == len(valid_rows)
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        pair_counts(clean_df, scope)
    )


def test_collocations_count_duplicate_and_null_ids_and_skip_unusable_documents(
    spark, frame, tmp_path
):
    def collect_collocations(name: str, documents: list[tuple]) -> list[tuple]:
        frame(SCHEMAS["documents"], documents).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        return collect_sorted_rows(
            variants.document_collocations(spark, f"{tmp_path}/{name}"),
            "lang",
            "w1",
            "w2",
            "c12",
        )

    # Synthetic test data.
    text = "green tea, green tea, red wine, old wine"
    unusable_docs = [(2, None, "en"), (3, "", "en"), (4, "tea", "en"), (5, text, None)]
    duplicate_docs = [(1, text, "en"), (1, text, "en"), (None, text, "en")]
    actual = collect_collocations(
        "mixed",
        [
            *duplicate_docs,
            (6, "red tea, red tea, old ale, red ale", ""),
            *unusable_docs,
        ],
    )
    assert actual == [
        ("", "red", "tea", 2),
        ("en", "old", "wine", 3),
        ("en", "red", "wine", 3),
    ]
    assert (
        collect_collocations("odd", unusable_docs)
        == collect_collocations("empty", [])
        == []
    )
