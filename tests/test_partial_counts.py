"""Tests that totals computed while aggregating partial counts match the join-based totals."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import collect_sorted_rows
from wordpairs.operators.counting import sum_with_totals, with_totals, word_counts


def test_totals_are_exact_and_hot_key_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    word_exprs = (
        "IF(id = 7, NULL, concat('a', id % 2500)) AS w1",
        "IF(id % 2 = 0, 'The', concat('b', id % 1999)) AS w2",
    )
    base_counts = spark.range(6000).selectExpr(
        "int(1980 + id % 3 * 10) AS decade", *word_exprs, "id % 9 AS c12"
    )
    partial_counts = base_counts.union(base_counts.filter("c12 > 6"))
    counts = partial_counts.groupBy("decade", "w1", "w2").agg(F.sum("c12").alias("c12"))
    actual = collect_sorted_rows(
        sum_with_totals(partial_counts).withColumn("task", spark_partition_id())
    )
    assert [row[:-1] for row in actual] == collect_sorted_rows(
        with_totals(counts, word_counts(counts))
    )
    assert len({row[-1] for row in actual if row[2] == "The"}) == 4
