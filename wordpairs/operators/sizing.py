"""Task sizing based on input size, for jobs whose working set is many times larger than their input."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wordpairs.session import overridden
from wordpairs.sources.scratch import materialize

# This much compressed input has up to about a million distinct pairs, which one task can count or sort in memory.
_TASK_BYTES = 4 << 20


def _input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source files, using Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in leaf_nodes if node.nodeName() == "LogicalRelation"
    )
    return sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[int]:
    """Size scan and shuffle partitions so that each task handles a bounded share of the source files of `rows`.

    Yields the task count, which is never below the session's parallelism. The settings apply only to actions
    run inside the `with` block, so materialize the result there.
    """
    spark = rows.sparkSession
    min_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    n_tasks = max(min_tasks, _input_bytes(rows) // _TASK_BYTES + 1)
    settings = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
        # Adaptive query execution would otherwise coalesce the partitions again.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(_TASK_BYTES),
    }
    with overridden(spark, settings):
        yield n_tasks


def materialize_small_row_groups(rows: DataFrame) -> DataFrame:
    """Materialize with small row groups so that `small_tasks` can split the scan regardless of the source layout.

    For compressed text, this uses less disk space than the shuffle that a repartition would require.
    """
    settings = {
        # Several row groups per task keep task sizes balanced.
        "parquet.block.size": str(_TASK_BYTES // 4),
        # By default, Parquet checks the row group size only every 100 to 10,000 rows, regardless of row size.
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "10",
    }
    with overridden(rows.sparkSession, settings):
        return materialize(rows, "zstd")
