"""Shared infrastructure for streaming jobs: table and checkpoint locations, and idempotent batch processing.

After a restart, Spark replays the last micro-batch with the same batch ID. Stored tables track the IDs
they have committed, so each batch is applied exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wordpairs.session import ROCKSDB_STATE_SETTINGS, overridden
from wordpairs.sources.scratch import scratch_scope
from wordpairs.sources.stored_table import BatchId, KeyedTable, StoredTable

_settings_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job backed by a folder in shared storage. Rerunning with the same folder resumes from its checkpoint.

    Without a trigger `interval`, such as '10 minutes', the job processes the available files and stops.
    State is stored in RocksDB, with its partition count fixed by the shuffle partition setting of the first run.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None

    def table(
        self, name: str, partition_by: str | None = None, sort_by: tuple[str, ...] = ()
    ) -> StoredTable:
        """Return the table `name` in the job's folder."""
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by, sort_by)

    def run(
        self,
        df: DataFrame,
        name: str,
        batch_handler: Callable[[DataFrame, BatchId], None],
    ) -> None:
        """Call `batch_handler` with each micro-batch's new and updated rows, then delete its scratch tables."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(self.spark):
                batch_handler(batch_df, BatchId(name, batch_number))

        writer = df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress/{name}"
        ).outputMode("update")
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session configuration at startup, so the override only needs to cover `start()`.
        with _settings_lock, overridden(df.sparkSession, ROCKSDB_STATE_SETTINGS):
            query = writer.foreachBatch(process_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep(self, aggregate: DataFrame, name: str, key: list[str]) -> KeyedTable:
        """Upsert the results of a streaming aggregation into the job's table `name`."""
        table = KeyedTable(self.table(name), key)
        table.log.create_if_absent(aggregate.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            if table.log.has_applied(batch_id):
                # A replayed batch must still be evaluated for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_df, batch_id)

        self.run(aggregate, name, upsert_batch)
        return table
