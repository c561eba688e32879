"""Parquet tables with atomic commits and idempotent batch writes.

Spark's overwrite mode deletes existing files first, so a failed job corrupts the table, and it cannot detect
whether a retried write was already applied. Here each commit writes to a new folder, then publishes a small
manifest listing the active folders. Files are never deleted. Each table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by
from pyspark.sql.types import StructType

from wordpairs.sources.filesystem import (
    exists,
    folder_bytes,
    list_names,
    read_small_file,
    write_small_file,
)


@dataclass(frozen=True)
class BatchId:
    """Idempotency key for a commit. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


def _get_write_id(folder: str) -> str:
    return folder.partition("/")[0]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    write_bytes: dict[str, int] = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        """The distinct write IDs of the active folders, oldest first."""
        return list(dict.fromkeys(map(_get_write_id, self.folders)))

    def has_applied(self, batch_id: BatchId) -> bool:
        return self.applied.get(batch_id.source, -1) >= batch_id.number


@dataclass(frozen=True)
class StoredTable:
    """A table with atomic commits. Filters on the integer `partition_by` column enable partition pruning."""

    spark: SparkSession
    path: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._manifest().version > 0

    def create_if_absent(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(_Manifest(1, struct_type.jsonValue()))

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._manifest().has_applied(batch_id)

    def live_writes(self) -> set[str]:
        """Return the active write folders. A retention job may delete all other `_write=` folders."""
        return set(self._manifest().writes)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self.read_versioned().drop("_version")

    def read_last_change(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        manifest = self._manifest()
        folders = [
            folder
            for folder in manifest.folders
            if folder.startswith(f"_write={manifest.version}-")
        ]
        return self._scan(manifest, folders).drop("_version")

    def read_versioned(self) -> DataFrame:
        """Read the current snapshot with each row's commit version in `_version`."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows, unless `batch_id` has already been committed."""
        self._commit(df, batch_id, supersedes=lambda folder: False)

    def replace(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite the table, or only `partitions`, which must cover every row of `df`. Partitions may end up empty."""
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions or ())
        self._commit(
            df,
            batch_id,
            supersedes=lambda folder: partitions is None or folder.endswith(suffixes),
        )

    def compact(
        self, min_writes: int = 4, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact the latest `min_writes` or more writes into one if their oldest is no larger than the rest combined.

        A large write is not rewritten until as much newer data has arrived. Compacting after every append keeps both
        the number of writes and write amplification logarithmic in table size. `merge` receives the rows with their
        `_version` and may reduce them. Sorted tables are range-partitioned into disjoint files for data skipping.
        """
        manifest = self._manifest()
        sizes = [manifest.write_bytes.get(write_id, 0) for write_id in manifest.writes]
        eligible_starts = [
            i
            for i in range(len(sizes) - min_writes + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        ]
        if eligible_starts:
            write_ids = manifest.writes[eligible_starts[0] :]
            df = self._scan(
                manifest,
                [
                    folder
                    for folder in manifest.folders
                    if _get_write_id(folder) in write_ids
                ],
            )
            df = merge(df) if merge else df.drop("_version")
            df = df.repartitionByRange(*self.sort_by) if self.sort_by else df
            self._commit(
                df, None, supersedes=lambda folder: _get_write_id(folder) in write_ids
            )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _manifest(self) -> _Manifest:
        """Load the latest manifest. Versions are contiguous, so binary search avoids listing the full history."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_path(version))

        upper_bound = next(filter(is_missing, (2**power for power in count())))
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return (
            _Manifest(
                **json.loads(read_small_file(self.spark, self._manifest_path(latest)))
            )
            if latest
            else _Manifest()
        )

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(manifest.schema)
        reader = self.spark.read.option("basePath", self.path).schema(
            StructType([*schema]).add("_write", "string")
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(
            *schema.names, "int(substring_index(_write, '-', 1)) AS _version"
        )

    def _commit(
        self, df: DataFrame, batch_id: BatchId | None, supersedes: Callable[[str], bool]
    ) -> None:
        previous = self._manifest()
        if batch_id and previous.has_applied(batch_id):
            return
        version = previous.version + 1
        new_write_id = f"_write={version}-{uuid4().hex}"
        folders = [
            folder for folder in previous.folders if not supersedes(folder)
        ] + self._write(df, new_write_id)
        sizes = {
            **previous.write_bytes,
            new_write_id: folder_bytes(self.spark, f"{self.path}/{new_write_id}"),
        }
        sizes = {
            write_id: sizes.get(write_id, 0) for write_id in map(_get_write_id, folders)
        }
        applied = (
            {**previous.applied, batch_id.source: batch_id.number}
            if batch_id
            else previous.applied
        )
        self._publish(
            _Manifest(version, df.schema.jsonValue(), folders, applied, sizes)
        )

    def _publish(self, manifest: _Manifest) -> None:
        write_small_file(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )

    def _write(self, df: DataFrame, write_id: str) -> list[str]:
        folder = f"{self.path}/{write_id}"
        if self.partition_by is None:
            (
                df.sortWithinPartitions(*self.sort_by) if self.sort_by else df
            ).write.parquet(folder)
            return [write_id]
        # Rebalance so small partitions produce a single file and large ones are split across tasks.
        rebalanced = df.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *self.sort_by
        )
        rebalanced.write.partitionBy(self.partition_by).parquet(folder)
        return [
            f"{write_id}/{name}"
            for name in list_names(self.spark, folder)
            if name.startswith(f"{self.partition_by}=")
        ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. Upsert cost scales with the changes rather than the table size.

    Changes are appended to a log. Reads return the latest row per key, or aggregate with `combine` if it is set.
    Writes of similar size are compacted to one row per key once `min_writes` of them have accumulated.
    """

    log: StoredTable
    key: Sequence[str]
    combine: Sequence[Column] = ()
    min_writes: int = 4

    def upsert(self, changes: DataFrame, batch_id: BatchId) -> None:
        """Upsert `changes`, which must have at most one row per key, unless `batch_id` has already been committed."""
        self.log.append(changes, batch_id)
        self.compact()

    def compact(self) -> None:
        """Compact eligible writes without changing the table's contents."""
        self.log.compact(self.min_writes, self._reconciled)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._reconciled(self.log.read_versioned())

    def _reconciled(self, changes: DataFrame) -> DataFrame:
        columns = changes.drop("_version").columns
        latest_values = [
            max_by(column, "_version").alias(column)
            for column in columns
            if column not in self.key
        ]
        return (
            changes.groupBy(*self.key)
            .agg(*(self.combine or latest_values))
            .select(columns)
        )
