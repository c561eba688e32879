"""Count the units of a corpus, such as words or byte n-grams, and sum per-unit values for each document.

The unit lookup table grows with the corpus, so it stays distributed. Only a bounded number of its most frequent rows
are broadcast. These resolve most occurrences on the map side, and the rest go through a join that has no hot keys left.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from wordpairs.llm.batches import (
    ROW_KEY_TYPE,
    Columns,
    map_chunk_stream,
    map_chunks,
    row_key,
    select_texts,
)
from wordpairs.operators.joins import join_aggregate
from wordpairs.sources.scratch import materialize

_MAX_PENDING_UNITS = 1_500_000
_MAX_BROADCAST_UNIT_BYTES = 64


@dataclass(frozen=True)
class UnitSplitter:
    """A tokenizer. `split` returns a flat array of units and each text's offsets. Every text has at least one unit."""

    sql_type: str
    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def _merge(partial_counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    summed = grouped.aggregate([("uses", "sum"), ("trained", "sum")])
    return summed.rename_columns({"uses_sum": "uses", "trained_sum": "trained"})


def count_units(docs: DataFrame, splitter: UnitSplitter, is_train: Column) -> DataFrame:
    """Count each distinct `unit` in all documents (`uses`) and in those where `is_train` is true (`trained`)."""

    def count_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for chunk in chunks:
            units, offsets = splitter.split(chunk["text"])
            encoded = units.dictionary_encode()
            codes = encoded.indices.to_numpy()
            counts = np.bincount(codes)
            holdout_counts = np.bincount(
                codes[np.repeat(~np.asarray(chunk["trains"]), np.diff(offsets))],
                minlength=len(counts),
            )
            pending.append(
                pa.table(
                    {
                        "unit": encoded.dictionary,
                        "uses": counts,
                        "trained": counts - holdout_counts,
                    }
                )
            )
            if sum(map(len, pending)) > _MAX_PENDING_UNITS:
                pending = [_merge(pending)]
                if 2 * len(pending[0]) > _MAX_PENDING_UNITS:
                    yield pending.pop()
        if pending:
            yield _merge(pending)

    texts = select_texts(docs, coalesce(is_train, lit(False)).alias("trains"))
    partial_counts = map_chunk_stream(
        texts, count_chunks, f"unit {splitter.sql_type}, uses bigint, trained bigint"
    )
    return materialize(
        partial_counts.groupBy("unit").agg(
            F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
        )
    )


def _is_frequent_unit(unit_counts: DataFrame, max_rows: int) -> Column:
    """Build a predicate matching at most `max_rows` short, frequent units. A histogram of `uses` avoids a sort."""
    is_short = octet_length(col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_BYTES
    bucket = floor(8 * log2("uses"))
    n_rows = 0
    for bucket_id, count in sorted(
        unit_counts.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        n_rows += count
        if n_rows > max_rows:
            return is_short & (bucket > bucket_id)
    return is_short


def sum_over_units(
    docs: DataFrame, splitter: UnitSplitter, lookup: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    """Return each document's `key`, `n_units`, and the sum of each value column of `lookup` over its units.

    `lookup` is a materialized table with `unit`, `uses` and double columns, and one row for every unit in `docs`.
    """
    value_columns = [name for name in lookup.columns if name not in ("unit", "uses")]
    is_frequent = _is_frequent_unit(lookup, max_broadcast_rows)
    frequent = docs.sparkSession.sparkContext.broadcast(
        lookup.filter(is_frequent).drop("uses").toArrow().combine_chunks()
    )

    def sum_frequent_units(chunk: pa.RecordBatch) -> Columns:
        units, offsets = splitter.split(chunk["text"])
        encoded = units.dictionary_encode()
        codes = encoded.indices.to_numpy()
        frequent_codes = (
            pc.index_in(frequent.value["unit"].cast(units.type), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        sums = {}
        for name in value_columns:
            values = np.zeros(len(encoded.dictionary) + 1)
            values[frequent_codes] = frequent.value[name].to_numpy()
            sums[name] = np.add.reduceat(values.take(codes), offsets[:-1])
        is_rare = np.ones(len(encoded.dictionary) + 1, bool)
        is_rare[frequent_codes] = False
        rare_indices = np.flatnonzero(is_rare.take(codes))
        rare_units = pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), units.take(rare_indices)
        )
        return {
            "key": chunk["key"],
            "n_units": np.diff(offsets),
            "rare": rare_units,
            **sums,
        }

    sum_fields = ", ".join(f"{name} double" for name in value_columns)
    schema = f"key {ROW_KEY_TYPE}, n_units bigint, rare array<{splitter.sql_type}>, {sum_fields}"
    partial_sums = map_chunks(
        select_texts(docs, row_key(docs).alias("key")), sum_frequent_units, schema
    )
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id()), "zstd"
    )
    frequent.destroy()
    rare_values = partial_sums.select("row", explode("rare").alias("unit")).join(
        lookup.filter(~is_frequent), "unit"
    )
    rare_sums = rare_values.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_columns)
    )
    totals = (
        (col(name) + coalesce(f"rare_{name}", lit(0.0))).alias(name)
        for name in value_columns
    )
    return join_aggregate(partial_sums, rare_sums, ["row"], "left").select(
        "key", "n_units", *totals
    )
