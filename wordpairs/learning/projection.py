"""Truncated singular value decomposition (SVD) of a sparse matrix with many rows and many columns.

Uses randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Spark's built-in SVD keeps a vector as
long as a matrix row on one machine. Here both thin factors stay distributed, and only their small square Gram matrices
and the vectors of the few very long rows are collected to the driver.

A matrix is a table of cells: key columns for the row, a `context` for the column, and a `value`. The cells are
partitioned once into blocks of whole rows. Each multiplication then shuffles one single-precision vector per
(block, context) pair in use, and nothing per row or cell. Sums and rotations use double precision.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from wordpairs.shipping import ship_library
from wordpairs.sources.scratch import (
    cache_partitioned,
    collect_and_clean_up,
    materialize,
    release,
)

# Long rows are partitioned by context to avoid skew. Any row with more than this fraction of a block's cells is long.
_LONG_ROW_SHARE = 0.05
# Long rows share context vectors, so up to this many of the longest rows are split across blocks when that is cheaper.
_SPREAD_ROWS = 50_000
_MIN_CELLS_PER_BLOCK = 8


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def _as_vectors(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _sparse_matmul(
    values: np.ndarray, factor: np.ndarray, col_ids: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix in COO format (`values`, `row_ids`, `col_ids`) by the dense matrix `factor`."""
    return np.column_stack(
        [
            np.bincount(row_ids, values * column[col_ids])
            for column in np.ascontiguousarray(factor.T)
        ]
    )


def _gram_eigenpairs(factor: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues, in descending order, and the eigenvectors of a thin factor's Gram matrix."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            block = _as_matrix(batch.column(0), width).astype(float)
            gram += block.T @ block
        yield pa.record_batch([np.arange(gram.size), gram.ravel()], ["entry", "value"])

    partials = factor.select("vector").mapInArrow(
        compute_partial_gram, "entry bigint, value double"
    )
    gram = np.zeros((width, width))
    for entry, value in partials.groupBy("entry").sum("value").collect():
        gram.flat[entry] = value
    return _sorted_eigenpairs(gram)


def _sorted_eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigvals, eigvecs = np.linalg.eigh(gram)
    return eigvals[::-1], eigvecs[:, ::-1]


def _orthonormalizing_rotation(eigvals: np.ndarray, eigvecs: np.ndarray) -> np.ndarray:
    """Return the transform that makes a factor's columns orthonormal, zeroing null directions if it is low-rank."""
    return eigvecs / np.sqrt(np.where(eigvals > eigvals[0] * 1e-12, eigvals, np.inf))


def _first_cell_per_row(cells: pa.Table) -> pa.Table:
    """Return the first cell of each row in a block, ordered by `row_no`."""
    return cells.take(np.unique(cells["row_no"].to_numpy(), return_index=True)[1])


def _compute_row_vectors(
    cells: pa.Table, right: pa.Table, rotation: np.ndarray
) -> np.ndarray:
    """Multiply a block by the rotated right factor. Result rows are ordered by `row_no`."""
    context_ids = pc.index_in(
        cells["context"], right["context"].combine_chunks()
    ).to_numpy()
    factor = _as_matrix(right["vector"], len(rotation)) @ rotation
    return _sparse_matmul(
        cells["value"].to_numpy(), factor, context_ids, cells["row_no"].to_numpy()
    )


class _BlockedMatrix:
    """A materialized matrix, cached in blocks of about `block_cells` cells for multiplication with thin factors.

    Rows with the same first key share a block. Each cell has `row_no`, its row's index within the block, and
    `long_row`, a zero-based index for long rows and -1 for all others. Call `close` to release the cache.
    """

    def __init__(
        self, cells: DataFrame, row_key: list[str], width: int, block_cells: int
    ) -> None:
        ship_library(cells.sparkSession)
        self._row_key = row_key
        self._width = width
        self._types = dict(cells.dtypes)
        self._n_blocks = max(1, math.ceil(cells.count() / block_cells))
        row_aggs = expr("sum(value * value) AS energy"), count("*").alias("n_cells")
        self._rows = materialize(cells.groupBy(row_key).agg(*row_aggs), "zstd")
        self._long_rows = self._find_long_rows(block_cells)
        assigned_cells = cells.join(
            broadcast(self._long_rows), row_key, "left"
        ).selectExpr(
            *row_key,
            "context",
            "value",
            "energy AS long_energy",
            "coalesce(long_row, -1) AS long_row",
            f"pmod(IF(long_row IS NULL, hash({row_key[0]}), hash(context)), {self._n_blocks}) AS block",
        )
        row_no = dense_rank().over(Window.partitionBy("block").orderBy(*row_key)) - 1
        self._cells = cache_partitioned(
            assigned_cells.repartition(self._n_blocks, "block").withColumn(
                "row_no", row_no
            )
        )

    def close(self) -> None:
        self._cells.unpersist()
        release(self._rows, self._long_rows)

    def first_guess(self) -> DataFrame:
        """Materialize an initial right factor from pseudo-random sums of rows.

        High-norm rows get more weight, so the factor starts near the leading singular vectors.
        """
        # Cap the row weights so that a single very common word cannot dominate.
        energy_cap = min(
            (
                row.energy
                for row in self._rows.orderBy(desc("energy")).take(self._width)
            ),
            default=1.0,
        )
        energy = f"coalesce(long_energy, sum(value * value) OVER (PARTITION BY block, {', '.join(self._row_key)}))"
        weighted = self._cells.withColumn(
            "weight", expr(f"value * pow(least(1D, {energy} / {energy_cap}D), 2)")
        )
        random_coeffs = (
            F.hash(*self._row_key, lit(i + 1)) / 2.0**31 for i in range(self._width)
        )
        vector = array(
            [F.sum(col("weight") * coeff).cast("float") for coeff in random_coeffs]
        )
        return self._sum_by_context(
            weighted.groupBy("block", "context").agg(vector.alias("vector"))
        )

    def deliver(self, right: DataFrame) -> DataFrame:
        """Replicate each right-factor vector to the blocks that use it, and cache the result partitioned by block."""
        replicated = right.selectExpr("explode(blocks) AS block", "context", "vector")
        return cache_partitioned(replicated.repartition(self._n_blocks, "block"))

    def left_summary(
        self, right_by_block: DataFrame, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Gram matrix and long-row vectors of the left factor (the matrix times the rotated right one)."""
        width = self._width

        def summarize_block(cells: pa.Table, right: pa.Table) -> pa.Table:
            left = _compute_row_vectors(cells, right, rotation)
            long_rows = _first_cell_per_row(cells)["long_row"].to_numpy()
            short_vectors = left[long_rows < 0]
            output_rows = np.append(np.arange(width), width + long_rows[long_rows >= 0])
            entries = output_rows[:, None] * width + np.arange(width)
            return pa.table(
                {
                    "entry": entries.ravel(),
                    "value": np.append(
                        short_vectors.T @ short_vectors, left[long_rows >= 0]
                    ),
                }
            )

        sums = (
            self._beside(right_by_block, summarize_block, "entry bigint, value double")
            .groupBy("entry")
            .sum("value")
        )
        entries, values = (
            column.to_numpy() for column in collect_and_clean_up(sums).columns
        )
        gram, long_vectors = np.split(
            np.bincount(entries, values, width * width).reshape(-1, width), [width]
        )
        return gram + long_vectors.T @ long_vectors, long_vectors

    def next_right(
        self, right_by_block: DataFrame, rotation: np.ndarray, long_vectors: np.ndarray
    ) -> DataFrame:
        """Materialize the transposed matrix times the left factor, using `long_vectors` for its long rows."""

        def multiply_transposed(cells: pa.Table, right: pa.Table) -> pa.Table:
            left = _compute_row_vectors(cells, right, rotation)
            long_rows = _first_cell_per_row(cells)["long_row"].to_numpy()
            left[long_rows >= 0] = long_vectors[long_rows[long_rows >= 0]]
            contexts = cells["context"].combine_chunks().dictionary_encode()
            sums = _sparse_matmul(
                cells["value"].to_numpy(),
                left,
                cells["row_no"].to_numpy(),
                contexts.indices.to_numpy(),
            )
            vectors = _as_vectors(sums.astype(np.float32))
            return pa.table(
                {
                    "block": cells["block"][: len(sums)],
                    "context": contexts.dictionary,
                    "vector": vectors,
                }
            )

        schema = f"block int, context {self._types['context']}, vector array<float>"
        return self._sum_by_context(
            self._beside(right_by_block, multiply_transposed, schema)
        )

    def left(
        self, right_by_block: DataFrame, rotation: np.ndarray, long_vectors: np.ndarray
    ) -> DataFrame:
        """Materialize the left factor with each row's `n_cells`, using `long_vectors` for the long rows."""
        row_key = self._row_key

        def project_short_rows(cells: pa.Table, right: pa.Table) -> pa.Table:
            first_cells = _first_cell_per_row(cells)
            vectors = _as_vectors(_compute_row_vectors(cells, right, rotation))
            value_cols = {
                "n_cells": np.bincount(cells["row_no"].to_numpy()),
                "vector": vectors,
            }
            return pa.table(
                {key: first_cells[key] for key in row_key} | value_cols
            ).filter(pc.less(first_cells["long_row"], 0))

        @arrow_udf("array<double>")
        def get_long_vector(row_ids: pa.Array) -> pa.Array:
            return _as_vectors(long_vectors[row_ids.to_numpy()])

        key_schema = ", ".join(f"{key} {self._types[key]}" for key in row_key)
        short_rows = self._beside(
            right_by_block,
            project_short_rows,
            f"{key_schema}, n_cells bigint, vector array<double>",
        )
        return materialize(
            short_rows.union(
                self._long_rows.select(*row_key, "n_cells", get_long_vector("long_row"))
            ),
            "zstd",
        )

    def _find_long_rows(self, block_cells: int) -> DataFrame:
        longest = (
            self._rows.select("n_cells").orderBy(desc("n_cells")).limit(_SPREAD_ROWS)
        )
        split_threshold = max(
            longest.agg(F.min("n_cells")).first()[0] or 0,
            _MIN_CELLS_PER_BLOCK * self._n_blocks,
        )
        long_rows = self._rows.filter(
            col("n_cells") > min(split_threshold, _LONG_ROW_SHARE * block_cells)
        )
        return materialize(
            long_rows.repartition(1).withColumn(
                "long_row", monotonically_increasing_id()
            )
        )

    def _beside(
        self, right_by_block: DataFrame, function: Callable, schema: str
    ) -> DataFrame:
        return (
            self._cells.groupBy("block")
            .cogroup(right_by_block.groupBy("block"))
            .applyInArrow(function, schema)
        )

    def _sum_by_context(self, partials: DataFrame) -> DataFrame:
        """Sum the per-block vectors by context, and materialize them with their source `blocks`."""
        width = self._width

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            contexts = shard["context"].combine_chunks().dictionary_encode()
            context_ids = contexts.indices.to_numpy()
            order = np.argsort(context_ids)
            offsets = np.append(0, np.bincount(context_ids).cumsum()).astype(np.int32)
            sums = _sparse_matmul(
                np.ones(1),
                _as_matrix(shard["vector"], width),
                np.arange(len(shard)),
                context_ids,
            )
            blocks = pa.ListArray.from_arrays(offsets, shard["block"].to_numpy()[order])
            vectors = _as_vectors(sums.astype(np.float32))
            return pa.table(
                {"context": contexts.dictionary, "blocks": blocks, "vector": vectors}
            )

        shards = partials.withColumn(
            "shard", pmod(xxhash64("context"), lit(self._n_blocks))
        ).groupBy("shard")
        schema = (
            f"context {self._types['context']}, blocks array<int>, vector array<float>"
        )
        return materialize(shards.applyInArrow(aggregate_shard, schema), "zstd")


def project_rows(
    cells: DataFrame,
    row_key: list[str],
    dimensions: int,
    tolerance: float = 0.03,
    block_cells: int = 500_000,
) -> DataFrame:
    """Project each row of a materialized matrix onto the leading right singular vectors.

    Returns each row's `vector` and `n_cells`. Iteration stops once the relative gain in the vectors' total squared
    norm is at most `tolerance`. That total never decreases and is bounded by the matrix's own, so it always converges.
    """
    width, captured_energy = 2 * dimensions, 0.0
    matrix = _BlockedMatrix(cells, row_key, width, block_cells)
    right = matrix.first_guess()
    while True:
        rotation = _orthonormalizing_rotation(*_gram_eigenpairs(right, width))
        right_by_block = matrix.deliver(right)
        gram, long_vectors = matrix.left_summary(right_by_block, rotation)
        eigvals, eigvecs = _sorted_eigenpairs(gram)
        prev_energy = captured_energy
        captured_energy = eigvals[:dimensions].sum()
        if captured_energy - prev_energy <= tolerance * captured_energy:
            break
        left_rotation = _orthonormalizing_rotation(eigvals, eigvecs)
        prev_right = right
        right = matrix.next_right(
            right_by_block, rotation @ left_rotation, long_vectors @ left_rotation
        )
        right_by_block.unpersist()
        release(prev_right)
    projected = matrix.left(
        right_by_block,
        rotation @ eigvecs[:, :dimensions],
        long_vectors @ eigvecs[:, :dimensions],
    )
    right_by_block.unpersist()
    release(right)
    matrix.close()
    return projected
