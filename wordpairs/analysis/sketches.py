"""Single-pass estimates that use fixed-size sketches to avoid shuffling every pair."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
)

from wordpairs.operators.counting import with_decade
from wordpairs.operators.joins import DECADE_SCOPE, DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.sources.scratch import materialize

_Batches = Iterator[pa.RecordBatch]


def estimate_vocabulary_growth(
    ngrams: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct words and pairs, per decade and cumulatively, with HyperLogLog (about 0.6% error at 15 bits)."""
    w1_sketch, w2_sketch, pair_sketch = (
        hll_sketch_agg(column, precision_bits)
        for column in (*PAIR_KEY, concat_ws(" ", *PAIR_KEY))
    )
    sketches = (
        with_decade(ngrams)
        .groupBy("decade")
        .agg(
            count("*").alias("n_records"),
            hll_union(w1_sketch, w2_sketch).alias("words"),
            pair_sketch.alias("pairs"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per decade.
    cumulative_window = Window.orderBy("decade")
    sketch_columns = ("words", "pairs")
    return sketches.select(
        "decade",
        "n_records",
        *(hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_columns),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_columns
        ),
    )


def estimate_score_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each decade's NPMI percentiles, with a relative rank error of at most `1 / accuracy`."""
    quantiles = percentile_approx(
        "npmi", [percentile / 100 for percentile in percentiles], accuracy
    )
    summaries = scores.groupBy("decade").agg(
        count("*").alias("n_scores"),
        lit(list(percentiles)).alias("percent"),
        quantiles.alias("npmi"),
    )
    quantile_rows = summaries.selectExpr(
        "decade", "n_scores", "inline(arrays_zip(percent, npmi))"
    )
    return quantile_rows.select("decade", "percent", "n_scores", "npmi")


def _make_misra_gries_summariser(
    max_counters: int, buffer_rows: int
) -> Callable[[_Batches], _Batches]:
    """Return a function that builds a partition's weighted Misra-Gries summary, of up to `max_counters` pairs per decade.

    Rows with null words sum to the exact total weight of their decade. The functions are nested so that Spark
    serializes them by value and executors do not need this package installed.
    """
    key_columns = list(DECADE_PAIR_KEY)

    def sum_decade_weights(records: pa.Table) -> pa.Table:
        totals = records.group_by("decade", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        null_words = pa.nulls(len(totals), records["w1"].type)
        return pa.table(
            [totals["decade"], null_words, null_words, totals["weight_sum"]],
            records.column_names,
        )

    def merge_and_prune(tables: list[pa.Table]) -> pa.Table:
        """Sum weights per pair, subtract the decade's (`max_counters` + 1)-th largest, and keep the positive results."""
        pair_weights = (
            pa.concat_tables(tables)
            .group_by(key_columns, use_threads=False)
            .aggregate([("weight", "sum")])
        )
        sorted_pairs = pair_weights.sort_by(
            [("decade", "ascending"), ("weight_sum", "descending")]
        )
        weights = sorted_pairs["weight_sum"].to_numpy()
        _, offsets, sizes = np.unique(
            sorted_pairs["decade"].to_numpy(), return_index=True, return_counts=True
        )
        decrements = np.where(
            sizes > max_counters, weights.take(offsets + max_counters, mode="clip"), 0
        )
        remaining = weights - np.repeat(decrements, sizes)
        return (
            sorted_pairs.select(key_columns)
            .append_column("weight", pa.array(remaining))
            .filter(remaining > 0)
        )

    def summarise_partition(batches: _Batches) -> _Batches:
        buffer, n_new_rows = [], 0
        for batch in batches:
            records = pa.table(batch.columns, batch.column_names)
            yield from sum_decade_weights(records).to_batches()
            buffer.append(records)
            n_new_rows += len(records)
            if n_new_rows >= buffer_rows:
                buffer, n_new_rows = [merge_and_prune(buffer)], 0
        if buffer:
            yield from merge_and_prune(buffer).to_batches()

    return summarise_partition


def estimate_frequent_pairs(
    ngrams: DataFrame, inverse_support: int = 1000, buffer_rows: int = 500_000
) -> DataFrame:
    """Find heavy hitters: all pairs with at least 1/`inverse_support` of their decade's occurrences.

    Pairs with less than half that share are never returned. Per-partition summaries are mergeable
    (Agarwal et al., 2012), and `estimate` undercounts by at most n / (2 * `inverse_support`).
    """
    weighted = (
        with_decade(ngrams)
        .filter("occurrences > 0")
        .selectExpr(*DECADE_PAIR_KEY, "occurrences AS weight")
    )
    schema = "decade int, w1 string, w2 string, weight bigint"
    summaries = weighted.mapInArrow(
        _make_misra_gries_summariser(2 * inverse_support, buffer_rows), schema
    )
    merged = materialize(
        summaries.groupBy(DECADE_PAIR_KEY).agg(F.sum("weight").alias("estimate"))
    )
    totals = merged.filter("w1 IS NULL").selectExpr("decade", "estimate AS n")
    return DECADE_SCOPE.attach(merged.filter("w1 IS NOT NULL"), totals).filter(
        f"estimate > (n - 1) DIV {2 * inverse_support}"
    )
