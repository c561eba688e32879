"""Divides the decades into eras of like usage, and names the collocations that mark each era.

A decade's usage is the shares `p` of its pairs, and an era's is their means `q`. An era loses `p * ln(p / q)`, summed
over its decades and pairs. Pooling `k` decades without any common pair would lose `k * ln(k)`, and every pair that two
of them share wins some of that back. The cluster adds these gains up per first and last decade. That small matrix gives
the loss of every possible era, and dynamic programming then finds the best cuts exactly.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import distinct_decades, with_decade_total
from wordpairs.operators.joins import PAIR_KEY
from wordpairs.operators.ranking import top_k
from wordpairs.shipping import ship_library
from wordpairs.sources.scratch import materialize

# Divisions whose losses are this close to the least count as equally good.
TIE_TOLERANCE = 1e-6
_ROUNDING_TOLERANCE = 1e-12
_ERA_SCHEMA = "decade int, era int, first_decade int, last_decade int, n_decades int"


def build_share_histories(counts: DataFrame) -> DataFrame:
    """For every pair, the rising `decades` in which it occurs and its `shares` of their totals."""
    shares = with_decade_total(counts.filter("c12 > 0")).withColumn(
        "share", expr("c12 / n")
    )
    histories = shares.groupBy(PAIR_KEY).agg(
        sort_array(collect_list(struct("decade", "share"))).alias("history")
    )
    return histories.selectExpr(
        *PAIR_KEY, "history.decade AS decades", "history.share AS shares"
    )


def _x_log_x(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.where(values > 0, values, 1))


def _accumulate_gains(
    gains: np.ndarray, places: np.ndarray, shares: np.ndarray, lengths: np.ndarray
) -> None:
    """For any two shares of one history, add what pooling both gains beyond pooling either with those between them."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    firsts = np.arange(len(shares))
    between = np.zeros(len(shares))
    for distance in count(1):
        goes_on = firsts + distance < ends[firsts]
        if not goes_on.any():
            return
        firsts = firsts[goes_on]
        between = between[goes_on]
        first = shares[firsts]
        rest = between + shares[firsts + distance]
        gain = (
            _x_log_x(first + rest)
            - _x_log_x(rest)
            - _x_log_x(first + between)
            + _x_log_x(between)
        )
        np.add.at(gains, (places[firsts], places[firsts + distance]), gain)
        between = rest


def compute_era_losses(histories: DataFrame, decades: list[int]) -> np.ndarray:
    """The loss of an era from `decades[first]` to `decades[last]` at `[first, last]`; infinite if it would be empty."""
    size = len(decades)

    def partial_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((size, size))
        for batch in batches:
            places = np.searchsorted(decades, batch["decades"].flatten())
            shares = batch["shares"]
            _accumulate_gains(
                own,
                places,
                shares.flatten().to_numpy(),
                shares.value_lengths().to_numpy(),
            )
        yield pa.record_batch({"cell": np.flatnonzero(own), "gain": own[own != 0]})

    ship_library(histories.sparkSession)
    recurring = histories.filter("size(shares) > 1").select("decades", "shares")
    gains = np.zeros((size, size))
    # There are at most a thousand decades.
    cells, sums = (
        recurring.mapInArrow(partial_gains, "cell bigint, gain double")
        .groupBy("cell")
        .sum("gain")
        .toArrow()
    )
    gains.flat[cells.to_numpy()] = sums.to_numpy()
    lengths = np.arange(size) - np.arange(size)[:, None] + 1.0
    return np.where(
        lengths > 0,
        _x_log_x(lengths) - gains[::-1].cumsum(axis=0)[::-1].cumsum(axis=1),
        np.inf,
    )


def find_optimal_boundaries(losses: np.ndarray, n_eras: int) -> list[int]:
    """Where the eras with the least loss start, and the last ends. Among ties, each cut in turn is the earliest."""
    size = len(losses)
    # `least[k][first]` is the least loss of dividing the decades from `first` on into `k` eras.
    least = [np.append(np.full(size, np.inf), 0)]
    for _ in range(min(n_eras, size)):
        least.append(np.append((losses + least[-1][1:]).min(axis=1), np.inf))
    cuts = [0]
    allowance = least.pop()[0] + TIE_TOLERANCE
    for rest in reversed(least):
        last = int(np.argmax(losses[cuts[-1]] + rest[1:] <= allowance))
        allowance += _ROUNDING_TOLERANCE - losses[cuts[-1], last]
        cuts.append(last + 1)
    return cuts


def language_eras(
    counts: DataFrame, collocations: DataFrame, n_eras: int = 6, k: int = 10
) -> DataFrame:
    """Each era's ends and its `k` most typical collocations, from stored pair counts.

    Decades without any occurrence are passed over, and with fewer than `n_eras` each is an era. A pair is typical if it
    is a collocation in one of the era's decades and its mean share `q` there exceeds its mean `g` over all decades. Its
    `weight` is `q * ln(q / g)`. An era without such a pair, as the only one always is, has no row.
    """
    histories = materialize(build_share_histories(counts))
    decades = distinct_decades(counts.filter("c12 > 0"))
    spans = [
        decades[first:end]
        for first, end in pairwise(
            find_optimal_boundaries(compute_era_losses(histories, decades), n_eras)
        )
    ]
    calendar = [
        (decade, era, span[0], span[-1], len(span))
        for era, span in enumerate(spans, 1)
        for decade in span
    ]
    eras = broadcast(counts.sparkSession.createDataFrame(calendar, _ERA_SCHEMA))

    candidates = (
        collocations.select("decade", *PAIR_KEY)
        .join(eras, "decade")
        .drop("decade")
        .distinct()
    )
    within = "filter(shares, (share, at) -> decades[at] BETWEEN first_decade AND last_decade)"
    q, g = (
        expr(f"aggregate({shares}, 0D, (total, share) -> total + share)")
        for shares in (within, "shares")
    )
    means = candidates.join(histories, PAIR_KEY).withColumns(
        {"q": q / col("n_decades"), "g": g / max(len(decades), 1)}
    )
    typical = means.filter(col("q") > col("g") * (1 + _ROUNDING_TOLERANCE)).withColumn(
        "weight", expr("q * ln(q / g)")
    )
    best = top_k(typical, ["era"], [round_score("weight").desc(), *PAIR_KEY], k)
    return best.select(
        "era", "first_decade", "last_decade", "rank", *PAIR_KEY, "weight"
    )
