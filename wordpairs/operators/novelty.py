"""Find the rows of a batch that are missing from a much larger table, without shuffling that table.

An anti join cannot broadcast its left side, so the table is first pruned on the map side: the scan skips rows outside
the batch's ID ranges, and a Bloom filter of the batch's keys drops nearly all other non-matching rows. A batch that
would saturate one filter is split into ID ranges, each with its own filter applied to that part of the table.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    width_bucket,
    xxhash64,
)

from wordpairs.sources.scratch import materialize

MAX_FILTER_WORDS = 1 << 21

_NUM_ID_RANGES = 32
_WORDS_PER_KEY, _MAX_BITS_PER_KEY = 4, 10
# At this load, the false positive rate is about 1 in 2,000.
_MAX_KEYS_PER_WORD = 2


def probably_among(
    rows: DataFrame, keys: DataFrame, n_keys: int, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Keep the `rows` that pass a Bloom filter of about `n_keys` keys, matching on the columns of `keys`.

    There are no false negatives, and `rows` is not shuffled. The filter is a broadcast table of at most `max_words`
    64-bit words, and each key sets its bits in one word. The false positive rate is about 1 in a million, rising to
    1 in 30 at eight keys per word.
    """
    n_words = min(max(_WORDS_PER_KEY * n_keys, 1), max_words)
    n_bits = min(math.ceil(40 * n_words / max(n_keys, 1)), _MAX_BITS_PER_KEY)
    word_index = pmod(xxhash64(lit(0), *keys.columns), lit(n_words))
    bit_positions = xxhash64(lit(1), *keys.columns)
    hashes = {"bloom_word": word_index, "bloom_places": bit_positions}
    bitmask = expr(
        " | ".join(f"(1L << int(bloom_places >> {6 * i} & 63))" for i in range(n_bits))
    )
    bloom_filter = (
        keys.withColumns(hashes)
        .groupBy("bloom_word")
        .agg(bit_or(bitmask).alias("bloom_bits"))
    )
    joined = rows.withColumns(hashes).join(broadcast(bloom_filter), "bloom_word")
    return joined.filter(bitmask.bitwiseAND(bitwise_not("bloom_bits")) == 0).select(
        rows.columns
    )


def _compute_id_ranges(batch: DataFrame, id_column: str) -> list[Row]:
    """Bucket all IDs into a few dozen ranges with `low`, `high` and `size`. A distant outlier gets its own range."""
    min_id, max_id = batch.agg(F.min(id_column), F.max(id_column)).first()
    buckets = batch.groupBy(
        width_bucket(id_column, lit(min_id or 0), lit(max_id or 0), _NUM_ID_RANGES)
    )
    bounds = F.min(id_column).alias("low"), F.max(id_column).alias("high")
    return sorted(buckets.agg(*bounds, count("*").alias("size")).collect())


def _in_id_ranges(id_column: str, ranges: Iterable[Row]) -> Column:
    return reduce(
        or_, (col(id_column).between(r.low, r.high) for r in ranges), lit(False)
    )


def _split_oversized_ranges(
    batch: DataFrame, id_column: str, ranges: list[Row], max_size: int
) -> Iterator[Row]:
    """Yield the ranges in order, splitting each until it has at most `max_size` rows or cannot be split further."""
    for id_range in ranges:
        subranges = (
            _compute_id_ranges(
                batch.filter(_in_id_ranges(id_column, [id_range])), id_column
            )
            if id_range.size > max_size
            else [id_range]
        )
        yield from (
            _split_oversized_ranges(batch, id_column, subranges, max_size)
            if len(subranges) > 1
            else subranges
        )


def _chunk_ranges(ranges: Iterable[Row], max_size: int) -> Iterator[list[Row]]:
    """Group consecutive ranges into chunks of up to `max_size` rows, with few enough ranges for a scan predicate."""
    chunk = []
    for id_range in ranges:
        if chunk and (
            len(chunk) > _NUM_ID_RANGES
            or sum(r.size for r in chunk) + id_range.size > max_size
        ):
            yield chunk
            chunk = []
        chunk.append(id_range)
    yield chunk


def find_candidate_keys(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the keys of `existing` that are also in the materialized `batch`, plus a few false positives.

    `key[0]` must be a non-null integer column. One Bloom filter of at most `max_words` words is broadcast at a time,
    and the false positive rate does not grow with the batch size.
    """
    ranges, ids = _compute_id_ranges(batch, key[0]), col(key[0])
    keys_in_range = existing.select(*key).filter(_in_id_ranges(key[0], ranges))
    # If IDs increase over time, only late-arriving and redelivered rows need to go into the Bloom filter.
    max_id = keys_in_range.agg(F.max(ids)).first()[0]
    if max_id is None:
        return keys_in_range.limit(0)
    batch_keys = batch.select(*key).filter(ids <= max_id)
    max_keys = _MAX_KEYS_PER_WORD * max_words
    ranges = [r for r in ranges if r.low <= max_id]
    if (n_batch_keys := sum(r.size for r in ranges)) <= max_keys:
        return probably_among(keys_in_range, batch_keys, n_batch_keys, max_words)

    def find_chunk_candidates(chunk: list[Row]) -> DataFrame:
        in_chunk = _in_id_ranges(key[0], chunk)
        n_keys = sum(r.size for r in chunk)
        return materialize(
            probably_among(
                keys_in_range.filter(in_chunk),
                batch_keys.filter(in_chunk),
                n_keys,
                max_words,
            )
        )

    return reduce(
        DataFrame.union,
        map(
            find_chunk_candidates,
            _chunk_ranges(
                _split_oversized_ranges(batch_keys, key[0], ranges, max_keys), max_keys
            ),
        ),
    )


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return exactly the batch rows whose `key` is not in `existing`. Fastest if `existing` is sorted by `key[0]`."""
    return batch.join(
        find_candidate_keys(existing, batch, key), list(key), "left_anti"
    ).select(batch.columns)
