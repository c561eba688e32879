"""A blocked Bloom filter over binary keys, built with Spark from a table of any size and probed in tasks with NumPy.

Each key sets all its bits in one 64-bit word, so a probe needs one memory read. At two keys per word, the false
positive rate is about 1 in 2,000. Once the filter reaches its maximum size, more keys raise that rate.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from wordpairs.llm.batches import byte_view, map_chunks
from wordpairs.llm.words import hash_spans, mix64

MAX_FILTER_WORDS = 1 << 22

_KEYS_PER_WORD, _MAX_BITS_PER_KEY = 2, 8


def _marks(keys: pa.Array, n_words: int, n_bits: int) -> dict[str, np.ndarray]:
    """Return each key's `word` index and the mask of `bits` it sets in that word."""
    data, bounds = byte_view(keys)
    hashes = hash_spans(data, bounds[:-1], bounds[1:])
    bit_hashes = mix64(hashes)
    bits = np.zeros(len(keys), np.uint64)
    for i in range(n_bits):
        bits |= np.uint64(1) << (bit_hashes >> 6 * i & 63)
    return {"word": (hashes % n_words).view(np.int64), "bits": bits.view(np.int64)}


class KeyFilter:
    """A Bloom filter over a materialized table's non-null binary `key` column, using at most `max_words` words."""

    def __init__(self, keys: DataFrame, max_words: int = MAX_FILTER_WORDS) -> None:
        self.n_keys = keys.count()
        n_words = min(self.n_keys // _KEYS_PER_WORD + 1, max_words)
        n_bits = min(math.ceil(32 * n_words / max(self.n_keys, 1)), _MAX_BITS_PER_KEY)
        self._marks = to_masks = partial(_marks, n_words=n_words, n_bits=n_bits)
        self._words = np.zeros(n_words, np.int64)
        if self.n_keys:
            masks = map_chunks(
                keys.select("key"),
                lambda chunk: to_masks(chunk["key"]),
                "word long, bits long",
                "key",
            )
            words = masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
            self._words[words["word"].to_numpy()] = words["bits"].to_numpy()

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. False positives are possible, but false negatives are not."""
        masks = self._marks(keys)
        return masks["bits"] & ~self._words[masks["word"]] == 0
