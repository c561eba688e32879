"""Vectorized word tokenization and hashing for batches of texts. A word is a run of anything but ASCII whitespace."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from wordpairs.llm.batches import binary_array, byte_view, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
_IS_TERM_BYTE = bytes(
    chr(byte) not in string.whitespace + string.punctuation for byte in range(256)
)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def extract_words(text: Column) -> Column:
    """Extract the words of a text column as an array. Runs in the JVM."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, vectorized across spans and reading eight bytes at a time."""
    lengths = ends - starts
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        (uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LEADING_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining two shorter windows, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    return rolling_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN + right)
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed as one flat sequence.

    Word `i` is `data[edges[2 * i]:edges[2 * i + 1]]`. Text `t` contains the words from `bounds[t]` to `bounds[t + 1]`
    and starts at byte offset `origins[t]`.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.edges[::2], self.edges[1::2])

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the words at `indices`, or of all words by default."""
        words_and_gaps = binary_array(self.data, np.append(self.edges, len(self.data)))
        return words_and_gaps.take(
            2 * (np.arange(self.bounds[-1]) if indices is None else indices)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that lies within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )


def repair_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        )
    return texts


def split_runs(texts: pa.Array, is_word_byte: bytes) -> Words:
    """Split texts into runs of bytes that map to 1 in the `is_word_byte` lookup table."""
    data, offsets = byte_view(texts)
    data = np.insert(data, offsets[1:], ord(" "))
    text_offsets = offsets + np.arange(len(offsets))
    word_offsets = np.flatnonzero(
        np.diff(
            np.frombuffer(data.tobytes().translate(is_word_byte), bool), prepend=False
        )
    )
    return Words(
        data,
        word_offsets,
        np.searchsorted(word_offsets, text_offsets) // 2,
        text_offsets,
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, without normalization."""
    return split_runs(texts, _IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> Words:
    """Repair invalid UTF-8, lowercase the texts, and split them on ASCII whitespace and punctuation."""
    return split_runs(pc.utf8_lower(repair_utf8(texts)), _IS_TERM_BYTE)
