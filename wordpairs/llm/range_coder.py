"""A range coder for blocks of token ids, driven by the adaptive model in `context_mixing`.

The model is reset for each block and is platform-independent, so any block can be decoded on its own on any machine.
Coding is sequential within a block, so it is vectorized across blocks, with one block per array lane.

A block consists of a header with two checksums, its sorted distinct ids (delta-encoded), and the range-coded payload.
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from wordpairs.llm.batches import lengths_to_offsets
from wordpairs.llm.context_mixing import (
    MAX_BLOCK_TOKENS,
    Predictor,
    compute_symbol_intervals,
)

# Prefix: magic bytes, CRC-32 of the rest of the block. Header: id count, alphabet size in bytes, CRC-32 of the ids.
_PREFIX = struct.Struct("<4sI")
_HEADER = struct.Struct("<HII")
_MAGIC = b"TRC1"
_LONG_GAP = 255

# Lanes are transposed in strips small enough to fit in the CPU cache.
_TRANSPOSE_STRIP_SIZE = 32

# The range stays in [2 ** 31, 2 ** 63). When it falls below that, it is renormalized by shifting out 32 bits.
_MIN_RANGE_BITS, _WORD_BITS = 31, 32
_MIN_RANGE = 1 << _MIN_RANGE_BITS
_FULL_RANGE = (1 << 63) - 1
_JUST_OVER_ONE = 1 + 2.0**-26


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def _range_per_unit(span: np.ndarray, total_freq: np.ndarray) -> np.ndarray:
    """Return the range per unit of frequency. Uses float division for speed, biased so it never overestimates."""
    return (span.astype(np.float64) / (total_freq * _JUST_OVER_ONE)).astype(np.int64)


def _encode_lanes(intervals: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """Range-encode each lane's first `lengths` steps. An interval holds the cumulative, symbol and total frequency."""
    n_steps, n_lanes, _ = intervals.shape
    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, _FULL_RANGE)
    words = np.zeros(n_steps * n_lanes, np.uint64)
    cursor = np.arange(n_lanes)
    lanes_by_length = {
        length: np.flatnonzero(lengths == length) for length in set(lengths.tolist())
    }
    payloads = [b""] * n_lanes
    for step, (cum_freq, freq, total_freq) in enumerate(
        intervals.transpose(0, 2, 1), 1
    ):
        unit = _range_per_unit(span, total_freq)
        low += (unit * cum_freq).view(np.uint64)
        span = unit * freq

        (renorm_lanes,) = (span < _MIN_RANGE).nonzero()
        renorm_low = low[renorm_lanes]
        positions = cursor[renorm_lanes]
        words[positions], cursor[renorm_lanes] = (
            renorm_low >> _MIN_RANGE_BITS,
            positions + n_lanes,
        )
        low[renorm_lanes] = (renorm_low & (_MIN_RANGE - 1)) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
        for lane in lanes_by_length.get(step, ()):
            payloads[lane] = _resolve_carries(
                words[lane : cursor[lane] : n_lanes].copy(), int(low[lane])
            )
    return payloads


def _resolve_carries(words: np.ndarray, low: int) -> bytes:
    """Combine 33-bit words and the final `low` into one number, carrying each word's top bit into the previous word."""
    digits, carries = (
        int.from_bytes(part.astype(">u4").tobytes())
        for part in (words, words >> _WORD_BITS)
    )
    number = (
        (digits + (carries << _WORD_BITS)) << (_MIN_RANGE_BITS + _WORD_BITS)
    ) + low
    return number.to_bytes(4 * len(words) + 8)


def _decode_lanes(
    payloads: Sequence[bytes], n_steps: int, alphabet_sizes: np.ndarray
) -> np.ndarray:
    """Decode `n_steps` symbols into one column per payload. Symbols past the end of a shorter payload are arbitrary."""
    model = Predictor(alphabet_sizes, n_steps)
    words = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
    cursor = lengths_to_offsets([len(payload) // 4 for payload in payloads])[:-1] + 2
    offset = words[cursor - 2].astype(np.int64) << _WORD_BITS | words[cursor - 1]
    span = np.full(len(payloads), _FULL_RANGE)
    for _ in range(n_steps):
        total_freq = model.predict()
        unit = _range_per_unit(span, total_freq)
        # Only a lane that is past its end can exceed the total frequency and need clamping.
        target_freq = np.minimum(
            (offset // unit).astype(np.uint32), (total_freq - 1).view(np.uint32)
        ).view(np.int32)
        cum_freq, freq = model.accept(target_freq)
        offset -= unit * cum_freq
        span = unit * freq

        (renorm_lanes,) = (span < _MIN_RANGE).nonzero()
        positions = cursor[renorm_lanes]
        offset[renorm_lanes] = offset[renorm_lanes] << _WORD_BITS | words.take(
            positions, mode="clip"
        )
        cursor[renorm_lanes] = positions + 1
        span[renorm_lanes] <<= _WORD_BITS
    return model.symbols


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in strips that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_STRIP_SIZE):
        result[:, start : start + _TRANSPOSE_STRIP_SIZE] = matrix[
            start : start + _TRANSPOSE_STRIP_SIZE
        ].T
    return result


def _pack_alphabet(alphabet: np.ndarray) -> bytes:
    """Delta-encode sorted ids as one byte per delta. A continuation byte of 255 adds to the delta that follows."""
    deltas = alphabet.copy()
    deltas[1:] -= alphabet[:-1]
    n_continuations, remainders = np.divmod(deltas, _LONG_GAP)
    ends = (n_continuations + 1).cumsum()
    packed = np.full(ends[-1], _LONG_GAP, np.uint8)
    packed[ends - 1] = remainders
    return packed.tobytes()


def _unpack_alphabet(packed: bytes) -> np.ndarray:
    deltas = np.frombuffer(packed, np.uint8)
    return np.cumsum(deltas, dtype="<u4")[deltas != _LONG_GAP]


def _prepare_block(ids: np.ndarray) -> tuple[bytes, tuple[np.ndarray, ...]]:
    """Return a block's serialized header and alphabet, along with its symbol intervals."""
    indices = ids.astype(np.int64)
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[indices] = True
    alphabet = np.flatnonzero(is_present)
    id_to_symbol = np.empty(len(is_present), np.int16)
    id_to_symbol[alphabet] = np.arange(len(alphabet))
    packed = _pack_alphabet(alphabet)
    header = _HEADER.pack(
        len(ids), len(packed), zlib.crc32(np.ascontiguousarray(ids, "<u4"))
    )
    return header + packed, compute_symbol_intervals(
        id_to_symbol[indices], len(alphabet)
    )


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to `MAX_BLOCK_TOKENS` ids. Each block's output is independent of the other blocks."""
    lengths = np.array([len(ids) for ids in blocks])
    if not 1 <= lengths.min() <= lengths.max() <= MAX_BLOCK_TOKENS:
        raise ValueError(f"A block holds 1 to {MAX_BLOCK_TOKENS} ids")
    headers = []
    intervals = np.empty((lengths.max(), len(blocks), 3), np.int32)
    # Past the end of a short block, its lane encodes stale buffer contents. That output is discarded.
    strip = np.ones(
        (_TRANSPOSE_STRIP_SIZE, len(intervals) + _TRANSPOSE_STRIP_SIZE, 3), np.int32
    )[:, :-_TRANSPOSE_STRIP_SIZE]
    for start in range(0, len(blocks), _TRANSPOSE_STRIP_SIZE):
        for lane, ids in enumerate(blocks[start : start + _TRANSPOSE_STRIP_SIZE]):
            header, block_intervals = _prepare_block(ids)
            np.stack(block_intervals, axis=1, out=strip[lane, : len(ids)])
            headers.append(header)
        intervals.view("V12")[:, start : start + _TRANSPOSE_STRIP_SIZE] = strip.view(
            "V12"
        )[: len(blocks) - start].swapaxes(0, 1)
    bodies = map(bytes.__add__, headers, _encode_lanes(intervals, lengths))
    return [_PREFIX.pack(_MAGIC, zlib.crc32(body)) + body for body in bodies]


def _parse_block(block: bytes) -> tuple[int, int, np.ndarray, bytes]:
    body = block[_PREFIX.size :]
    if block[: _PREFIX.size] != _PREFIX.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("A token block's bytes do not match their checksum")
    length, alphabet_bytes, checksum = _HEADER.unpack_from(body)
    payload_start = _HEADER.size + alphabet_bytes
    return (
        length,
        checksum,
        _unpack_alphabet(body[_HEADER.size : payload_start]),
        body[payload_start:],
    )


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decode blocks into little-endian 32-bit ids, verifying the checksums of both the encoded bytes and the ids."""
    lengths, checksums, alphabets, payloads = zip(
        *map(_parse_block, blocks), strict=True
    )
    symbols = _blocked_transpose(
        _decode_lanes(
            payloads, max(lengths), np.array([len(alphabet) for alphabet in alphabets])
        )
    )
    decoded = [
        alphabet.take(row[:length])
        for alphabet, row, length in zip(alphabets, symbols, lengths, strict=True)
    ]
    if tuple(map(zlib.crc32, decoded)) != checksums:
        raise CorruptBlockError("A token block's ids do not match their checksum")
    return decoded
