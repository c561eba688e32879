"""A compact hash table of byte strings with vectorized batch lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordpairs.llm.batches import binary_array, byte_view
from wordpairs.llm.words import hash_spans

NOT_FOUND = -1


def _hash(strings: pa.Array) -> np.ndarray:
    data, offsets = byte_view(strings)
    return hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `start` and return the buffer, reallocating to at least twice its size if it is too small."""
    end = start + len(values)
    if end > len(buffer):
        existing = buffer[:start]
        buffer = np.zeros(max(end, 2 * len(buffer)), buffer.dtype)
        buffer[:start] = existing
    buffer[start:end] = values
    return buffer


class StringList:
    """Byte strings stored contiguously in buffers that grow geometrically to avoid a copy on every append."""

    def __init__(self) -> None:
        self._data = np.zeros(0, np.uint8)
        self._bounds = np.zeros(1, np.int64)
        self._size = 0

    def __len__(self) -> int:
        return self._size

    @property
    def nbytes(self) -> int:
        return int(self._bounds[self._size]) + 8 * self._size

    def extend(self, strings: pa.Array) -> None:
        (data, offsets), used_bytes = byte_view(strings), self._bounds[self._size]
        self._data = _write_to_buffer(self._data, used_bytes, data)
        self._bounds = _write_to_buffer(self._bounds, self._size, used_bytes + offsets)
        self._size += len(strings)

    def take(self, indices: np.ndarray) -> pa.Array:
        return binary_array(self._data, self._bounds[: self._size + 1]).take(indices)


class StringTable:
    """Assigns ids to strings in insertion order, using open addressing over flat arrays.

    Each entry has about 30 bytes of overhead. Strings are compared in full, so hash collisions cause no false matches.
    """

    def __init__(self) -> None:
        self._strings = StringList()
        self._hashes = np.empty(0, np.int64)
        self._slots = np.full(1, NOT_FOUND, np.int32)

    def __len__(self) -> int:
        return len(self._strings)

    @property
    def nbytes(self) -> int:
        return self._strings.nbytes + 8 * len(self) + self._slots.nbytes

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the id of each string, or `NOT_FOUND` if it is not in the table."""
        hashes = _hash(strings)
        ids = np.full(len(strings), NOT_FOUND)
        pending = np.arange(len(strings))
        probe_offset = 0
        while len(pending):
            stored_ids = self._slots[
                (hashes[pending] + probe_offset) & (len(self._slots) - 1)
            ]
            pending = pending[stored_ids != NOT_FOUND]
            stored_ids = stored_ids[stored_ids != NOT_FOUND]
            is_match = self._hashes[stored_ids] == hashes[pending]
            is_match[is_match] = np.asarray(
                pc.equal(
                    self._strings.take(stored_ids[is_match]),
                    strings.take(pending[is_match]),
                )
            )
            ids[pending[is_match]] = stored_ids[is_match]
            pending = pending[~is_match]
            probe_offset = probe_offset + 1
        return ids

    def add(self, strings: pa.Array) -> np.ndarray:
        """Insert strings and return their ids. The strings must be distinct and not already in the table."""
        ids = pending = np.arange(len(self), len(self) + len(strings))
        self._hashes = _write_to_buffer(self._hashes, len(self), _hash(strings))
        self._strings.extend(strings)
        if 2 * len(self) > len(self._slots):
            self._slots = np.full(2 << len(self).bit_length(), NOT_FOUND, np.int32)
            pending = np.arange(len(self))
        probe_offset = 0
        while len(pending):
            slots = (self._hashes[pending] + probe_offset) & (len(self._slots) - 1)
            is_empty = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_empty]] = pending[is_empty]
            pending = pending[self._slots[slots] != pending]
            probe_offset = probe_offset + 1
        return ids
