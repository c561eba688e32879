"""Vectorized pre-tokenization with the standard byte-level BPE split pattern.

The pattern matches a contraction; a run of letters, numbers or other symbols with an optional leading space; or a run
of whitespace. Match boundaries can therefore be derived from the neighbouring character classes, so a whole chunk is
split at once without running a regular expression.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordpairs.llm.batches import binary_array, byte_view
from wordpairs.llm.words import repair_utf8

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_ASCII_CLASSES = bytes(
    _LETTER * (char in string.ascii_letters)
    + _NUMBER * (char in string.digits)
    + _SPACE * (char in string.whitespace)
    for char in map(chr, range(256))
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte of valid UTF-8: letter, number, space, or 0 for anything else."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    chars = binary_array(data[non_ascii], offsets).view(pa.large_string())
    masks = [
        np.asarray(predicate(chars))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    ]
    classes[non_ascii] = np.repeat(
        np.select(masks, [_LETTER, _NUMBER, _SPACE]), np.diff(offsets)
    )
    return classes


def split_pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all `SPLIT_PATTERN` matches as bytes, and each text's offsets into them. Invalid UTF-8 is repaired."""
    data, offsets = byte_view(repair_utf8(texts))
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    class_changes = (classes[1:] != classes[:-1]) & ~is_boundary[1:-1]
    is_boundary[1:-1] |= class_changes & (data[:-1] != ord(" "))

    # Split off the last whitespace character before non-whitespace. It has up to two continuation bytes.
    last_spaces = np.flatnonzero(class_changes & (classes[:-1] == _SPACE))
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 0b10
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    remaining_bytes = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for i, letter in enumerate(suffix, 1):
            matches = matches[data[matches + i] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
