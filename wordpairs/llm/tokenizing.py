"""Byte-level BPE that encodes each distinct pre-token once per worker and matches the `tokenizers` library's ids.

BPE never merges across the boundaries of its split pattern, so the raw bytes of a text are split wherever such a
boundary is guaranteed. Nearly every resulting piece is a single pre-token. A piece that contains several, such as
`"x2"`, is cached as one entry, and the library splits it on a cache miss.
"""

import json
import os
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wordpairs.llm.batches import binary_array, byte_view
from wordpairs.llm.string_table import NOT_FOUND, StringList, StringTable

MAX_CACHE_BYTES = 96 << 20

# Normalizer and pre-tokenizer configs of the two tokenizer families with known split boundaries.
_CASED_LAYOUT = None, {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_UNCASED_LAYOUT = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# UTF-8 lead bytes of the combining accents, some of which compose with only the upper or lower case of a letter.
_ACCENT_LEAD_BYTES = b"\xcc", b"\xcd"
_CASE_FOLD_TABLE = bytes(range(256)).lower().replace(b"\n", b" ")
_BEFORE_SPACE, _BEFORE_MARK = 1, 2
# Latin-1 letters in UTF-8.
_PLAIN_WORD_PATTERN = r"(?:[A-Za-z]|\xC3[^\x97\xB7])+"

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens. Text `t` is `codes[bounds[t]:bounds[t + 1]]`, as indices into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A tokenizer with a bounded pre-token cache. Texts are passed unsplit to tokenizers of an unknown family."""

    def __init__(self, definition: str, max_cache_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_cache_bytes = max_cache_bytes
        self._empty_cache()

        config = json.loads(definition)
        layout = (config["normalizer"], config["pre_tokenizer"])
        added_tokens = config["added_tokens"]
        self._folds = layout == _UNCASED_LAYOUT
        self._can_cut = layout in (_CASED_LAYOUT, _UNCASED_LAYOUT) and all(
            map(_is_standalone_token, added_tokens)
        )
        self._plain = (
            (r"\A\s*" if self._folds else r"\A ?") + _PLAIN_WORD_PATTERN + r"\z"
        )
        self._case_marks = [
            *_ACCENT_LEAD_BYTES,
            *(token["content"].encode().lower() for token in added_tokens),
        ]
        punctuation = set(string.punctuation).difference(
            *(token["content"] for token in added_tokens)
        )
        self._may_start = bytes(
            _BEFORE_SPACE * (chr(byte) in string.whitespace)
            + _BEFORE_MARK * (chr(byte) in punctuation)
            for byte in range(256)
        )
        self._may_end = bytes(
            _BEFORE_SPACE * (byte > 0x20) + _BEFORE_MARK * bytes([byte]).isalnum()
            for byte in range(256)
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Split before whitespace that follows non-whitespace, and before punctuation after a letter or digit."""
        data, offsets = byte_view(texts)
        if self._folds and self._can_cut:
            folded = (
                self._fold(data[start:end].tobytes())
                for start, end in pairwise(offsets.tolist())
            )
            data = np.frombuffer(b"".join(folded), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            raw = data.tobytes()
            may_end = np.frombuffer(raw.translate(self._may_end), np.uint8)
            may_start = np.frombuffer(raw.translate(self._may_start), np.uint8)
            is_boundary[1:-1] = (may_end[:-1] & may_start[1:]) != 0
            lead_offsets = np.flatnonzero(data >= 0xC2)
            lead_offsets = lead_offsets[
                np.isin(data[lead_offsets], list(_UNICODE_SPACE_LEAD_BYTES))
            ]
            is_boundary[
                np.minimum(lead_offsets + 2 + (data[lead_offsets] >= 0xE0), len(data))
            ] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the 32-bit token ids of distinct pre-tokens as bytes, using the cache. A full cache is cleared."""
        if self._cached.nbytes + self._cached_ids.nbytes > self._max_cache_bytes:
            self._empty_cache()
        indices = self._cached.find(pre_tokens)
        misses = np.flatnonzero(indices == NOT_FOUND)
        is_plain = (
            np.asarray(pc.match_substring_regex(pre_tokens.take(misses), self._plain))
            & self._can_cut
        )
        for positions, encode in (
            (misses[is_plain], self._merge_words),
            (misses[~is_plain], self._encode_pieces),
        ):
            pieces = pre_tokens.take(positions)
            self._cached_ids.extend(_ids_to_binary(encode(pieces.to_pylist())))
            indices[positions] = self._cached.add(pieces)
        return self._cached_ids.take(indices)

    def lengths_of(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token counts of distinct pre-tokens."""
        return pc.binary_length(self.ids_of(pre_tokens)).to_numpy() // 4

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with `end_id` after each text, and the text offsets."""
        pre_tokens = self.pre_tokenize(texts)
        data, byte_offsets = byte_view(
            self.ids_of(pre_tokens.distinct).take(pre_tokens.codes)
        )
        text_offsets = byte_offsets[pre_tokens.bounds] // 4
        return np.insert(
            data.view("<u4"), text_offsets[1:], end_id
        ), text_offsets + np.arange(len(text_offsets))

    def _empty_cache(self) -> None:
        self._cached, self._cached_ids = StringTable(), StringList()

    def _fold(self, text: bytes) -> bytes:
        """Lowercase A-Z early to reduce cache entries, unless that could affect a combining accent or added token."""
        folded = text.translate(_CASE_FOLD_TABLE)
        return (
            text
            if any(
                marker[:1] in folded and marker in folded for marker in self._case_marks
            )
            else folded
        )

    def _encode_pieces(self, pieces: list[bytes]) -> Iterable[Iterable[int]]:
        texts = (piece.decode(errors="replace") for piece in pieces)
        return (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )

    def _merge_words(self, words: list[bytes]) -> Iterable[Iterable[int]]:
        """Run only the BPE model. Normalizing and splitting dominate the library's time; plain words need neither."""
        joined = b",".join([*words, b""])
        if self._folds:
            joined = "".join(joined.decode().lower().split()).encode()
        byte_level_words = (
            joined.decode("latin-1").translate(_BYTE_LEVEL_ALPHABET).split(",")[:-1]
        )
        get_id = attrgetter("id")
        return (
            map(get_id, tokens)
            for tokens in map(self._tokenizer.model.tokenize, byte_level_words)
        )


def _ids_to_binary(id_lists: Iterable[Iterable[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return binary_array(np.array(ids, "<u4"), np.array(offsets))


def _is_standalone_token(added_token: dict) -> bool:
    """Return whether an added token matches on its bytes alone and cannot be split or mistaken for a plain word."""
    content = added_token["content"]
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )
    return (
        not is_context_sensitive
        and content.split() == [content]
        and not content.isalpha()
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON file to the executors. Its size is bounded by the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this process's encoder. Spark reuses Python workers, so its cache persists across tasks."""
    return Encoder(definition)
