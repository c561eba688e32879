"""Tests for the array kernels used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import split_on_whitespace
from wordpairs.llm import string_table
from wordpairs.llm.batches import iter_chunk_ranges
from wordpairs.llm.words import split_terms, split_words, window_hashes


@given(st.lists(st.text("ab \t\né\x00\x1c\N{NO-BREAK SPACE}", max_size=30), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert [word.decode() for word in words.strings().to_pylist()] == [
        w for text in texts for w in split_on_whitespace(text)
    ]
    assert np.diff(words.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]


def test_word_hashes_do_not_collide_across_lengths():
    words = [
        char * length + suffix
        for char in "a\x00"
        for length in range(80)
        for suffix in ("b", "c", "\x00")
    ]
    hashes = split_words(pa.array([" ".join(words), "\n".join(words)])).hashes()
    assert len(set(hashes)) == len(set(words))
    assert (hashes[: len(words)] == hashes[len(words) :]).all()


def test_window_hashes_match_iff_windows_are_equal():
    words = np.random.default_rng(0).choice(["a", "b"], 3000).tolist()
    for width in (1, 3, 8, 11):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        hashes = window_hashes(split_words(pa.array([" ".join(words)])).hashes(), width)
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


def test_split_terms_ignores_case_and_punctuation():
    assert split_terms(pa.array(["Él, it's--OK."])).strings().to_pylist() == [
        "él".encode(),
        b"it",
        b"s",
        b"ok",
    ]


def test_split_terms_handles_invalid_utf8():
    texts = pa.array([b"A \xff\xc3 B", b"C"]).view(pa.string())
    assert np.diff(split_terms(texts).bounds).tolist() == [3, 1]


def test_chunk_ranges_cover_each_segment_once():
    assert list(iter_chunk_ranges(np.array([0, 0, 4, 30, 31, 31]), 10)) == [
        (0, 3),
        (3, 5),
    ]
    assert list(iter_chunk_ranges(np.array([0]), 10)) == []


def test_string_table_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(string_table, "_hash", lambda strings: np.full(len(strings), 7))
    table = string_table.StringTable()
    strings = pa.array([b"%d" % i for i in range(50)], pa.large_binary())
    table.add(strings[:3])
    table.add(strings[3:40])
    assert table.find(strings).tolist() == [*range(40), *[string_table.NOT_FOUND] * 10]
