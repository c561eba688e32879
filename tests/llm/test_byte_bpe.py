"""Test byte-level BPE against `tiktoken` and a per-word reference implementation, and check lossless round trips."""

import random
from base64 import b64decode
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_rows, random_text
from wordpairs.llm.byte_bpe import (
    _IndexedCorpus,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
)
from wordpairs.llm.merge_replay import Vocabulary, replay_merges
from wordpairs.llm.pre_tokens import SPLIT_PATTERN, split_pre_tokens
from wordpairs.llm.queries import RANK_FILE
from wordpairs.llm.tokenizing import resolve_tokenizer_path

MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
EDGE_CASE_CHARS = "strevmldS'' \n\t1.é²語😀\x00\x1c\x85\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}"


@cache
def vocabulary_of(name: str = RANK_FILE) -> Vocabulary:
    return read_ranks(resolve_tokenizer_path(name))


@cache
def library(name: str = RANK_FILE) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encoded(texts: list[str], name: str = RANK_FILE) -> list[list[int]]:
    corpus = _IndexedCorpus()
    corpus.add(pa.record_batch({"doc_id": range(len(texts)), "text": texts}))
    return next(corpus.encoded(vocabulary_of(name)))["ids"].to_pylist()


def reference_bpe(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), min_size=1, max_size=4))
def test_pre_tokenization_matches_split_pattern(texts):
    words, offsets = split_pre_tokens(pa.array(texts))
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_unicode_character_classes_match_tiktoken():
    chars = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x40000),
            *range(0xE0000, 0xE0200),
        )
    ]
    # Whether the contraction is split identifies punctuation and symbols; adjacent characters distinguish the other classes.
    texts = [
        "".join(f"a{char}'s1{char}1  {char}" for char in chars[i::64])
        for i in range(64)
    ]
    assert encoded(texts) == library().encode_ordinary_batch(texts)


@pytest.mark.parametrize("seed", range(20))
def test_merge_replay_matches_reference_for_random_ranks(seed):
    rng = random.Random(seed)
    # With random ranks, a merge often creates a pair with a lower rank than its own.
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    words = [
        bytes(rng.choices(b"aabc"[: 1 + i % 4], k=rng.randint(1, 40)))
        for i in range(300)
    ]
    ids, offsets = replay_merges(Vocabulary(ranks), pa.array(words, pa.large_binary()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_bpe(word, ranks) for word in words
    ]


@pytest.mark.parametrize("name", [RANK_FILE, MULTILINGUAL_RANK_FILE])
def test_encoding_of_random_token_sequences_matches_tiktoken(name):
    rng = random.Random(1)
    texts = [
        library(name)
        .decode(rng.choices(range(50_000), k=300))
        .replace(" ", " " * (i % 2))
        for i in range(200)
    ]
    assert encoded(texts, name) == library(name).encode_ordinary_batch(texts)


@pytest.mark.parametrize("replay_bytes", [1, 1 << 24])
def test_edge_case_rows_round_trip(odd_docs, configure, replay_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    decoded_df = decode_ids(
        encode_texts(odd_docs, vocabulary_of(), replay_bytes), vocabulary_of()
    )
    expected = [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)
    assert collect_sorted_rows(
        encode_and_decode(odd_docs, vocabulary_of(), replay_bytes)
    ) == sort_rows(expected)


def test_encoding_and_decoding_do_not_shuffle(frame):
    docs = frame(DOCS_SCHEMA, [(i, random_text(i, 50)) for i in range(9)])
    assert "Exchange" not in get_final_plan(
        decode_ids(encode_texts(docs, vocabulary_of()), vocabulary_of())
    )


def test_round_trip_uses_single_map_in_arrow(frame):
    plan = get_final_plan(
        encode_and_decode(frame(DOCS_SCHEMA, [(1, "a text")]), vocabulary_of())
    )
    assert (
        plan.count("MapInArrow") == 1
        and "EvalPython" not in plan
        and "Exchange" not in plan
    )


def test_invalid_utf8_becomes_replacement_characters(frame):
    # The text is corrupted on purpose.
    docs = frame("doc_id bigint, text binary", [(1, b"a\xffb \xe8\xaa")]).withColumn(
        "text", expr("string(text)")
    )
    decoded_df = decode_ids(encode_texts(docs, vocabulary_of()), vocabulary_of())
    assert collect_sorted_rows(decoded_df, "decoded") == [("a�b �".encode(),)]


def test_decode_handles_empty_invalid_and_partial_character_ids(frame):
    lead_byte_id = library().encode_single_token(b"\xe8")
    id_lists = [[], None, [1, None], [1, 50_256], [-1], [lead_byte_id], [lead_byte_id]]
    df = frame(
        "number int, ids array<int>, decoded int",
        [(i, ids, 0) for i, ids in enumerate(id_lists)],
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            decode_ids(df, vocabulary_of()), "number", "decoded"
        )
    ]
    assert decoded == [b"", None, None, None, None, b"\xe8", b"\xe8"]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_sorted_rows(
            decode_ids(encode_texts(no_docs, vocabulary_of()), vocabulary_of())
        )
        == []
    )
    assert collect_sorted_rows(encode_and_decode(no_docs, vocabulary_of())) == []


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
