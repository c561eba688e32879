"""Tests for token counts, token files and the range coder, using the tokenizers library and round trips."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_ROWS, sort_rows, random_text
from wordpairs.llm.queries import CASED_TOKENIZER, FOLDED_TOKENIZER
from wordpairs.llm.range_coder import (
    MAX_BLOCK_TOKENS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from wordpairs.llm.token_counts import count_tokens
from wordpairs.llm.token_files import read_token_files, write_token_files
from wordpairs.llm.tokenizing import Encoder, resolve_tokenizer_path

FRAGMENTS = [
    *"aJZ9 .,'=|<>\n\t\r\x0b\x00\x1cÉßÿ×Σİ½😀日\x85\xa0\u1680\u2003\u2028\u3000\u0301\u030c\u0338\u200b",
    *(
        "  ",
        "'s",
        "'LL",
        "word",
        " Word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
BLOCKS = st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=150)


@cache
def definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


@cache
def encoder(name: str) -> Encoder:
    """Return an encoder with a cache small enough to force frequent resets."""
    return Encoder(definition(name), max_cache_bytes=20_000)


def ids_of(text: str | None, name: str = CASED_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [CASED_TOKENIZER, FOLDED_TOKENIZER])
@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_cached_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts), end_id=2)
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == [
        [*ids_of(text, name), 2] for text in texts
    ]


@pytest.mark.parametrize("name", [CASED_TOKENIZER, FOLDED_TOKENIZER])
def test_latin_character_encoding_matches_reference_tokenizer(name):
    text = " ".join(
        f"a{chr(code_point)}{chr(code_point)}" for code_point in range(0x180)
    )
    assert encoder(name).encode(pa.array([text]), end_id=2)[0].tolist() == [
        *ids_of(text, name),
        2,
    ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(CASED_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one, two\nthree").ids
    assert Encoder(json.dumps(config)).encode(pa.array(["one, two\nthree"]), end_id=2)[
        0
    ].tolist() == [*expected, 2]


@pytest.mark.parametrize("table_size", [0, 40, 100_000])
def test_token_counts_are_exact_for_any_table_size(odd_docs, table_size):
    counts_df = count_tokens(
        odd_docs, resolve_tokenizer_path(CASED_TOKENIZER), table_size
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(counts_df) == sort_rows(expected)


def test_count_tokens_avoids_shuffle_and_handles_empty_input(
    spark, small_tables, no_docs
):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert "Exchange" not in get_final_plan(
        count_tokens(docs_df, resolve_tokenizer_path(CASED_TOKENIZER))
    )
    assert (
        collect_sorted_rows(
            count_tokens(no_docs, resolve_tokenizer_path(CASED_TOKENIZER))
        )
        == []
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(BLOCKS, min_size=1, max_size=5))
def test_blocks_round_trip_individually_and_in_batches(id_lists):
    blocks = encode_blocks([np.array(ids, np.uint32) for ids in id_lists])
    assert [ids.tolist() for ids in decode_blocks(blocks)] == id_lists
    assert encode_blocks([np.array(id_lists[-1], np.uint32)]) == blocks[-1:]
    assert decode_blocks(blocks[-1:])[0].tolist() == id_lists[-1]


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    size = MAX_BLOCK_TOKENS
    # The last source contains every bigram of its IDs, so predicting the next ID needs an order-2 context.
    sources = [
        rng.permutation(size),
        rng.geometric(0.5, size),
        np.zeros(size, int),
        np.arange(size) % 200,
    ]
    sources.append(np.resize([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], size))
    blocks = encode_blocks(sources)
    assert all(
        (ids == source).all()
        for ids, source in zip(decode_blocks(blocks), sources, strict=True)
    )
    assert (
        np.array([8 * len(block) / size for block in blocks])
        < [22, 2.2, 0.05, 0.9, 0.3]
    ).all()


def test_detects_block_corruption_and_truncation_at_any_offset():
    (block,) = encode_blocks([np.arange(40) % 7])
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_blocks(
                [block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]]
            )
        with pytest.raises(CorruptBlockError):
            decode_blocks([block[:offset]])


def test_token_files_store_all_tokens_in_doc_id_order(
    spark, frame, odd_docs, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    extra_rows = [(1000 - i, random_text(i, i)) for i in range(50)]
    docs_df = odd_docs.unionByName(
        frame(DOCS_SCHEMA, extra_rows), allowMissingColumns=True
    )
    write_token_files(
        docs_df,
        f"{tmp_path}/ids",
        resolve_tokenizer_path(FOLDED_TOKENIZER),
        end_id=2,
        block_tokens=32,
    )
    stored = read_token_files(spark, f"{tmp_path}/ids").orderBy("start").collect()

    assert spark.read.parquet(f"{tmp_path}/ids/shards").count() > 1
    assert [row.start for row in stored] == np.cumsum(
        [0] + [row.n_tokens for row in stored]
    )[:-1].tolist()
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in stored]
    assert sort_keys == sorted(sort_keys)
    expected = [
        (doc_id, [*ids_of(text, FOLDED_TOKENIZER), 2])
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ) == sort_rows(expected)


def test_empty_token_dataset_can_be_read_but_not_overwritten(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, f"{tmp_path}/ids", resolve_tokenizer_path(FOLDED_TOKENIZER), end_id=2
    )
    assert collect_sorted_rows(read_token_files(spark, f"{tmp_path}/ids")) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            no_docs,
            f"{tmp_path}/ids",
            resolve_tokenizer_path(FOLDED_TOKENIZER),
            end_id=2,
        )
