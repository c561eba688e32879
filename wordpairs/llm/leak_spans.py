"""Locate and redact leaked benchmark items, so that one leak does not require dropping a whole document.

Reuses the search from `decontamination`. Offsets are computed only for texts that contain a leak.
"""

from collections.abc import Collection
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    length,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from wordpairs.llm.batches import ROW_KEY_TYPE, Columns, lengths_to_offsets, row_key
from wordpairs.llm.decontamination import (
    DEFAULT_LEAK_CRITERIA,
    MAX_INDEX_TERMS,
    BenchmarkSearcher,
    tokenize_for_matching,
    search_shards,
)
from wordpairs.llm.overlap import FULL, LeakCriteria, merge_intervals
from wordpairs.llm.text_statistics import let
from wordpairs.sources.scratch import materialize

_SPAN_SCHEMA = f"key {ROW_KEY_TYPE}, item_id bigint, start int, end int, excerpt binary"
# Token count when a character is placed between two letters: 1 if it joins them, 2 for a separator, 3 if it is a token.
_JOINS, _SEPARATES = 1, 2


def word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the words from `tokenize_for_matching`, even for invalid UTF-8."""
    code_points = np.frombuffer(
        text.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
        "<u4",
    )
    distinct, codes = np.unique(code_points, return_inverse=True)
    chars = [
        chr(code_point).encode(errors="surrogateescape") for code_point in distinct
    ]
    probes = pa.array(
        [f"a{char.decode(errors='replace')}a" for char in chars], pa.string()
    )
    char_classes = np.diff(tokenize_for_matching(probes).bounds)[codes]
    offsets = lengths_to_offsets(np.fromiter(map(len, chars), int)[codes])
    is_joined = np.zeros(len(offsets), bool)
    is_joined[1:-1] = (char_classes[:-1] == _JOINS) & (char_classes[1:] == _JOINS)
    in_word = char_classes != _SEPARATES
    return (
        offsets[:-1][in_word & ~is_joined[:-1]],
        offsets[1:][in_word & ~is_joined[1:]],
    )


def _find_chunk_spans(
    searcher: BenchmarkSearcher, chunk: pa.RecordBatch, kinds: Collection[str]
) -> Columns:
    word_spans: dict[tuple, set] = {}
    for hit in searcher.hits(chunk["text"]):
        for start, end in searcher.test.locate(
            hit.question, hit.answer, hit.passage, kinds
        ):
            word_spans.setdefault((hit.row, hit.item_id), set()).add(
                (hit.first_word + start, hit.first_word + end)
            )
    spans = []
    for row, leaks in groupby(sorted(word_spans, key=itemgetter(0)), itemgetter(0)):
        text = chunk["text"][row].as_buffer().to_pybytes()
        word_starts, word_ends = word_offsets(text)
        for _, item_id in leaks:
            starts, ends = np.array([*word_spans[row, item_id]]).T
            _, starts, ends = merge_intervals(np.zeros_like(starts), starts, ends)
            byte_spans = zip(
                word_starts[starts].tolist(), word_ends[ends - 1].tolist(), strict=True
            )
            spans += [
                (row, item_id, start, end, text[start:end]) for start, end in byte_spans
            ]
    columns = {
        name: [span[i] for span in spans]
        for i, name in enumerate(("item_id", "start", "end", "excerpt"), 1)
    }
    return {
        "key": chunk["key"].take(np.array([row for row, *_ in spans], int)),
        **columns,
    }


def find_leak_spans(
    docs: DataFrame,
    items: DataFrame,
    kinds: Collection[str] = (FULL,),
    criteria: LeakCriteria = DEFAULT_LEAK_CRITERIA,
    max_index_terms: int = MAX_INDEX_TERMS,
) -> DataFrame:
    """Return one row per leak span: the document `key`, `item_id`, `start` and `end` byte offsets, and `excerpt`.

    A span runs from the first to the last matching word of a passage that meets the criteria for one of the `kinds`,
    including any edited words in between. Overlapping or adjacent spans of the same item id are merged. Null and empty
    texts have no spans, rows with the same id and text are deduplicated, and items are handled as in `find_leaks`.
    """
    spans = search_shards(
        docs,
        items,
        partial(_find_chunk_spans, kinds=tuple(kinds)),
        _SPAN_SCHEMA,
        criteria,
        max_index_terms,
    )
    return spans.distinct().withColumn(
        "excerpt", make_valid_utf8(col("excerpt").cast("string"))
    )


def redact_leak_spans(
    docs: DataFrame, spans: DataFrame, marker: str = " "
) -> DataFrame:
    """Replace each span, or group of overlapping spans, in `text` with one `marker`. All other data is unchanged.

    The spans are materialized first, so the documents are shuffled only if the spans really are too large to broadcast.
    """
    sorted_bounds = (
        sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end")
    )
    bounds = materialize(
        spans.select("key", "start", "end")
        .distinct()
        .groupBy("key")
        .agg(*sorted_bounds)
    )

    def redact(text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return when(
                start <= end, substring(text, start + 1, end - start).cast("string")
            )

        # With starts and ends sorted independently, text is kept exactly where an end is at or before the next start.
        segments = zip_with(
            array_prepend(bounds["ends"], 0),
            array_append(bounds["starts"], length(text)),
            slice_text,
        )
        return array_join(segments, marker)

    text = when(bounds["key"].isNull(), docs["text"]).otherwise(
        let(docs["text"].cast("binary"), redact)
    )
    joined = docs.join(bounds, row_key(docs) == bounds["key"], "left")
    return joined.select(struct(docs["*"]).withField("text", text).alias("row")).select(
        "row.*"
    )
