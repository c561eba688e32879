"""Detects benchmark items in training documents using per-passage BM25 retrieval followed by an overlap check.

Words are lowercased and stripped of punctuation before matching. In scripts written without spaces, each character is
a word. The index terms are word unigrams and bigrams. An item's BM25 score is normalized by the score of its own text,
so one threshold works for both short and long items.

Items of similar length share an index, and documents are split into passages sized for each index. Passages overlap by
half, so no leak is lost at a passage boundary. The indexes are broadcast, so the documents are never shuffled.
"""

from collections.abc import Callable, Collection, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordpairs.llm.batches import (
    ROW_KEY_TYPE,
    Columns,
    lengths_to_offsets,
    map_chunks,
    offsets_to_segment_ids,
    concat_ranges,
    row_key,
    select_texts,
)
from wordpairs.llm.bm25 import BlockMaxIndex, compute_bm25_weights
from wordpairs.llm.overlap import ANSWER, FULL, LEAK_KINDS, QUESTION, LeakCriteria
from wordpairs.llm.words import (
    Words,
    repair_utf8,
    split_terms,
    window_hashes,
    extract_words,
)
from wordpairs.operators.joins import broadcast_if_small
from wordpairs.sources.scratch import materialize

DEFAULT_LEAK_CRITERIA = LeakCriteria()
MAX_INDEX_TERMS = 2_000_000

_EVIDENCE_COLUMNS = ["question_overlap", "answer_overlap", "score"]
_LEAK_SCHEMA = f"key {ROW_KEY_TYPE}, item_id bigint, kind string, {' double, '.join(_EVIDENCE_COLUMNS)} double"
_SHORTEST_STRIDE, _STRIDE_FACTOR = 128, 4
# Matches a character from a script without spaces, or any non-ASCII character that is not a letter, mark or number.
_STANDALONE_CHAR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split passages (`item_id`, `text`) into a `question` and an `answer`, which is the last quarter of the words."""
    words = extract_words(coalesce("text", lit("")))
    question_length = size(words) - floor(size(words) / 4).cast("int")
    parts = {
        "question": F.slice(words, 1, question_length),
        "answer": F.slice(words, question_length + 1, size(words)),
    }
    return benchmark.select(
        "item_id", *(concat_ws(" ", part).alias(name) for name, part in parts.items())
    )


def tokenize_for_matching(texts: pa.Array) -> Words:
    """Tokenize texts into the normalized words used to match documents against items."""
    return split_terms(
        pc.replace_substring_regex(
            repair_utf8(texts), _STANDALONE_CHAR_PATTERN, r" \1 "
        )
    )


def _terms(words: Words) -> np.ndarray:
    """Interleave hashes: word `i` at index `2 * i`, then the bigram it starts. `n` words span `2 * n - 1` terms."""
    hashes = words.hashes()
    terms = np.zeros(2 * len(hashes), np.uint64)
    terms[::2], terms[1:-1:2] = hashes, window_hashes(hashes, 2)
    return terms.view(np.int64)


class SearchHit(NamedTuple):
    """An item retrieved for a `passage` that starts at `first_word` of the text in `row`. Words are hashed."""

    row: int
    first_word: int
    passage: np.ndarray
    item_id: int | None
    question: np.ndarray
    answer: np.ndarray
    score: float


class _StrideIndex:
    """BM25 index of the items whose spans fit in `stride` words, plus the data needed to verify a hit."""

    def __init__(
        self,
        items: pa.Table,
        stride: int,
        doc_freqs: pa.Table,
        stats: dict,
        criteria: LeakCriteria,
    ) -> None:
        terms = items["terms"].combine_chunks()
        self._terms = terms.flatten().to_numpy()
        self._bounds = lengths_to_offsets(pc.list_value_length(terms).to_numpy())
        self._item_ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._stride = stride

        item = offsets_to_segment_ids(self._bounds)
        is_word = (np.arange(len(item)) - self._bounds[item]) % 2 == 0
        occurrences = pa.table({"item": item, "term": self._terms, "is_word": is_word})
        postings = (
            occurrences.group_by(occurrences.column_names)
            .aggregate([([], "count_all")])
            .join(doc_freqs, "term")
        )
        item, term, is_word, term_freq, doc_freq = (
            column.to_numpy() for column in postings.columns
        )
        weights = compute_bm25_weights(
            term_freq,
            doc_freq,
            np.diff(self._bounds)[item],
            stats["items"],
            stats["mean_length"],
        )
        weights /= np.bincount(item, weights)[item]
        # A unigram is more common in other texts than a bigram with the same document frequency in the benchmark.
        self.index = BlockMaxIndex(
            term, item, weights, doc_freq + is_word, criteria.min_score
        )

    def hits(self, terms: np.ndarray, doc_offsets: np.ndarray) -> Iterator[SearchHit]:
        """Yield the hits for each passage of the documents delimited by `doc_offsets`, measured in words."""
        n_passages = np.maximum(
            (np.diff(doc_offsets) - 1) // self._stride, np.diff(doc_offsets) > 0
        )
        rows = np.repeat(np.arange(len(n_passages)), n_passages)
        word_starts = doc_offsets[rows] + self._stride * concat_ranges(
            np.zeros_like(n_passages), n_passages
        )
        starts = 2 * word_starts
        ends = 2 * np.minimum(word_starts + 2 * self._stride, doc_offsets[rows + 1]) - 1
        for passage, item, score in self.index.search(terms, starts, ends):
            item_words = self._terms[
                self._bounds[item] : self._bounds[item + 1] : 2
            ].view(np.uint64)
            passage_words = terms[starts[passage] : ends[passage] : 2].view(np.uint64)
            row = int(rows[passage])
            parts = np.split(item_words, [self._asked[item]])
            yield SearchHit(
                row,
                int(word_starts[passage] - doc_offsets[row]),
                passage_words,
                self._item_ids[item],
                *parts,
                score,
            )


class BenchmarkSearcher:
    """Searches texts for a set of benchmark items, using one index per range of item lengths."""

    def __init__(
        self, items: pa.Table, doc_freqs: pa.Table, stats: dict, criteria: LeakCriteria
    ) -> None:
        # Items of similar length also have similar weights, which keeps the block-max bounds tight.
        items = items.take(pc.sort_indices(pc.list_value_length(items["terms"])))
        spans = criteria.span(
            (pc.list_value_length(items["terms"]).to_numpy().astype(np.int64) + 1) // 2
        )
        self.shelves = []
        self.test = criteria
        stride = _SHORTEST_STRIDE
        start = 0
        while start < len(items):
            if (end := int(np.searchsorted(spans, stride, "right"))) > start:
                self.shelves.append(
                    _StrideIndex(items[start:end], stride, doc_freqs, stats, criteria)
                )
            stride, start = stride * _STRIDE_FACTOR, end

    def hits(self, texts: pa.Array) -> Iterator[SearchHit]:
        """Yield a hit for each item and passage that reach the minimum score."""
        words = tokenize_for_matching(texts)
        terms = _terms(words)
        for stride_index in self.shelves:
            yield from stride_index.hits(terms, words.bounds)

    def leaks(self, chunk: pa.RecordBatch) -> Columns:
        """Return the verified leaks in a chunk of documents, keeping the most severe per document and item id."""
        best = {}
        for hit in self.hits(chunk["text"]):
            if leak := self.test.verify(hit.question, hit.answer, hit.passage):
                best[hit.row, hit.item_id] = max(
                    best.get((hit.row, hit.item_id), ()), (*leak, hit.score)
                )
        kinds, *evidence = (
            np.array(list(best.values())).reshape(-1, 1 + len(_EVIDENCE_COLUMNS)).T
        )
        return {
            "key": chunk["key"].take(np.array([row for row, _ in best], int)),
            "item_id": [item_id for _, item_id in best],
            "kind": [LEAK_KINDS[int(kind)] for kind in kinds],
            **dict(zip(_EVIDENCE_COLUMNS, evidence, strict=True)),
        }


def _extract_item_terms(chunk: pa.RecordBatch) -> Columns:
    words = tokenize_for_matching(chunk["text"])
    n_terms = np.maximum(2 * np.diff(words.bounds) - 1, 0)
    terms = pa.ListArray.from_arrays(
        lengths_to_offsets(n_terms),
        _terms(words)[concat_ranges(2 * words.bounds[:-1], n_terms)],
    )
    return {
        "item_id": chunk["item_id"],
        "terms": terms,
        "asked": np.diff(tokenize_for_matching(chunk["question"]).bounds),
    }


def _build_searchers(
    items: DataFrame, criteria: LeakCriteria, max_index_terms: int
) -> Iterator[BenchmarkSearcher]:
    """Yield one searcher per shard of the distinct, non-empty items. All use benchmark-wide BM25 statistics."""
    question = coalesce("question", lit(""))
    text = concat_ws(" ", "question", "answer")
    texts = items.select(
        col("item_id").cast("long"), question.alias("question"), text.alias("text")
    ).distinct()
    item_terms = map_chunks(
        texts, _extract_item_terms, "item_id bigint, terms array<bigint>, asked bigint"
    )
    item_terms = materialize(item_terms.filter("size(terms) > 0"))
    stats = (
        item_terms.selectExpr("count(*) AS items", "avg(size(terms)) AS mean_length")
        .first()
        .asDict()
    )
    doc_freqs = (
        item_terms.select(explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .count()
    )
    n_shards = int(stats["items"] * (stats["mean_length"] or 0)) // max_index_terms + 1
    for shard_id in range(n_shards):
        shard = item_terms.filter(
            pmod(xxhash64("item_id", "terms"), lit(n_shards)) == shard_id
        )
        if len(shard_items := shard.toArrow()):
            shard_doc_freqs = doc_freqs.join(
                shard.select(explode("terms").alias("term")).distinct(), "term"
            )
            yield BenchmarkSearcher(
                shard_items, shard_doc_freqs.toArrow(), stats, criteria
            )


def search_shards(
    docs: DataFrame,
    items: DataFrame,
    search_fn: Callable[[BenchmarkSearcher, pa.RecordBatch], Columns],
    schema: str,
    criteria: LeakCriteria,
    max_index_terms: int,
) -> DataFrame:
    """Apply `search_fn` to every index shard and chunk of (`key`, `text`) rows, and union the materialized results."""
    spark = docs.sparkSession
    texts = select_texts(docs, row_key(docs).alias("key"))

    def search_shard(searcher: BenchmarkSearcher) -> DataFrame:
        broadcast_searcher = spark.sparkContext.broadcast(searcher)
        result = materialize(
            map_chunks(
                texts, lambda chunk: search_fn(broadcast_searcher.value, chunk), schema
            )
        )
        broadcast_searcher.destroy()
        return result

    shard_results = [
        *map(search_shard, _build_searchers(items, criteria, max_index_terms))
    ] or [spark.createDataFrame([], schema)]
    return reduce(DataFrame.union, shard_results)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = DEFAULT_LEAK_CRITERIA,
    max_index_terms: int = MAX_INDEX_TERMS,
) -> DataFrame:
    """Return `kind`, `question_overlap`, `answer_overlap` and `score` for each document `key` and leaked `item_id`.

    `items` has `item_id`, `question` and `answer`. A null question or answer is treated as empty, items without words
    never match, duplicate items count once, and the most severe leak is kept for items that share an id. A benchmark
    larger than `max_index_terms` is indexed in shards of that size, which takes one pass over the documents per shard
    and produces the same results.
    """
    shard_leaks = search_shards(
        docs, items, BenchmarkSearcher.leaks, _LEAK_SCHEMA, criteria, max_index_terms
    )
    most_severe = F.max(
        struct(
            array_position(lit(list(LEAK_KINDS)), col("kind")).alias("gravity"),
            "kind",
            *_EVIDENCE_COLUMNS,
        )
    )
    merged = shard_leaks.groupBy("key", "item_id").agg(most_severe.alias("leak"))
    return merged.select("key", "item_id", "leak.*").drop("gravity")


def contamination_report(
    docs: DataFrame, leaks: DataFrame, kinds: Collection[str] = (FULL,)
) -> DataFrame:
    """Return each row's `doc_id`, whether it is `contaminated` by leaks of the given `kinds`, and their `item_ids`.

    Regardless of `kinds`, `question_only_ids` and `answer_only_ids` list the partial leaks, and `question_overlap`,
    `answer_overlap` and `score` are the maximum over all leaks, or 0 if there are none. Id lists are sorted ascending
    and exclude nulls. Null or empty text is never contaminated, and neither is any text when there are no items.
    """

    def collect_item_ids(leak_kinds: Collection[str]) -> Column:
        return sort_array(
            collect_set(when(col("kind").isin(*leak_kinds), col("item_id")))
        )

    kinds_by_column = {
        "item_ids": kinds,
        "question_only_ids": [QUESTION],
        "answer_only_ids": [ANSWER],
    }
    per_document = leaks.groupBy("key").agg(
        bool_or(col("kind").isin(*kinds)).alias("contaminated"),
        *(
            collect_item_ids(leak_kinds).alias(name)
            for name, leak_kinds in kinds_by_column.items()
        ),
        *(F.max(name).alias(name) for name in _EVIDENCE_COLUMNS),
    )
    joined = docs.select(row_key(docs).alias("key")).join(per_document, "key", "left")
    id_columns = (
        coalesce(name, array().cast("array<bigint>")).alias(name)
        for name in kinds_by_column
    )
    return (
        joined.select("key.doc_id", "contaminated", *id_columns, *_EVIDENCE_COLUMNS)
        .fillna(0.0, _EVIDENCE_COLUMNS)
        .fillna(False)
    )


def _count_item_words(chunk: pa.RecordBatch) -> Columns:
    return {
        "item_id": chunk["item_id"],
        "n_words": np.diff(tokenize_for_matching(chunk["text"]).bounds),
    }


def item_report(items: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `n_words`, leak counts (`n_full`, `n_question`, `n_answer`) and `first_doc_id` for each `item_id`.

    Review this before dropping documents: an item without words never matches, and a one- or two-word item with many
    leaks is more likely a common phrase. Items that share an id, including null, get one row with their minimum word
    count. Corpus rows with the same id and text count once. The result is empty if there are no items.
    """
    texts = items.select(
        col("item_id").cast("long"), concat_ws(" ", "question", "answer").alias("text")
    )
    word_counts = map_chunks(texts, _count_item_words, "item_id bigint, n_words bigint")
    combined = word_counts.unionByName(
        leaks.select("item_id", "kind", "key.doc_id"), allowMissingColumns=True
    )
    return combined.groupBy("item_id").agg(
        F.min("n_words").alias("n_words"),
        *(
            count_if(col("kind") == kind).alias(f"n_{kind}")
            for kind in reversed(LEAK_KINDS)
        ),
        F.min("doc_id").alias("first_doc_id"),
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, kinds: Collection[str] = (FULL,)
) -> DataFrame:
    """Drop rows with a leak of the given `kinds`, leaving the other rows unchanged."""
    contaminated_keys = broadcast_if_small(
        leaks.filter(col("kind").isin(*kinds)).select("key")
    )
    return docs.join(
        contaminated_keys, row_key(docs) == contaminated_keys["key"], "left_anti"
    )
