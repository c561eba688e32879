"""Mines collocations per language: frequent word n-grams that are strongly associated across every split point.

1. The frequent words of all languages are ranked by frequency, and the corpus is encoded with the ranks as ids.
2. Each task pre-aggregates adjacent id pairs with `pair_tiles`, so only the counts of distinct pairs are shuffled.
3. The frequent pairs are ranked in turn, and the corpus is re-encoded with their ids. Adjacent ids now overlap in all
   but one word, so repeating the step finds phrases one word longer, on a progressively smaller corpus.

No frequent phrase is missed, since its prefix and suffix are at least as frequent (the Apriori property).
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    struct,
    unhex,
    when,
)

from wordpairs.llm.batches import Columns, binary_array, map_chunk_stream, map_chunks
from wordpairs.llm.id_runs import (
    UnitSequence,
    iter_id_batches,
    flatten_ids,
    pair_positions,
    encode_as_ids,
)
from wordpairs.llm.pair_tiles import count_pairs
from wordpairs.llm.words import split_runs
from wordpairs.operators.joins import Scope, broadcast_if_small, join_aggregate
from wordpairs.operators.ranking import with_rank
from wordpairs.sources.scratch import materialize, release

UNKNOWN_LANGUAGE = "und"

_SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_IS_DELIMITER_BYTE = bytes(chr(byte) in _SEGMENT_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    chr(byte) not in _SEGMENT_DELIMITERS + string.whitespace for byte in range(256)
)
_ID_BATCH_SIZE = 1 << 21
_WHOLE_TABLE = Scope((), bounded=True)
_PER_LANGUAGE = Scope(("lang",))


def _word_units(chunk: pa.RecordBatch) -> UnitSequence:
    """Split texts into words, leaving a position gap between segments. Each key has the form `<word> <language>`."""
    words = split_runs(pc.ascii_lower(chunk["text"]), _IS_WORD_BYTE)
    languages = chunk["lang"].dictionary_encode()
    word_codes = words.strings().dictionary_encode()
    n_languages = len(languages.dictionary)
    lang_codes = np.repeat(languages.indices.to_numpy(), np.diff(words.bounds))
    encoded = pa.array(
        word_codes.indices.to_numpy().astype(np.int64) * n_languages + lang_codes
    ).dictionary_encode()
    word_idx, lang_idx = np.divmod(encoded.dictionary.to_numpy(), n_languages)
    key_parts = word_codes.dictionary.take(word_idx), languages.dictionary.cast(
        pa.large_binary()
    ).take(lang_idx)
    keys = pc.binary_join_element_wise(*key_parts, pa.scalar(b" ", pa.large_binary()))

    segment_ends = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(_IS_DELIMITER_BYTE), bool)
    )
    strides = np.ones(len(lang_codes) + 1, np.int64)
    strides[words.bounds] = strides[
        np.searchsorted(words.edges, segment_ends, "right") // 2
    ] = 2
    return UnitSequence(keys, encoded.indices.to_numpy(), np.cumsum(strides[:-1]))


def _pair_units(chunk: pa.RecordBatch) -> UnitSequence:
    """Extract adjacent id pairs. Each key holds the two ids as 8-byte big-endian integers."""
    ids = flatten_ids(chunk)
    positions = pair_positions(ids)
    pairs = np.column_stack([ids[positions], ids[positions + 1]]).astype(">i8").ravel()
    # Keys are not deduplicated: Arrow's short-string hash collides heavily on keys that are mostly zeros.
    return UnitSequence(
        binary_array(pairs, np.arange(0, len(pairs) + 1, 2)),
        np.arange(len(positions)),
        positions,
    )


def _count_chunk_words(chunk: pa.RecordBatch) -> Columns:
    units = _word_units(chunk)
    return {"key": units.keys, "count": np.bincount(units.codes)}


def _count_adjacent_pairs(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for ids in iter_id_batches(chunks, _ID_BATCH_SIZE):
        positions = pair_positions(ids)
        yield count_pairs(ids[positions], ids[positions + 1])


def _assign_frequency_ids(counts: DataFrame) -> DataFrame:
    return with_rank(counts, col("count"), ["key"], _WHOLE_TABLE, "id")


def _frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Build the unigram level. Every level has `id`, `key`, `lang`, `phrase`, `count`, `n`, `heads` and `tails`."""
    partials = map_chunks(texts, _count_chunk_words, "key binary, count bigint")
    counts = partials.groupBy("key").agg(F.sum("count").alias("count"))
    language = expr(
        "string(substring(key, octet_length(substring_index(string(key), ' ', 1)) + 2))"
    ).alias("lang")
    # Rare words are only needed for the language totals, so collapse them into one row per language.
    grouped = counts.groupBy(
        language, when(col("count") >= min_count, col("key")).alias("key")
    )
    counts = materialize(grouped.agg(F.sum("count").alias("count")))
    totals = broadcast_if_small(counts.groupBy("lang").agg(F.sum("count").alias("n")))
    words = _assign_frequency_ids(counts.filter("key IS NOT NULL")).join(totals, "lang")
    phrase_cols = {
        "phrase": expr("substring_index(string(key), ' ', 1)"),
        "heads": array().cast("array<bigint>"),
    }
    return materialize(words.withColumns(phrase_cols).withColumn("tails", col("heads")))


def _frequent_pairs(
    runs: DataFrame, prev_level: DataFrame, min_count: int
) -> DataFrame:
    """Build the next level. `left` and `right` are the ids of each phrase's prefix and suffix in `prev_level`."""
    partials = map_chunk_stream(
        runs.select("ids"),
        _count_adjacent_pairs,
        "left bigint, right bigint, count bigint",
        "ids",
    )
    counts = (
        partials.groupBy("left", "right")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    frequent = materialize(
        counts.withColumn("key", unhex(format_string("%016x%016x", "left", "right")))
    )
    prefixes = prev_level.selectExpr(
        "id AS left",
        "lang",
        "n",
        "phrase AS start",
        "array_append(heads, count) AS heads",
    )
    last_word = "substring_index(phrase, ' ', -1) AS last_word"
    suffixes = prev_level.selectExpr(
        "id AS right", last_word, "array_prepend(tails, count) AS tails"
    )
    joined = (
        _assign_frequency_ids(frequent).join(prefixes, "left").join(suffixes, "right")
    )
    level = materialize(
        joined.withColumn("phrase", concat_ws(" ", "start", "last_word")).drop(
            "start", "last_word"
        )
    )
    release(frequent)
    return level


def _with_longer_count(level: DataFrame, next_level: DataFrame) -> DataFrame:
    subphrases = next_level.select(explode(array("left", "right")).alias("id"), "count")
    return join_aggregate(
        level,
        subphrases.groupBy("id").agg(F.max("count").alias("longer_count")),
        ["id"],
        "left",
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    max_broadcast_rows: int = 500_000,
) -> DataFrame:
    """Return every `phrase` of 2 to `max_words` words whose `count` within a `lang` is at least `min_count`.

    ASCII letters are lowercased. Phrases never cross any of `.,;:!?` or a line break, and overlapping occurrences are
    all counted. `n` is the language's total word count. `heads[k]` and `tails[k]` are the prefix and suffix counts for
    a split after `k + 1` words. `longer_count` is the highest count of a returned phrase containing this one, or 0.

    Reads `text` and `lang`. Null text is treated as empty and null language as `und`. Duplicate rows are all counted.
    `max_broadcast_rows` affects only performance.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase occurs at least once and has at least two words")
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(coalesce("text", lit("")).alias("text"), language.alias("lang"))
    words = _frequent_words(texts, min_count)
    runs = encode_as_ids(texts, "text", _word_units, words, max_broadcast_rows)
    level = _frequent_pairs(runs, words, min_count)
    completed = []
    for _ in range(max_words - 2):
        if level.isEmpty():
            break
        prev_runs = runs
        runs = encode_as_ids(
            runs.select("ids"), "ids", _pair_units, level, max_broadcast_rows
        )
        release(prev_runs)
        prev_level = level
        level = _frequent_pairs(runs, level, min_count)
        completed.append(_with_longer_count(prev_level, level))
    release(runs, words)
    phrases = reduce(
        DataFrame.unionByName,
        completed,
        level.withColumn("longer_count", lit(0).cast("long")),
    )
    return phrases.select(
        "lang", "phrase", "count", "n", "heads", "tails", "longer_count"
    ).fillna({"longer_count": 0})


def score_phrases(phrases: DataFrame, max_inside_percent: int = 100) -> DataFrame:
    """Score `frequent_phrases` by each phrase's lowest-scoring split, adding `score`, `head_count` and `tail_count`.

    A split's score is its scaled lift, `1000 * count * n / (head_count * tail_count)`, computed exactly and rounded
    down; 1000 means independence. Ties go to the first split, and `cut` is the number of words before it. A phrase is
    dropped if a single longer phrase accounts for at least `max_inside_percent` percent of its occurrences.
    """
    decimals = {
        name: f"CAST({name} AS DECIMAL(19, 0))"
        for name in ("count", "n", "head", "tails[k]")
    }
    score_expr = f"1000 * {decimals['count']} * {decimals['n']} DIV ({decimals['head']} * {decimals['tails[k]']})"
    split_expr = f"named_struct('score', {score_expr}, 'cut', k + 1, 'head_count', head, 'tail_count', tails[k])"
    standalone = phrases.filter(
        100 * col("longer_count") < max_inside_percent * col("count")
    )
    scored = standalone.withColumn(
        "weakest", expr(f"array_min(transform(heads, (head, k) -> {split_expr}))")
    )
    return scored.select("lang", "phrase", "count", "n", "weakest.*")


def top_phrases(scored: DataFrame, k: int = 2000) -> DataFrame:
    """Return the top `k` phrases per language with `rank`, by descending score and count, then phrase byte order."""
    return with_rank(
        scored, struct("score", "count"), ["phrase"], _PER_LANGUAGE
    ).filter(col("rank") <= k)
