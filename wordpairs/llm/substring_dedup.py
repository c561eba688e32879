"""Removes every passage that occurs more than once, using a count-min sketch as a prefilter for exact matching.

1. Split the corpus into partitions of bounded size, sketch each partition's windows, and merge the sketches.
2. Select the candidate windows that the merged sketch counts at least twice: all duplicates and a few false positives.
3. Group the candidates by their exact words. Adjacent windows overlap, so they are shuffled together as one run of
   text, partitioned by anchor: the minimum hash of a short n-gram in the window. Equal windows have equal anchors.
4. Report back only the unique windows. Each has a single location, so even a passage found in a third of all
   documents is counted by partial aggregation, without collecting its locations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from wordpairs.llm.batches import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    lengths_to_offsets,
    byte_view,
    map_cogroups,
    map_groups,
    iter_chunk_ranges,
    concat_ranges,
    row_key,
    select_texts,
)
from wordpairs.llm.count_min import PIECE_SCHEMA, CountMinSketch
from wordpairs.llm.words import Words, rolling_reduce, split_words, window_hashes
from wordpairs.operators.joins import broadcast_if_small
from wordpairs.operators.ranking import top_k
from wordpairs.sources.scratch import materialize, release

_CANDIDATE_RUN_SCHEMA = "doc_id bigint, text_hash bigint, start int, n_windows int, anchor bigint, words string"
_DEDUPLICATED_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"
_ANCHOR_WORDS = 8


def _sketch_partition(docs: pa.Table, sketch: CountMinSketch, window: int) -> Columns:
    words = split_words(docs["text"].combine_chunks())
    return sketch.sketch(
        docs["part"][0].as_py(),
        window_hashes(words.hashes(), window)[words.window_starts(window)],
    )


def _find_candidate_runs(
    docs: pa.Table, merged: pa.Table, sketch: CountMinSketch, window: int
) -> Columns:
    """Find runs of consecutive windows that may be duplicates and share an anchor."""
    words = split_words(docs["text"].combine_chunks())
    hashes = words.hashes()
    starts = words.window_starts(window)
    starts = starts[
        sketch.maybe_repeated(window_hashes(hashes, window)[starts], merged)
    ]
    ngram_size = min(_ANCHOR_WORDS, window)
    anchors = rolling_reduce(
        window_hashes(hashes, ngram_size), window - ngram_size + 1, np.minimum
    )[starts].view(np.int64)
    rows = np.searchsorted(words.bounds, starts, "right") - 1
    run_offsets = np.flatnonzero(
        (np.diff(starts, prepend=-2) - 1)
        | np.diff(anchors, prepend=0)
        | np.diff(rows, prepend=0)
    )
    n_windows, starts, rows = (
        np.diff(run_offsets, append=len(starts)),
        starts[run_offsets],
        rows[run_offsets],
    )
    lengths = n_windows + window - 1
    run_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), words.strings(concat_ranges(starts, lengths))
    )
    text = pc.binary_join(run_words, pa.scalar(b" ", pa.large_binary())).view(
        pa.large_string()
    )
    location_columns = {
        name: docs[name].take(rows) for name in ("doc_id", "text_hash")
    } | {"start": starts - words.bounds[rows]}
    return location_columns | {
        "n_windows": n_windows,
        "anchor": anchors[run_offsets],
        "words": text,
    }


def _count_by_key(df: DataFrame, key_columns: list[str], copies: Column) -> DataFrame:
    """Count occurrences per key. The location columns are only meaningful for keys that occur once."""
    location_columns = (
        F.min(name).alias(name) for name in ("doc_id", "text_hash", "start")
    )
    return df.groupBy(key_columns).agg(F.sum(copies).alias("copies"), *location_columns)


def _find_unique_windows(
    candidate_runs: DataFrame, window: int, max_anchor_stretches: int
) -> DataFrame:
    """Return the locations of windows that occur once. Windows with a skewed anchor are shuffled individually."""

    def select_unique_windows(runs: DataFrame) -> DataFrame:
        exploded = runs.withColumn("words", split("words", " "))
        exploded = exploded.withColumn(
            "step", explode(sequence(lit(0), col("n_windows") - 1))
        )
        window_text = concat_ws(" ", F.slice("words", col("step") + 1, window))
        windows = exploded.withColumns(
            {"window": window_text, "start": expr("start + step")}
        )
        return _count_by_key(windows, ["anchor", "window"], col("copies")).filter(
            "copies = 1"
        )

    distinct_runs = materialize(
        _count_by_key(candidate_runs, ["anchor", "n_windows", "words"], lit(1)), "zstd"
    )
    skewed_anchors = (
        distinct_runs.groupBy("anchor")
        .count()
        .filter(col("count") > max_anchor_stretches)
    )
    skewed_anchors = broadcast_if_small(materialize(skewed_anchors.select("anchor")))
    regular_runs, skewed_runs = (
        distinct_runs.join(skewed_anchors, "anchor", how)
        for how in ("left_anti", "left_semi")
    )
    return (
        select_unique_windows(regular_runs.repartition("anchor"))
        .union(select_unique_windows(skewed_runs))
        .select("doc_id", "text_hash", "start")
    )


def _assign_partitions(
    docs: DataFrame, window: int, part_bytes: int
) -> tuple[DataFrame, int, int]:
    """Assign a `part` to each text long enough for a window. Return the texts, partition count and total bytes.

    Identical rows share a partition. If they would exceed its size, only two copies are kept, which is enough to
    detect every duplicate.
    """
    texts = (
        select_texts(docs, row_key(docs).alias("key"))
        .drop("doc_id")
        .filter(octet_length("text") >= 2 * window - 1)
    )
    sizes = texts.groupBy("key").agg(
        count("*").alias("copies"), F.max(octet_length("text")).alias("size")
    )
    sizes = materialize(
        sizes.withColumn(
            "overfills", expr(f"copies > 2 AND copies * size > {part_bytes}")
        )
    )
    totals = sizes.selectExpr(
        "coalesce(sum(size * IF(overfills, 2, copies)), 0)", "any(overfills)"
    )
    n_bytes, has_skewed_keys = totals.first()
    if has_skewed_keys:
        skewed_keys = broadcast_if_small(sizes.filter("overfills"))
        capped_duplicates = top_k(
            texts.join(skewed_keys, "key", "left_semi"), ["key"], ["key"], 2
        ).drop("rank")
        texts = texts.join(skewed_keys, "key", "left_anti").union(capped_duplicates)
    n_partitions = max(
        n_bytes // part_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        texts.select(
            "key.*", "text", pmod(xxhash64("key"), lit(n_partitions)).alias("part")
        ),
        n_partitions,
        n_bytes,
    )


def _find_repeats(
    docs: DataFrame,
    window: int,
    part_bytes: int,
    cells_per_byte: float,
    max_fan: int,
    max_anchor_stretches: int,
) -> DataFrame:
    """Return, per document `key`, the candidate runs (`suspects`) and the starts of their unique windows (`lone`)."""
    texts, n_partitions, n_bytes = _assign_partitions(docs, window, part_bytes)
    sketch = CountMinSketch(int(cells_per_byte * n_bytes) + 1, n_partitions, max_fan)
    partial_sketches = map_groups(
        texts,
        ["part"],
        partial(_sketch_partition, sketch=sketch, window=window),
        PIECE_SCHEMA,
    )
    merged = sketch.full_cells(partial_sketches)
    find_candidates = partial(_find_candidate_runs, sketch=sketch, window=window)
    candidate_runs = materialize(
        map_cogroups(
            texts, ["part"], merged, ["source"], find_candidates, _CANDIDATE_RUN_SCHEMA
        ),
        "zstd",
    )

    unique_windows = _find_unique_windows(candidate_runs, window, max_anchor_stretches)
    locations = candidate_runs.drop("anchor", "words").unionByName(
        unique_windows, allowMissingColumns=True
    )
    is_unique = col("n_windows").isNull()
    repeats = locations.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        collect_set(when(~is_unique, struct("start", "n_windows"))).alias("suspects"),
        collect_list(when(is_unique, col("start"))).alias("lone"),
    )
    repeats = materialize(repeats)
    release(candidate_runs)
    return repeats


def _covered_spans(
    candidate_runs: pa.StructArray, unique_starts: pa.Array, window: int
) -> np.ndarray:
    """Return the maximal [start, end) word ranges covered by repeated windows."""
    candidate_starts = concat_ranges(
        candidate_runs.field("start").to_numpy(),
        candidate_runs.field("n_windows").to_numpy(),
    )
    starts = np.sort(
        candidate_starts[~np.isin(candidate_starts, unique_starts.to_numpy())]
    )
    is_boundary = (
        np.diff(starts, prepend=-window - 1, append=np.iinfo(np.int32).max) > window
    )
    return np.stack(
        [starts[is_boundary[:-1]], starts[is_boundary[1:]] + window], axis=1
    )


def _remove_spans(words: Words, row: int, spans: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace. If a span ends the text, also strip the whitespace before it."""
    start_word, end_word = words.bounds[row : row + 2]
    starts = np.append(
        words.edges[2 * start_word : 2 * end_word : 2], words.origins[row + 1] - 1
    )
    retained_ranges = np.concatenate(
        [[words.origins[row]], starts[spans.ravel()], starts[-1:]]
    ).reshape(-1, 2)
    text = b"".join(words.data[start:stop].tobytes() for start, stop in retained_ranges)
    return text.rstrip() if spans[-1, 1] == end_word - start_word else text


def _deduplicate_texts(
    texts: pa.Array, candidate_runs: pa.Array, unique_starts: pa.Array, window: int
) -> Iterator[Columns]:
    for start, end in iter_chunk_ranges(byte_view(texts)[1], CHUNK_BYTES):
        words = split_words(texts[start:end])
        output_texts = texts[start:end].cast(pa.binary()).to_pylist()
        n_removed = np.zeros(end - start, np.int64)
        removed = [[]] * (end - start)
        for row in np.flatnonzero(candidate_runs[start:end].is_valid()):
            spans = _covered_spans(
                candidate_runs[start + row].values,
                unique_starts[start + row].values,
                window,
            )
            if len(spans):
                output_texts[row], n_removed[row] = (
                    _remove_spans(words, row, spans),
                    np.diff(spans).sum(),
                )
                removed[row] = list(map(tuple, spans.tolist()))
        text = pa.array(output_texts, pa.binary()).view(pa.string())
        yield {
            "text": text,
            "n_words": np.diff(words.bounds),
            "n_removed": n_removed,
            "removed": removed,
        }


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    part_bytes: int = 4 << 20,
    cells_per_byte: float = 4,
    max_fan: int = 1024,
    max_anchor_stretches: int = 64,
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    All occurrences are removed, and duplicates are detected on the original input. Each row is returned with its input
    columns in the `original` struct, plus the remaining `text`, `n_words` before removal, `n_removed` and the `removed`
    word ranges. Whitespace between the remaining words is preserved. A null text stays null and has zero words, a text
    shorter than the window is unchanged, and windows in duplicate rows count as duplicates of each other.

    The other parameters only affect performance: `part_bytes` is the bytes of text per partition, `cells_per_byte` the
    sketch width per byte of the corpus, `max_fan` the number of sketches merged per task, and `max_anchor_stretches`
    the number of distinct runs above which an anchor is treated as skewed and spread across tasks.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    repeats = _find_repeats(
        docs, window, part_bytes, cells_per_byte, max_fan, max_anchor_stretches
    )
    schema = arrow_schema(_DEDUPLICATED_SCHEMA)

    @arrow_udf(_DEDUPLICATED_SCHEMA)
    def deduplicate(
        texts: pa.Array, candidate_runs: pa.Array, unique_starts: pa.Array
    ) -> pa.Array:
        chunks = _deduplicate_texts(
            texts.fill_null(""), candidate_runs, unique_starts, window
        )
        return pa.concat_arrays(
            [pa.record_batch(columns, schema).to_struct_array() for columns in chunks]
        )

    docs_with_repeats = docs.select(
        struct("*").alias("original"), row_key(docs).alias("key")
    ).join(repeats, "key", "left")
    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    deduped = docs_with_repeats.select(
        "original",
        deduplicate.asNondeterministic()("original.text", "suspects", "lone").alias(
            "cut"
        ),
    )
    text = when(col("original.text").isNotNull(), col("cut.text"))
    return deduped.select(
        "original", text.alias("text"), "cut.n_words", "cut.n_removed", "cut.removed"
    )
