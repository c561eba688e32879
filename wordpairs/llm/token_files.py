"""Read and write range-coded token ids, ordered by document id.

A token folder has two Parquet tables, so that Spark's committer makes the write safe to retry on any file system.

- `frames`: batches of consecutive whole documents. Each row has its `shard`, its `start` token offset within the
  shard, the `doc_ids`, their `lengths`, and their concatenated token ids as `blocks` encoded by `range_coder`.
- `shards`: each shard's global `start` token offset and its `n_tokens`.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, xxhash64

from wordpairs.llm.batches import (
    Columns,
    arrow_schema,
    binary_array,
    lengths_to_offsets,
    map_chunk_stream,
    select_texts,
)
from wordpairs.llm.range_coder import decode_blocks, encode_blocks
from wordpairs.llm.tokenizing import broadcast_tokenizer, worker_encoder
from wordpairs.operators.joins import broadcast_if_small
from wordpairs.shipping import ship_library
from wordpairs.sources.filesystem import require_absent

FRAME_SCHEMA = "shard int, start bigint, doc_ids array<bigint>, lengths array<bigint>, blocks array<binary>"
_DOCUMENT_SCHEMA = "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary"

# Blocks per vectorized codec call, enough to amortize the overhead of each NumPy call.
_NUM_LANES = 2000
# Frames are large and already compressed, and a reader holds a whole row group in memory.
_FRAME_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

Frame = TypeVar("Frame")


def _transcode_frames(
    frames: Iterable[tuple[Frame, list]], codec: Callable[[list], list]
) -> Iterator[tuple[Frame, list]]:
    """Encode or decode each frame's blocks with `codec`, batching enough frames to fill the vector lanes."""
    frames = iter(frames)
    while True:
        frame_sizes, blocks = [], []
        for frame, frame_blocks in frames:
            frame_sizes.append((frame, len(frame_blocks)))
            blocks += frame_blocks
            if len(blocks) >= _NUM_LANES:
                break
        if not blocks:
            return
        batch_starts = range(0, len(blocks), 2 * _NUM_LANES)
        transcoded = (
            block
            for start in batch_starts
            for block in codec(blocks[start : start + batch_starts.step])
        )
        yield from (
            (frame, list(islice(transcoded, size))) for frame, size in frame_sizes
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 4096,
) -> None:
    """Tokenize every row, append `end_id` and write the ids to a new folder, one shard per range of `doc_id`.

    Null document ids sort first, and ties are broken by the hash of the text. A null or empty text is stored
    as `end_id` alone.
    """
    spark = docs.sparkSession
    require_absent(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Columns, list[np.ndarray]]]:
        shard, start = TaskContext.get().partitionId(), 0
        for chunk in chunks:
            ids, offsets = worker_encoder(tokenizer.value).encode(chunk["text"], end_id)
            index = {
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "lengths": [np.diff(offsets)],
            }
            yield {"shard": [shard], "start": [start], **index}, np.split(
                ids, range(0, len(ids), block_tokens)[1:]
            )
            start += len(ids)

    def encode(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {**frame, "blocks": [blocks]}
            for frame, blocks in _transcode_frames(tokenize(chunks), encode_blocks)
        )

    sorted_df = select_texts(docs, xxhash64("text").alias("tie")).orderBy(
        "doc_id", "tie"
    )
    map_chunk_stream(sorted_df, encode, FRAME_SCHEMA).write.options(
        **_FRAME_WRITE_OPTIONS
    ).parquet(f"{folder}/frames")

    lengths = _read_frames(spark, folder).select(
        "shard", explode("lengths").alias("length")
    )
    # There is only one row per write task, so an unpartitioned window is safe.
    shards = lengths.groupBy("shard").agg(F.sum("length").alias("n_tokens"))
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{folder}/shards")


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(f"{folder}/frames")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids` (little-endian, 32 bits each).

    A corrupt block fails the read with `CorruptBlockError`.
    """
    ship_library(spark)
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            (frame, frame.pop("blocks"))
            for batch in batches
            for frame in batch.to_pylist()
        )
        for frame, blocks in _transcode_frames(frames, decode_blocks):
            offsets = lengths_to_offsets(frame["lengths"])
            shard = np.full(len(offsets) - 1, frame["shard"])
            ids = binary_array(np.concatenate(blocks), offsets)
            columns = [
                shard,
                frame["doc_ids"],
                frame["start"] + offsets[:-1],
                frame["lengths"],
                ids,
            ]
            yield from pa.table(columns, schema=schema).to_batches()

    shards = spark.read.parquet(f"{folder}/shards").select(
        "shard", col("start").alias("shard_start")
    )
    documents = _read_frames(spark, folder).mapInArrow(decode, _DOCUMENT_SCHEMA)
    joined_df = documents.join(broadcast_if_small(shards, max_rows=5_000_000), "shard")
    return joined_df.select(
        "doc_id", expr("shard_start + start").alias("start"), "n_tokens", "ids"
    )
