"""Clusters near-duplicate documents with bottom-k MinHash, verifying every match against the full shingle sets.

1. Identical texts are deduplicated into one node with one sketch.
2. Sketch values go into an inverted index. Prefix filtering indexes a node under only enough of its rarest values
   to find every similar node, so boilerplate yields no candidates. Posting lists with the same first node form a bucket.
3. Within each bucket (`neighbourhood`), `linking` filters pairs by their union estimate and verifies them by exact
   Jaccard similarity. Posting lists are never truncated.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from wordpairs.llm.batches import Columns, map_chunks, select_texts
from wordpairs.llm.bottom_k import ShingleSimilarity
from wordpairs.llm.linking import Linker
from wordpairs.llm.words import WORD_PATTERN
from wordpairs.operators.joins import broadcast_if_small, join_aggregate
from wordpairs.sources.scratch import materialize, release

DEFAULT_SIMILARITY = ShingleSimilarity()


def _text_digest(docs: DataFrame) -> Column:
    return unhex(sha2(coalesce(docs["text"], lit("")), 256))


def _node_key() -> Column:
    """Build the join key for a node's representative rows. It includes the id to avoid skew from duplicate texts."""
    return struct("first_doc", "digest").alias("key")


def _select_representatives(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Select one representative `row` for each node `key`."""
    key = struct(
        docs["doc_id"].cast("long").alias("first_doc"),
        _text_digest(docs).alias("digest"),
    )
    return (
        docs.select(struct("*").alias("row"), key.alias("key"))
        .join(keys, "key")
        .dropDuplicates(["key"])
    )


def _sketch_distinct_texts(docs: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return one row per distinct text, with `digest`, `node`, `first_doc`, `n_shingles` and `sketch`."""

    def sketch_chunk(chunk: pa.RecordBatch) -> Columns:
        sets = list(similarity.hashed_sets(chunk["text"]))
        sizes = [len(hashes) for hashes in sets]
        sketches = [hashes[: similarity.sketch_size] for hashes in sets]
        return {
            "doc_id": chunk["doc_id"],
            "digest": chunk["digest"],
            "n_shingles": sizes,
            "sketch": sketches,
        }

    schema = "doc_id bigint, digest binary, n_shingles bigint, sketch array<bigint>"
    sketched = map_chunks(
        select_texts(docs, _text_digest(docs).alias("digest")), sketch_chunk, schema
    )
    sketch_aggs = (any_value(name).alias(name) for name in ("n_shingles", "sketch"))
    distinct = sketched.groupBy("digest").agg(
        F.min("doc_id").alias("first_doc"), *sketch_aggs
    )
    return materialize(distinct.withColumn("node", monotonically_increasing_id()))


def _assign_buckets(nodes: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Assign buckets so that any two similar nodes share one. Returns `neighbourhood`, `node` and `n_shingles`."""
    postings = nodes.select("node", explode("sketch").alias("value"))
    value_stats = postings.groupBy("value").agg(
        count("*").alias("holders"), F.min("node").alias("neighbourhood")
    )
    value_stats = materialize(value_stats.filter("holders > 1"))
    rarest_first = sort_array(
        collect_list(struct("holders", "value", "neighbourhood"))
    ).neighbourhood
    shared = (
        postings.join(value_stats, "value")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )

    # Values unique to a node are the rarest, so they count toward its prefix length without adding a bucket.
    sketch_size = least(col("n_shingles"), lit(similarity.sketch_size)).cast("int")
    prefix_length = greatest(
        similarity.indexed_values(sketch_size) - (sketch_size - size("shared")), lit(0)
    )
    bucket = explode(array_distinct(F.slice("shared", 1, prefix_length))).alias(
        "neighbourhood"
    )
    members = materialize(
        shared.join(nodes.select("node", "n_shingles"), "node").select(
            bucket, "node", "n_shingles"
        )
    )
    release(value_stats)
    return members


def _build_profiles(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the `sketch` and `text` of each bucketed `node`. The steps share a key, so texts are shuffled once."""
    candidates = materialize(
        nodes.join(broadcast_if_small(members.select("node")), "node", "left_semi")
    )
    texts = _select_representatives(
        select_texts(docs), broadcast_if_small(candidates.select(_node_key()))
    )
    with_sketches = texts.join(candidates.select(_node_key(), "node", "sketch"), "key")
    profiles = materialize(with_sketches.select("node", "sketch", "row.text"), "zstd")
    release(candidates)
    return profiles


def _cluster_texts(
    docs: DataFrame, similarity: ShingleSimilarity, tile_docs: int
) -> DataFrame:
    """Return `first_doc`, `digest`, `n_shingles` and `keeper` (the cluster representative's key) per distinct text."""
    nodes = _sketch_distinct_texts(docs, similarity)
    members = _assign_buckets(nodes, similarity)
    profiles = _build_profiles(docs, nodes, members)
    components = Linker(profiles, similarity, tile_docs).components(members)
    release(members, profiles)

    labelled = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    sort_key = struct(col("first_doc").isNull().alias("unnamed"), "first_doc", "digest")
    representatives = labelled.groupBy("component").agg(F.min(sort_key).alias("keeper"))
    clusters = join_aggregate(labelled, representatives, ["component"])
    clusters = materialize(
        clusters.select("first_doc", "digest", "n_shingles", "keeper")
    )
    release(nodes)
    return clusters


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = DEFAULT_SIMILARITY,
    tile_docs: int = 512,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true for rows with that id. A text with
    no words forms its own cluster. A null id labels a cluster only if it has no other id. Rows that share an id are
    clustered by their own texts, and duplicate rows get identical results. `tile_docs` affects only performance.
    """
    clusters = _cluster_texts(docs, similarity, tile_docs)
    doc_digests = docs.select(
        col("doc_id").cast("long"), _text_digest(docs).alias("digest")
    )
    component = when(col("n_shingles") > 0, col("keeper.first_doc")).otherwise(
        col("doc_id")
    )
    cluster_cols = component.alias("component_id"), component.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    return doc_digests.join(clusters, "digest").select(
        "doc_id", "n_shingles", *cluster_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = DEFAULT_SIMILARITY,
    tile_docs: int = 512,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster of `cluster_near_duplicates`, plus every row with no words.

    The row with the smallest id is kept, with ties broken by the smallest text digest.
    """
    clusters = _cluster_texts(docs, similarity, tile_docs)
    representative_keys = clusters.filter(
        "n_shingles > 0 AND digest = keeper.digest"
    ).select(_node_key())
    docs_without_words = docs.filter(
        ~coalesce(docs["text"].rlike(WORD_PATTERN), lit(False))
    )
    return (
        _select_representatives(docs, representative_keys)
        .select("row.*")
        .union(docs_without_words)
    )
