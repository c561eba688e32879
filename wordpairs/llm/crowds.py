"""Splits a cluster of overlapping but unlinked documents into small buckets by recursive prefix filtering.

Documents assembled from the same few passages have no rare shingles, but they do have rare combinations of passages.
Shingles that occur in nearly the same documents are grouped into a part. A document's budget is the maximum number of
its shingles that can be missing from a similar document. Under any ordering of the parts, the first part the two share
therefore lies in the prefix that can be reached before the skipped parts exceed that budget. A document is added to the
bucket (inverted list) of every part in its prefix, and a bucket that is still too large is split again on the later
parts with the remaining budget. No similar pair is lost and no bucket is truncated.

A bucket is split only if that reduces the number of comparisons. The `crowd` and `list` columns identify the cluster
and the bucket.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, row_number, xxhash64

from wordpairs.llm.components import connected_components
from wordpairs.operators.joins import join_aggregate
from wordpairs.sources.scratch import materialize, release

# Shingles belong to the same part if this many MinHashes of their document sets match.
_HOLDER_HASHES = 6
# Adding a document to a bucket costs about as much as this many comparisons.
_MEMBERSHIP_COST = 8
_MEMBERSHIP_COLUMNS = ["crowd", "list", "node", "component"]


def _weighted_parts(shingle_sets: DataFrame) -> DataFrame:
    """Group shingles into parts and return the shingle count (`weight`) per `node` and `part`."""
    shingles = materialize(shingle_sets).select(
        "node", explode("shingles").alias("shingle")
    )
    signature = xxhash64(
        *(F.min(xxhash64("node", lit(seed))) for seed in range(_HOLDER_HASHES))
    )
    parts = join_aggregate(
        shingles, shingles.groupBy("shingle").agg(signature.alias("part")), ["shingle"]
    )
    return parts.groupBy("node", "part").agg(count("*").alias("weight"))


def _unresolved_lists(memberships: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the `size` and `cost` of each bucket with documents outside its largest component (`strays`)."""
    component_sizes = memberships.groupBy("list", *extra_keys, "component").count()
    buckets = component_sizes.groupBy("list", *extra_keys).agg(
        F.sum("count").alias("size"), F.max("count").alias("main")
    )
    cost = f"pow(size, 2) - pow(main, 2) + {_MEMBERSHIP_COST} * size AS cost"
    return buckets.filter("size > main").selectExpr(
        "list", *extra_keys, "size", "size - main AS strays", cost
    )


def _rank_parts(entries: DataFrame) -> DataFrame:
    """Rank each document's parts (`place`), most selective first, and compute the budget `left` before each one.

    Parts that occur in most of a bucket are not selective and are dropped. The zero-weight sentinel stays, ranked last.
    """
    part_stats = entries.groupBy("list", "part").agg(
        count("*").alias("holders"), F.max("weight").alias("full_weight")
    )
    selective = join_aggregate(entries, part_stats, ["list", "part"]).filter(
        "4 * holders <= 3 * size OR weight = 0"
    )
    frequency_score = expr("try_divide(holders - 1, pow(full_weight, 2))")
    doc_window = Window.partitionBy("list", "node").orderBy(
        frequency_score.asc_nulls_last(), "part"
    )
    remaining_budget = col("budget") + col("weight") - F.sum("weight").over(doc_window)
    rank = row_number().over(doc_window)
    return materialize(
        selective.select(
            *_MEMBERSHIP_COLUMNS,
            "cost",
            "part",
            "weight",
            rank.alias("place"),
            remaining_budget.alias("left"),
        )
    )


def _split_once(entries: DataFrame, max_unlinked: int) -> tuple[DataFrame, DataFrame]:
    """Run one split round and return the memberships of finished buckets and the entries of those to split again."""
    ranked = _rank_parts(entries)
    parts = ranked.withColumnsRenamed({"list": "parent", "cost": "parent_cost"})
    prefix_parts = parts.filter("left >= 0").withColumn(
        "list", xxhash64("parent", "part")
    )
    buckets = materialize(_unresolved_lists(prefix_parts, "parent", "parent_cost"))
    rejected_splits = (
        buckets.groupBy("parent")
        .agg(expr("sum(cost) >= max(parent_cost) AS is_futile"))
        .filter("is_futile")
    )
    accepted_buckets = join_aggregate(
        buckets, rejected_splits, ["parent"], "left_anti"
    ).drop("parent", "parent_cost")
    memberships = join_aggregate(prefix_parts, accepted_buckets, ["list"])

    unsplit = join_aggregate(
        parts.filter("weight = 0"), rejected_splits, ["parent"]
    ).withColumnRenamed("parent", "list")
    finished = materialize(
        memberships.filter(col("strays") <= max_unlinked)
        .select(_MEMBERSHIP_COLUMNS)
        .union(unsplit.select(_MEMBERSHIP_COLUMNS))
    )
    oversized = memberships.filter(col("strays") > max_unlinked)
    oversized = oversized.selectExpr(
        *_MEMBERSHIP_COLUMNS,
        "size",
        "cost",
        "left AS budget",
        "parent",
        "place AS entered_at",
    )
    next_entries = oversized.join(
        parts.select("parent", "node", "part", "weight", "place"), ["parent", "node"]
    )
    next_entries = materialize(
        next_entries.filter("place > entered_at OR weight = 0").drop(
            "parent", "entered_at", "place"
        )
    )
    release(entries, ranked, buckets)
    return finished, next_entries


def split_large_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold_percent: int,
    max_unlinked: int,
) -> DataFrame:
    """Return new (`neighbourhood`, `node`) rows in which any two similar, unconnected neighbours still share a bucket.

    `members` is materialized and has `neighbourhood`, `node`, `component` and `n_shingles`; `shingle_sets` has their
    hashed `shingles`. Overlapping neighbourhoods form one cluster, which keeps its original buckets unless the new ones
    are cheaper.
    """
    clusters = connected_components(
        members.selectExpr("node", "-1 - neighbourhood AS hub")
    )
    members = members.join(clusters.withColumnRenamed("component", "crowd"), "node")
    docs = members.selectExpr(
        "crowd", "crowd AS list", "node", "component", "n_shingles"
    ).distinct()
    docs = materialize(
        docs.selectExpr(
            *_MEMBERSHIP_COLUMNS,
            f"n_shingles * {100 - threshold_percent} DIV 100 AS budget",
        )
    )
    parts = _weighted_parts(shingle_sets).union(
        docs.selectExpr("node", "0L AS part", "0L AS weight")
    )
    entries = materialize(
        join_aggregate(docs, _unresolved_lists(docs), ["list"]).join(parts, "node")
    )
    new_memberships = []
    while not entries.isEmpty():
        finished, entries = _split_once(entries, max_unlinked)
        new_memberships.append(finished.withColumn("is_new", lit(True)))

    old_memberships = members.withColumnRenamed("neighbourhood", "list").select(
        *_MEMBERSHIP_COLUMNS, lit(False).alias("is_new")
    )
    candidates = reduce(DataFrame.union, new_memberships, old_memberships)
    is_cheaper = expr("sum(IF(is_new, cost, -cost)) < 0 AS is_new")
    choices = (
        _unresolved_lists(candidates, "crowd", "is_new")
        .groupBy("crowd")
        .agg(is_cheaper)
    )
    return materialize(
        join_aggregate(candidates, choices, ["crowd", "is_new"]).selectExpr(
            "list AS neighbourhood", "node"
        )
    )
