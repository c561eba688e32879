"""Find words with similar follower sets, without collecting a word's followers into a single row or task.

Two similarity joins are provided. Exact prefix filtering (Xiao et al., 2008) is fast for words with rare followers,
but compares all words that have only common ones. MinHash LSH (Broder, 1997) misses a few pairs, but is not slowed
down by common followers.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence

from wordpairs.operators.joins import Scope, join_aggregate, join_in_tiles
from wordpairs.operators.ranking import with_rank
from wordpairs.sources.scratch import materialize

_ROLES = ("small", "large")
_SIZE_ORDER_CONDITION = (
    "small_size < large_size OR small_size = large_size AND small < large"
)
_LINKS_PER_SLICE = 100_000


def _prefix_filter_candidates(
    ranked_followers: DataFrame, min_jaccard: float
) -> DataFrame:
    """Return the (`small`, `large`) word pairs that could reach `min_jaccard`, given followers ranked rarest first.

    Both words must share a follower in their prefixes, with enough followers remaining after it.
    Common followers rank last, so they generate no candidates.
    """
    # Lower the threshold slightly so that floating-point error can only add candidates.
    threshold = min_jaccard - 1e-9
    small_prefixes = ranked_followers.filter(
        f"size - rank + 1 >= size * {2 * threshold / (1 + threshold)}D"
    ).selectExpr(
        "follower", "word AS small", "size AS small_size", "size - rank AS small_rest"
    )
    large_prefixes = ranked_followers.filter(
        f"size - rank + 1 >= size * {threshold}D"
    ).selectExpr(
        "follower", "word AS large", "size AS large_size", "size - rank AS large_rest"
    )
    return (
        small_prefixes.join(large_prefixes, "follower")
        .filter(_SIZE_ORDER_CONDITION)
        .filter(
            f"1 + least(small_rest, large_rest) >= (small_size + large_size) * {threshold / (1 + threshold)}D"
        )
        .selectExpr("small", "large", "small_size + large_size AS both_sizes")
        .distinct()
    )


def _band_candidates(
    links: DataFrame, min_jaccard: float, recall: float, rows_per_band: int
) -> DataFrame:
    """Return the (`small`, `large`) word pairs that match in a MinHash band. `links` must include each word's `size`.

    Uses enough bands to find a pair exactly at `min_jaccard` with probability `recall`. Large buckets are tiled.
    """
    n_bands = math.ceil(
        math.log1p(-recall) / math.log1p(-min(min_jaccard**rows_per_band, recall))
    )
    # Repartition by salted word first, so that only the partial minima are shuffled once per band.
    salted_links = links.repartition(
        "word", expr(f"pmod(hash(follower), size DIV {_LINKS_PER_SLICE} + 1)")
    )
    banded_links = salted_links.withColumn(
        "band", explode(sequence(lit(1), lit(n_bands)))
    )
    minhash_sql = ", ".join(
        f"min(xxhash64(follower, band, {row}))" for row in range(rows_per_band)
    )
    buckets = materialize(
        banded_links.groupBy("word", "size", "band").agg(
            expr(f"xxhash64({minhash_sql}) AS bucket")
        )
    )
    small_buckets, large_buckets = (
        buckets.selectExpr("bucket", f"word AS {role}", f"size AS {role}_size")
        for role in _ROLES
    )
    return (
        join_in_tiles(small_buckets, large_buckets, ["bucket"])
        .filter(_SIZE_ORDER_CONDITION)
        .filter(expr("small_size / large_size") >= min_jaccard)
        .selectExpr("small", "large", "small_size + large_size AS both_sizes")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, links: DataFrame, min_jaccard: float
) -> DataFrame:
    """Compute each candidate's `n_shared` and exact `jaccard`, and keep those that reach `min_jaccard`."""
    overlaps = (
        candidates.join(links.toDF("small", "follower"), "small")
        .join(links.toDF("large", "follower"), ["large", "follower"], "left_semi")
        .groupBy("small", "large", "both_sizes")
        .agg(count("*").alias("n_shared"))
    )
    similarities = overlaps.selectExpr(
        *_ROLES, "n_shared", "n_shared / (both_sizes - n_shared) AS jaccard"
    )
    return similarities.filter(col("jaccard") >= min_jaccard)


def _normalize_pair_order(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "least(small, large) AS word_a",
        "greatest(small, large) AS word_b",
        "n_shared",
        "jaccard",
    )


def interchangeable_words(
    pairs: DataFrame, min_jaccard: float = 0.5, min_followers: int = 5
) -> DataFrame:
    """Return all word pairs whose follower sets reach `min_jaccard`. `pairs` must be distinct and materialized."""
    links = pairs.selectExpr("w1 AS word", "w2 AS follower")
    set_sizes = (
        links.groupBy("word")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_followers)
    )
    follower_frequencies = links.groupBy("follower").agg(count("*").alias("n_uses"))
    links_with_counts = materialize(
        join_aggregate(
            join_aggregate(links, set_sizes, ["word"]),
            follower_frequencies,
            ["follower"],
        )
    )
    ranked_followers = with_rank(
        links_with_counts, -col("n_uses"), ["follower"], Scope(("word",))
    )
    return _normalize_pair_order(
        _verify_candidates(
            _prefix_filter_candidates(ranked_followers, min_jaccard), links, min_jaccard
        )
    )


def find_approx_interchangeable_words(
    pairs: DataFrame,
    min_jaccard: float = 0.5,
    min_followers: int = 5,
    recall: float = 0.98,
    rows_per_band: int = 4,
) -> DataFrame:
    """Approximate `interchangeable_words` using MinHash LSH.

    Each pair is found with probability at least `recall`, rising with its similarity. Words with identical
    follower sets are deduplicated, so each set is searched and verified once, represented by its first word.
    """
    links = pairs.selectExpr("w1 AS word", "w2 AS follower")
    fingerprint = (
        expr(f"bit_xor(xxhash64({half}, follower)) AS half{half}") for half in (1, 2)
    )
    words = links.groupBy("word").agg(count("*").alias("size"), *fingerprint)
    words = materialize(words.filter(col("size") >= min_followers))
    set_key = ["size", "half1", "half2"]
    members = materialize(
        join_aggregate(
            words, words.groupBy(set_key).agg(F.min("word").alias("first")), set_key
        )
    )
    representatives = members.filter("word = first").select("word", "size")

    candidates = _band_candidates(
        links.join(representatives, "word"), min_jaccard, recall, rows_per_band
    )
    duplicate_sets = (
        members.filter("word <> first")
        .selectExpr("first AS small", "first AS large", "size", "1D")
        .distinct()
    )
    matches = (
        _verify_candidates(candidates, links, min_jaccard)
        .union(duplicate_sets)
        .withColumn("one_set", expr("small = large"))
    )
    for role in _ROLES:
        expanded = join_in_tiles(
            materialize(matches), members.selectExpr(f"first AS {role}", "word"), [role]
        )
        matches = expanded.drop(role).withColumnRenamed("word", role)
    return _normalize_pair_order(matches.filter("NOT one_set OR small < large"))
