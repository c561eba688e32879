"""Exact top-k nearest neighbours of each word by cosine similarity of context vectors.

Each word is a unit vector over its contexts. Rare contexts have a bounded number of words, so they are self-joined.
Common contexts are never expanded into all word pairs: their posting lists are scanned in bands of decreasing weight,
stopping once no remaining posting can enter the top k (threshold algorithm; Fagin, Lotem and Naor, 2003).
A word's lowest-weight contexts are also pruned once they cannot yield a better neighbour on their own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, sqrt, when

from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import Scope, join_aggregate, join_in_tiles
from wordpairs.operators.ranking import top_k, with_rank
from wordpairs.sources.scratch import materialize, release

_WORD_KEY = ["decade", "word"]
_CONTEXT_KEY = ["decade", "context"]
_MATCH_KEY = ["decade", "word", "neighbour"]
_CONTEXT_SCOPE = Scope(tuple(_CONTEXT_KEY))
# Subtracted from the pruning threshold so that rounded ties and floating-point error in a bound cannot drop a neighbour.
_ROUNDING_MARGIN = 1e-7


def _build_normalized_cells(collocations: DataFrame, min_contexts: int) -> DataFrame:
    """Return each word's L2-normalized `weight` per shared context, with the context's word count `n_users`."""
    word_contexts = explode_by_word(collocations.filter("npmi > 0"))
    word_stats = word_contexts.groupBy(_WORD_KEY).agg(
        count("*").alias("n_contexts"),
        count_if("is_first").alias("n_followers"),
        expr("sqrt(sum(npmi * npmi)) AS norm"),
    )
    has_vector = col("n_contexts") >= min_contexts
    word_stats = materialize(word_stats.filter(has_vector | expr("n_contexts > 1")))
    # A word is a context for its successors and its predecessors, so its own counts give the sizes of both contexts.
    stack_sql = "stack(2, concat('<', word), n_followers, concat('>', word), n_contexts - n_followers)"
    context_sizes = word_stats.selectExpr(
        "decade", f"{stack_sql} AS (context, n_users)"
    ).filter("n_users > 1")
    cells = word_contexts.selectExpr(
        *_WORD_KEY, "concat(IF(is_first, '>', '<'), partner) AS context", "npmi"
    )
    shared_cells = cells.join(word_stats.filter(has_vector), _WORD_KEY).join(
        context_sizes, _CONTEXT_KEY
    )
    return materialize(
        shared_cells.selectExpr(
            *_WORD_KEY, "context", "npmi / norm AS weight", "n_users"
        )
    )


def _as_neighbours(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        *_CONTEXT_KEY, "word AS neighbour", "weight AS neighbour_weight"
    )


def _join_shared_contexts(matches: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per distinct match and context that its two words share in `cells`."""
    word_cells = matches.select(_MATCH_KEY).distinct().join(cells, _WORD_KEY)
    return word_cells.join(_as_neighbours(cells), [*_CONTEXT_KEY, "neighbour"])


def _compute_cosines(shared_cells: DataFrame, min_shared: int) -> DataFrame:
    return (
        shared_cells.filter("word <> neighbour")
        .groupBy(_MATCH_KEY)
        .agg(
            count("*").alias("n_shared"),
            expr("sum(weight * neighbour_weight) AS cosine"),
        )
        .filter(col("n_shared") >= min_shared)
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    top_matches = top_k(
        matches, _WORD_KEY, [round_score("cosine").desc(), "neighbour"], k
    )
    return top_matches.select(*_WORD_KEY, "rank", "neighbour", "n_shared", "cosine")


def _filter_unresolved_queries(
    queries: DataFrame, postings: DataFrame, depth: int, min_shared: int
) -> DataFrame:
    """Keep the cells of query words for which a candidate beyond `depth` could still reach the threshold `bar`.

    A context is probed if `tail`, the norm over it and all lower-weight contexts, reaches the threshold. An unseen
    candidate ranks beyond `depth` in every probed context, but may rank anywhere in the others. Its dot product is
    bounded both per context and by the norms of the two vectors.
    """
    is_unread = col("rank") > depth
    context_bounds = postings.groupBy(_CONTEXT_KEY).agg(
        F.max("weight").alias("max_weight"),
        F.max(when(is_unread, col("weight"))).alias("unread_weight"),
        F.max(when(is_unread, col("length"))).alias("unread_length"),
    )
    with_bounds = join_aggregate(queries, context_bounds, _CONTEXT_KEY)
    partner_weight = "IF(tail >= bar, unread_weight, max_weight)"
    can_reach_threshold = f"""count({partner_weight}) >= {min_shared} AND sum(weight * {partner_weight}) >= max(bar)
        AND max(IF(tail >= bar, length * unread_length, NULL)) >= max(bar)"""
    unresolved = (
        with_bounds.groupBy(_WORD_KEY)
        .agg(expr(can_reach_threshold).alias("hopeful"))
        .filter("hopeful")
    )
    return join_aggregate(queries, unresolved, _WORD_KEY, "left_semi")


def _read_band(probes: DataFrame, band: DataFrame) -> DataFrame:
    """Join each probe to all postings for its context in the band."""
    neighbours = band.selectExpr(
        *_CONTEXT_KEY,
        "word AS neighbour",
        "weight AS neighbour_weight",
        "length AS neighbour_length",
    )
    return join_in_tiles(probes, neighbours, _CONTEXT_KEY)


def _prune_by_upper_bound(candidates: DataFrame) -> DataFrame:
    """Keep candidates that could reach the threshold if this were the query word's highest-weight shared context."""
    residual_bound = "sqrt(abs((tail * tail - weight * weight) * (pow(neighbour_length, 2) - pow(neighbour_weight, 2))))"
    return candidates.filter(f"weight * neighbour_weight + {residual_bound} >= bar")


def _top_k_by_common_contexts(
    common_cells: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return each word's top `k` matches using only common contexts, scanning each posting at most once per word."""
    profiles = common_cells.groupBy(_WORD_KEY).agg(
        count("*").alias("size"),
        expr("sqrt(sum(weight * weight)) AS length"),
        expr("bit_xor(xxhash64(context, round(weight, 12))) AS signature"),
    )
    words = materialize(profiles.filter(col("size") >= min_shared))
    if words.isEmpty():
        return words.selectExpr(*_WORD_KEY, "word AS neighbour")
    # Words with identical weights in these contexts tie, so only the first k + 1 by name can appear in any top k.
    representatives = top_k(words, ["decade", "signature"], ["word"], k + 1).select(
        *_WORD_KEY, "size", "length"
    )
    postings = with_rank(
        common_cells.join(representatives, _WORD_KEY),
        expr("length / sqrt(size)"),
        ["word"],
        _CONTEXT_SCOPE,
    )
    postings = materialize(postings)
    # Each common context has many words, so there are few of them and a per-word window partition stays small.
    tail_norm = sqrt(
        F.sum(F.pow("weight", 2)).over(
            Window.partitionBy(_WORD_KEY).orderBy("weight", "context")
        )
    )
    queries = common_cells.join(words, _WORD_KEY).select(
        *_WORD_KEY, "context", "weight", "length", tail_norm.alias("tail")
    )
    queries = materialize(queries.withColumn("bar", lit(0.0)))
    top_matches = None
    prev_depth = 0
    depth = 4 * k

    while not queries.isEmpty():
        candidates = _read_band(
            queries.filter("tail >= bar"),
            postings.filter(col("rank").between(prev_depth + 1, depth)),
        )
        matches = _compute_cosines(
            _join_shared_contexts(_prune_by_upper_bound(candidates), common_cells),
            min_shared,
        )
        superseded = [queries]
        if top_matches is not None:
            matches = matches.unionByName(top_matches.drop("rank")).dropDuplicates(
                _MATCH_KEY
            )
            superseded.append(top_matches)
        top_matches = materialize(_top_k_matches(matches, k))
        thresholds = top_matches.filter(col("rank") == k).select(
            *_WORD_KEY, (col("cosine") - _ROUNDING_MARGIN).alias("bar")
        )
        queries = (
            queries.drop("bar").join(thresholds, _WORD_KEY, "left").fillna({"bar": 0.0})
        )
        queries = materialize(
            _filter_unresolved_queries(queries, postings, depth, min_shared)
        )
        prev_depth = depth
        depth = 4 * depth
        release(*superseded)
    return top_matches


def similar_words(
    collocations: DataFrame,
    k: int = 5,
    min_contexts: int = 3,
    min_shared: int = 2,
    max_rare_users: int = 256,
) -> DataFrame:
    """Return the top `k` neighbours by cosine per decade and word, among words sharing at least `min_shared` contexts.

    `collocations` is scanned twice, so it should be materialized.
    `max_rare_users` only selects the search strategy for a context and does not affect the result.
    """
    cells = _build_normalized_cells(collocations, min_contexts)
    is_rare = col("n_users") <= max_rare_users
    rare_cells = _as_neighbours(cells.filter(is_rare))
    common_cells = cells.filter(~is_rare).drop("n_users")
    # Rename the columns after the self-join so that both sides reuse one scan and one shuffle.
    shared_cells = rare_cells.join(rare_cells, _CONTEXT_KEY).toDF(
        *_CONTEXT_KEY, "word", "weight", "neighbour", "neighbour_weight"
    )
    if not common_cells.isEmpty():
        matches = shared_cells.select(_MATCH_KEY).union(
            _top_k_by_common_contexts(common_cells, k, min_shared).select(_MATCH_KEY)
        )
        shared_cells = shared_cells.unionByName(
            _join_shared_contexts(matches, common_cells)
        )
    return _top_k_matches(_compute_cosines(shared_cells, min_shared), k)
