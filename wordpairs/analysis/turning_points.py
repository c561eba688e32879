"""Change-point detection for lasting shifts in a word's contexts, as opposed to decade-to-decade noise.

In each decade, a word is a unit vector over its contexts. Its time series is split where the within-segment scatter is
lowest (Harchaoui and Cappé, 2007), which requires only the sum of cosines within each segment. Cumulative sums per context
give these for all splits at once, avoiding a self-join across decades. The number of decades bounds every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    row_number,
)

from wordpairs.functions.measures import round_score
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import join_aggregate
from wordpairs.operators.ranking import top_k


def _sum_preceding(value_col: str, partition_cols: list[str], order: Column) -> Column:
    preceding_window = (
        Window.partitionBy(partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0.0))


def _sum_cosines(scores: DataFrame, min_contexts: int) -> DataFrame:
    """For each word and decade, sum the cosine similarities to all `earlier` and to all `later` decades."""
    key = ["word", "decade"]
    word_contexts = explode_by_word(scores.filter("npmi > 0"))
    norms = word_contexts.groupBy(key).agg(
        count("*").alias("size"), expr("sqrt(sum(npmi * npmi)) AS norm")
    )
    cells = join_aggregate(
        word_contexts, norms.filter(col("size") >= min_contexts), key
    )
    context_key = ["word", "is_first", "partner"]
    sort_orders = {"earlier": asc("decade"), "later": desc("decade")}
    products = {
        name: col("weight") * _sum_preceding("weight", context_key, order)
        for name, order in sort_orders.items()
    }
    weighted = cells.withColumn("weight", expr("npmi / norm")).withColumns(products)
    return weighted.groupBy(key).agg(*(F.sum(name).alias(name) for name in sort_orders))


def detect_turning_points(
    scores: DataFrame, min_contexts: int = 10, min_decades: int = 2
) -> DataFrame:
    """Return each word's most likely `turning_decade` (the first decade of its new usage) and the size of the change.

    Only decades where the word has at least `min_contexts` positive scores are used, and each segment needs at least
    `min_decades` of them. `within` is the mean cosine between decades in the same segment, and `across` between decades
    in different segments. `shift` is `1 - across / within`: near 0 for stable contexts, even noisy ones, and near 1 for
    a complete change. Ties go to the earliest split. Words with no within-segment similarity are omitted.
    """
    word_window = Window.partitionBy("word")
    segment_stats = {
        "n_before": row_number().over(word_window.orderBy("decade")) - 1,
        "n_after": row_number().over(word_window.orderBy(desc("decade"))),
        "before": _sum_preceding("earlier", ["word"], asc("decade")),
        "after": _sum_preceding("later", ["word"], desc("decade")) + col("later"),
        "total": F.sum("earlier").over(word_window),
    }
    splits = (
        _sum_cosines(scores, min_contexts)
        .withColumns(segment_stats)
        .filter(least("n_before", "n_after") >= min_decades)
    )
    cohesion = round_score(expr("before / n_before + after / n_after"))
    best_splits = top_k(splits, ["word"], [cohesion.desc(), "decade"], 1).filter(
        "before + after > 0"
    )
    return best_splits.selectExpr(
        "word",
        "decade AS turning_decade",
        "n_before",
        "n_after",
        "2 * (before + after) / (n_before * (n_before - 1) + n_after * (n_after - 1)) AS within",
        "greatest(total - before - after, 0) / (n_before * n_after) AS across",
    ).withColumn("shift", expr("1 - across / within"))
