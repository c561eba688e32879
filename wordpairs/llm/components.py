"""Connected components on DataFrames, using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wordpairs.operators.joins import join_aggregate
from wordpairs.sources.scratch import materialize, release


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_aggregate(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = join_aggregate(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("degree")
    )
    return degrees.filter("is_child = 1 AND degree > 1").count() == 0


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable from it.

    `input_edges` must have two columns of the same orderable type. A component's smallest node gets no output row.
    Self-loops, duplicate edges and edges with a null endpoint are ignored. The number of iterations is logarithmic in
    component size, and each is materialized, so losing an executor costs at most one iteration. A node's edges are only
    aggregated or joined, which spreads a high-degree node across many tasks.
    """
    endpoints = greatest(*input_edges.columns).alias("node"), least(
        *input_edges.columns
    ).alias("parent")
    edges = materialize(
        input_edges.select(*endpoints).filter("node <> parent").distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_large_star(_small_star(edges)).distinct())
        release(previous_edges)
    return edges.withColumnRenamed("parent", "component")
