"""Dense word vectors from positive NPMI scores, as in Levy and Goldberg (2014)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, first, lag, zeroifnull

from wordpairs.learning.projection import project_rows
from wordpairs.operators.counting import explode_by_word
from wordpairs.operators.joins import PAIR_KEY, join_aggregate
from wordpairs.sources.scratch import materialize


def build_word_vectors(scores: DataFrame, dimensions: int = 16) -> DataFrame:
    """Build a vector per first word from its positive scores with each second word, summed over all decades."""
    cells = materialize(
        scores.filter("npmi > 0")
        .groupBy(PAIR_KEY)
        .sum("npmi")
        .toDF("word", "context", "value"),
        "zstd",
    )
    return project_rows(cells, ["word"], dimensions).withColumnRenamed(
        "n_cells", "n_contexts"
    )


def _dot_product_sql(a: str, b: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (p, q) -> p * q), 0D, (total, term) -> total + term)"


def _cosine_distance(a: str, b: str) -> Column:
    """Return the cosine distance, from 0 (same direction) to 2 (opposite). Null if either vector is null or zero."""
    return expr(
        f"abs(1 - try_divide({_dot_product_sql(a, b)}, sqrt({_dot_product_sql(a, a)}) * sqrt({_dot_product_sql(b, b)})))"
    )


def _with_random_projection(
    projected: DataFrame, cells: DataFrame, dimensions: int
) -> DataFrame:
    """Add each row's random projection as `hashed`, in the same shuffle that partitions the rows by word.

    Most rows have fewer cells than the projection has dimensions, so they are shuffled as cells. Dense rows are
    projected before the shuffle, so very common words do not cause skew.
    """
    key = ["word", "decade"]
    terms = [f"value * hash(context, {i})" for i in range(dimensions)]
    dense = (
        cells.filter("is_dense")
        .groupBy(key)
        .agg(array([F.sum(expr(term)) for term in terms]).alias("dense"))
    )
    combined = projected.unionByName(dense, allowMissingColumns=True)
    combined = combined.unionByName(
        cells.filter("NOT is_dense"), allowMissingColumns=True
    )
    hashed = array(
        [expr(f"sum(coalesce(dense[{i}], {term}))") for i, term in enumerate(terms)]
    )
    passthrough_cols = (
        first(column, ignorenulls=True).alias(column)
        for column in ("n_cells", "vector")
    )
    return (
        combined.repartition("word")
        .groupBy(key)
        .agg(*passthrough_cols, hashed.alias("hashed"))
    )


def build_decade_vectors(
    scores: DataFrame, dimensions: int = 16, hashed_dimensions: int = 32
) -> DataFrame:
    """Build a unit vector for each (word, decade) with a positive score, from its left and right contexts.

    All decades are rows of one matrix over the same contexts and are projected onto the same components.
    They therefore share a vector space without a noisy alignment step (Dubossarsky et al., 2019). Rows are
    L2-normalized first, so that large decades and common words do not dominate the components.

    The learnt components describe the common contexts and would hide any change among rare ones. Each row's
    residual norm is therefore assigned to `hashed_dimensions` extra dimensions, a random projection of its contexts.
    """
    key = ["word", "decade"]
    endpoints = explode_by_word(scores.filter("npmi > 0"))
    norms = endpoints.groupBy(key).agg(
        expr("sqrt(sum(npmi * npmi)) AS norm"), count("*").alias("size")
    )
    cells = join_aggregate(endpoints, norms, key).selectExpr(
        *key,
        "concat(IF(is_first, '>', '<'), partner) AS context",
        "npmi / norm AS value",
        f"size > {hashed_dimensions} AS is_dense",
    )
    cells = materialize(cells, "zstd")
    projections = _with_random_projection(
        project_rows(cells, key, dimensions), cells, hashed_dimensions
    )
    scale = f"sqrt(greatest(1 - {_dot_product_sql('vector', 'vector')}, 0) / greatest({_dot_product_sql('hashed', 'hashed')}, 1))"
    vector = f"concat(vector, zip_with(hashed, array_repeat({scale}, {hashed_dimensions}), (x, by) -> x * by))"
    return projections.selectExpr(*key, "n_cells AS n_contexts", f"{vector} AS vector")


def trace_semantic_drift(vectors: DataFrame) -> DataFrame:
    """Measure each word's drift as cosine distances between its vectors from `build_decade_vectors`.

    `step` is the distance from `previous_decade`, `path_length` the running total of steps, and `displacement`
    the distance from the word's first vector. A long path with a small displacement indicates noise, not change.
    """
    word_window = Window.partitionBy("word").orderBy("decade")
    reference_cols = {
        "previous_decade": lag("decade").over(word_window),
        "previous": lag("vector").over(word_window),
        "origin": first("vector").over(word_window),
    }
    distance_cols = {
        "step": _cosine_distance("vector", "previous"),
        "displacement": _cosine_distance("vector", "origin"),
    }
    drift = (
        vectors.withColumns(reference_cols)
        .withColumns(distance_cols)
        .drop("previous", "origin")
    )
    return drift.withColumn("path_length", F.sum(zeroifnull("step")).over(word_window))
