"""Detects mirror pages that contain the same article. A match is only advisory and never determines a verdict."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    md5,
    nullif,
    regexp_extract,
    xxhash64,
)

from wordpairs.operators.joins import join_aggregate
from wordpairs.sources.scratch import materialize

# An unclosed article extends to the end of the page, so the first match attempt succeeds and the search stays linear.
_ARTICLE_PATTERN = r"(?is)<article(?:\s[^<>]*)?>\s*+(.*?)(?:</article|\z)"


def article_digest(html: Column) -> Column:
    """Return the MD5 of the first `article` element's content, or null if the page is null or has no such content."""
    return nullif(md5(regexp_extract(html, _ARTICLE_PATTERN, 1)), md5(lit("")))


def flag_mirrors(pages: DataFrame) -> DataFrame:
    """Replace the `article` digest column with two mirror columns. Also requires `page_id` and `verdict`.

    `mirror_id` is the smallest page id with the same article. `mirrors_blocked_page` is true for an allowed page that
    shares its article with a blocked page. Pages without an article get null and false. Duplicate rows are preserved.
    """
    # Salt the join key of pages without an article so they match nothing and do not skew a single partition.
    keyed = materialize(
        pages.withColumn(
            "mirror_key", coalesce("article", xxhash64("page_id").cast("string"))
        )
    )
    groups = keyed.filter("article IS NOT NULL").groupBy("mirror_key")
    groups = groups.agg(
        F.min("page_id").alias("mirror_id"),
        expr("any(verdict = 'block') AS any_blocked"),
    )
    flagged = join_aggregate(keyed, groups, ["mirror_key"], "left")
    mirror_flag_expr = (
        "verdict = 'allow' AND any_blocked IS TRUE AS mirrors_blocked_page"
    )
    return flagged.selectExpr(
        *pages.drop("article").columns, "mirror_id", mirror_flag_expr
    )
