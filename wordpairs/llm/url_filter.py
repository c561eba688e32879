"""Allow or block URLs by rule and propagate blocks to aliases, using only DataFrame operations."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from wordpairs.llm.components import connected_components
from wordpairs.llm.text_statistics import let
from wordpairs.operators.joins import broadcast_if_small, join_aggregate
from wordpairs.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts too, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the next `/`, `?` or `#`. Empty without `://`."""
    return _ascii_lower(_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return _url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not identify a different page. Return null if there is no host."""
    return when(
        extract_host(url) != "",
        concat(lit("://"), extract_host(url), extract_path(url), _url_part(url, 3)),
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` in an absolute path.

    Each segment enters or exits one depth level, and a named segment is kept if it is the last at its depth.
    A single sort finds these, whereas a fold over the segments would copy its stack at every step.
    """

    def with_depth(depth: Column, step: Column) -> Column:
        return struct(depth.alias("depth"), step.alias("step"))

    def sort_by_depth(steps: Column) -> Column:
        named_steps = F.filter(steps, lambda step: step.text != "..")
        parent_steps = F.filter(steps, lambda step: step.text == "..")
        # Of the preceding steps, `i` are of the same kind (named or `..`) and the rest are not, which gives the depth.
        entries = transform(
            named_steps, lambda step, i: with_depth(2 * i - step.place, step)
        )
        exits = transform(
            parent_steps, lambda step, i: with_depth(step.place - 2 * i - 1, step)
        )
        return sort_array(concat(entries, exits))

    def get_last_per_depth(sorted_steps: Column) -> Column:
        return F.filter(
            sorted_steps,
            lambda x, i: ~x.depth.eqNullSafe(get(sorted_steps, i + 1).depth),
        ).step.text

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    relative_segments = F.filter(
        segments, lambda segment, i: (i > 0) & (segment != ".")
    )
    steps = transform(
        relative_segments,
        lambda segment, i: struct(i.alias("place"), segment.alias("text")),
    )
    resolved_segments = array_remove(
        let(let(steps, sort_by_depth), get_last_per_depth), ".."
    )
    return array_join(array_prepend(resolved_segments, ""), "/")


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve `link` against `base_url` and normalize the result."""
    path, query = regexp_extract(link, r"^[^?#]*", 0), regexp_extract(
        link, r"^[^?#]*([^#]*)", 1
    )
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*\z", "")
    full_path = (
        when(path == "", extract_path(base_url))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, lit("/"), path))
    )
    url = (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("#"), base_url)
        .otherwise(
            concat(
                lit("://"),
                extract_host(base_url),
                _remove_dot_segments(full_path),
                query,
            )
        )
    )
    return let(url, _normalize_url)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S+)""", 1)
    return replace(trim(regexp_replace(value, "^[\"']", "")), lit("&amp;"), lit("&"))


def extract_redirects(pages: DataFrame) -> DataFrame:
    """Return `url`, `target` and `kind` for each `canonical` link and meta `refresh` in `html`. Skip malformed tags."""
    tags = pages.select(
        "url",
        explode(regexp_extract_all("html", lit(_HEAD_TAG_PATTERN), 1)).alias("tag"),
    )
    tag = col("tag")
    is_canonical = tag.ilike("link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    target = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        trim(
            regexp_extract(
                _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
            )
        ),
    )
    kind = when(is_canonical, "canonical").otherwise("refresh")
    return tags.select("url", target.alias("target"), kind.alias("kind")).filter(
        col("target") != ""
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffixes to find the longest `rule` and its verdict (`ruling`) for each matching address."""
    rules = rules.filter(
        col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    address = col("address")
    url_parts = addresses.select(
        address,
        split(extract_host(address), r"\.").alias("labels"),
        extract_path(address).alias("path"),
    )
    depths = url_parts.withColumn(
        "depth", explode(sequence(lit(1), least(size("labels"), lit(max_labels))))
    )
    suffixes = depths.select(
        address,
        "path",
        expr("array_join(slice(labels, -depth, depth), '.')").alias("domain"),
    )
    matches = suffixes.join(broadcast_if_small(rules), "domain").filter(
        col("path").startswith(col("prefix"))
    )
    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, rule, col("verdict").alias("ruling")
    )
    return (
        matches.groupBy(address)
        .agg(F.max(precedence).alias("best"))
        .select(address, "best.rule", "best.ruling")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `alias_rule`, `link_kinds` and any `extra_columns` per page.

    `pages` must have `page_id`, `url` and `html`.

    A rule (`host, path, verdict`) matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match wins, and allow rules win ties. Rules with no host or an unknown verdict are ignored.

    URLs are aliases if a chain of canonical links, meta refreshes and `redirects` (`url, target`) connects them in
    either direction, including through uncrawled URLs. A URL with no matching rule is blocked if a rule blocks one of
    its aliases; `alias_rule` is then the first such rule in sort order. An explicit allow is never overridden, but it
    does not propagate, so a page cannot bypass a block by pointing to a trusted URL. `link_kinds` lists which of
    `canonical`, `redirect` and `refresh` directly link the URL to another.

    A URL that is null or has no host has no rule or alias, and is allowed. Duplicate rows are each classified.
    """
    links = extract_redirects(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target", lit("redirect")))
    url, target = col("url"), col("target")
    links = links.select(
        _normalize_url(url).alias("source"),
        _resolve_link(url, target).alias("destination"),
        "kind",
    )
    links = materialize(links).filter("source <> destination")
    aliases = connected_components(links.drop("kind")).withColumnRenamed(
        "node", "address"
    )

    # URLs that normalize to null get a hashed join key, which matches nothing and avoids null-key skew.
    join_key = coalesce(
        _normalize_url(url), xxhash64("page_id", url).cast("string")
    ).alias("address")
    url_parts = extract_host(url).alias("host"), extract_path(url).alias("path")
    crawled = pages.select(
        "page_id", *url_parts, join_key, struct(*extra_columns).alias("carried")
    )
    endpoints = links.select(
        explode(array("source", "destination")).alias("address"), "kind"
    )
    link_kinds = endpoints.groupBy("address").agg(
        sort_array(collect_set("kind")).alias("link_kinds")
    )
    rule_matches = materialize(
        _match_longest_rules(
            crawled.select("address").union(endpoints.select("address")), rules
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(aliases, "address", "left").withColumn(
            "component", coalesce("component", "address")
        )

    # A blocked URL with no links has no aliases to propagate the block to.
    blocked = with_component(
        rule_matches.filter(col("ruling") == BLOCK).join(
            link_kinds, "address", "left_semi"
        )
    )
    blocked_components = blocked.groupBy("component").agg(
        F.min("rule").alias("alias_rule")
    )
    enriched = join_aggregate(
        with_component(crawled).join(rule_matches, "address", "left"),
        link_kinds,
        ["address"],
        "left",
    )
    alias_rule = when(col("rule").isNull(), col("alias_rule"))
    result_columns = {
        "verdict": coalesce(
            "ruling", when(alias_rule.isNotNull(), BLOCK).otherwise(ALLOW)
        ),
        "alias_rule": alias_rule,
        "link_kinds": coalesce("link_kinds", array()),
    }
    classified = join_aggregate(
        enriched, blocked_components, ["component"], "left"
    ).withColumns(result_columns)
    return classified.select(
        "page_id", "host", "path", "rule", *result_columns, "carried.*"
    )
