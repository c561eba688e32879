"""Tests for URL rules, aliases and the underlying connected components. All pages are synthetic."""

import random
import re
import time
from itertools import product
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import get_final_plan, collect_sorted_rows
from tests.llm.texts import CONFLICTING_COLUMNS
from wordpairs.llm.components import connected_components
from wordpairs.llm.mirrors import article_digest
from wordpairs.llm.queries import url_verdicts
from wordpairs.llm.url_filter import _resolve_link, extract_redirects, classify_urls

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"
LINKS_SCHEMA = "url string, target string"
STANDARD_RULES = {"com/": "allow", "www.example.com/en/": "allow"}
STANDARD_RULES |= {"example.com/en/": "block", "net/es/": "block", "net/fr/": "block"}


def reference_url_parts(url: str) -> tuple[str, str, str | None]:
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    labels = host.lower().split(".")
    suffixes = [".".join(labels[start:]) + path for start in range(len(labels))]
    matching_rules = [
        rule
        for rule in STANDARD_RULES
        if any(suffix.startswith(rule) for suffix in suffixes)
    ]
    return host.lower(), path, max(matching_rules, key=len, default=None)


def reference_verdicts(urls: dict[int, str], links=()) -> list[tuple]:
    """Apply the standard rules and propagate block verdicts along links until convergence."""
    all_urls = {*urls.values(), *(url for link in links for url in link)}
    reachable = {
        url
        for url in all_urls
        if STANDARD_RULES.get(reference_url_parts(url)[2]) == "block"
    }
    while (
        frontier := {
            url for link in links if reachable.intersection(link) for url in link
        }
        - reachable
    ):
        reachable |= frontier
    rows = [
        (page_id, *reference_url_parts(url), "block" if url in reachable else "allow")
        for page_id, url in urls.items()
    ]
    return sorted((*row[:4], STANDARD_RULES.get(row[3], row[4])) for row in rows)


@pytest.fixture(scope="module")
def rules(frame):
    valid_rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
    ]
    valid_rules += [
        ("bad.test", None, "block"),
        ("test", "/spam/", "block"),
        ("tie.test", "/", "block"),
    ]
    return frame(
        RULES_SCHEMA,
        [
            *valid_rules,
            *valid_rules,
            ("tie.test", "/", "allow"),
            (None, "/", "block"),
            ("test", "/", "maybe"),
        ],
    )


def test_connected_components_match_reference(frame):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, spoke) for spoke in range(500, 900)),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    components_df = connected_components(
        frame(
            "a bigint, b bigint", [*edges, *edges[:9], (7, 7), (None, 3), (None, None)]
        )
    )
    assert collect_sorted_rows(components_df) == sorted(
        item for item in component_ids.items() if item[0] != item[1]
    )


def test_longest_matching_rule_takes_precedence(frame, rules):
    cases = {
        "http://EXAMPLE.com/en/a?x=/#y": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.bad.test#x": ("É.bad.test", "", "bad.test", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "x://a.test/b://bad.test/\n": ("a.test", "/b://bad.test/\n", None, "allow"),
        "file:///spam/": ("", "/spam/", None, "allow"),
        "bad.test/a": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = frame(
        PAGES_SCHEMA,
        [(i, url, None) for i, url in enumerate(cases)] + [(None, None, "")] * 2,
    )
    verdicts_df = classify_urls(
        pages_df.withColumns({name: lit(0) for name in CONFLICTING_COLUMNS}), rules
    )
    expected = [(i, *case) for i, case in enumerate(cases.values())] + [
        (None, *cases[None])
    ] * 2
    assert collect_sorted_rows(verdicts_df) == [(*row, None, []) for row in expected]
    assert not any(
        operator in get_final_plan(verdicts_df)
        for operator in ("Python", "InArrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_block_verdict_propagates_to_aliases_unless_explicitly_allowed(frame, rules):
    blocked = {
        "http://a.test/1": '<link rel="canonical" href="https://BAD.test/x#top">',
        "http://a.test/2": "<LINK HREF='/1' REL='alternate Canonical'/>",
        "http://a.test/b/c/3": "x" * 500_000 + "<link rel=canonical href=.././../2>",
        "http://a.test/4": '<meta content="0; URL=\'//b.test/?p=1&amp;q=2\'" http-equiv="Refresh">',
        "http://a.test/5": '<link rel="canonical" href="spam/5">',
        "http://a.test/6": '<link rel="canonical" href="http://good.com/">',
        "http://a.test/7": "<html>",
    }
    allowed = {
        "http://good.com/": '<link rel="canonical" href="http://a.test/1">',
        "http://a.test/8": '<!-- <link rel="canonical" href="/1"> --><link rel="stylesheet" href="/1"><a href="/1">',
        "http://a.test/9": '<script>"<link rel=canonical href=/1>"</script><link rel=canonical href="#1"><link rel=',
        "http://a.test/1?other": '<link rel="canonical" href="mailto:x"><meta http-equiv="refresh" content="30">',
        None: '<link rel="canonical" href="http://bad.test/">',
    }
    redirects = [
        ("https://b.test/?p=1&q=2", "http://c.test/"),
        ("http://c.test/", "http://bad.test/y"),
        (None, "/8"),
    ]
    redirects += [
        ("http://bad.test/z", "http://a.test/7"),
        ("http://a.test/7", "http://bad.test/z"),
    ]
    redirects += [("http://bad.test", None)]
    pages_df = frame(
        PAGES_SCHEMA, [(i, *page) for i, page in enumerate((blocked | allowed).items())]
    )
    actual = collect_sorted_rows(
        classify_urls(pages_df, rules, frame(LINKS_SCHEMA, redirects)),
        "page_id",
        "verdict",
        "alias_rule",
    )
    assert [verdict for _, verdict, _ in actual] == ["block"] * len(blocked) + [
        "allow"
    ] * len(allowed)
    assert [rule for *_, rule in actual[3:8]] == [
        "bad.test",
        "test/spam/",
        "bad.test",
        "bad.test",
        None,
    ]


def test_handles_empty_pages_or_rules(frame, rules):
    assert collect_sorted_rows(classify_urls(frame(PAGES_SCHEMA), rules)) == []
    verdicts_df = classify_urls(
        frame(PAGES_SCHEMA, [(1, "a://b/c", "")]), frame(RULES_SCHEMA)
    )
    assert collect_sorted_rows(verdicts_df) == [(1, "b", "/c", None, "allow", None, [])]


def test_url_verdicts_match_reference_on_long_chains_and_star_graph(
    spark, frame, tmp_path
):
    rng = random.Random(1)
    urls = {i: f"http://h{rng.random()}.org/{i}" for i in range(1500)}
    urls |= {
        199: "http://a.net/es/end",
        100: "http://ok.com/",
        999: "http://a.net/fr/spoke",
    }
    urls |= {i: f"http://example.com/en/{i}" for i in range(1000, 1040)}
    targets = {i: i + 1 for i in (*range(199), *range(200, 399))} | dict.fromkeys(
        range(401, 1000), 400
    )
    targets |= {
        i: rng.choice([*range(1000, i), *range(i + 1, 1500)])
        for i in range(1000, 1500, 2)
    }
    link_kinds = {i: rng.choice(["canonical", "refresh", "redirect"]) for i in targets}
    tags = {
        "canonical": '<link rel="canonical" href="{}">',
        "refresh": '<meta http-equiv="refresh" content="0;{}">',
    }
    html_heads = {
        i: tags[kind].format(urls[targets[i]])
        for i, kind in link_kinds.items()
        if kind in tags
    }
    # Sharing the same article content does not make pages aliases.
    pages = [
        (i, url, f"{html_heads.get(i, '')}<article>{i % 700}</article>")
        for i, url in urls.items()
    ]
    frame(PAGES_SCHEMA, pages).write.parquet(f"{tmp_path}/pages.parquet")
    redirects = [
        (urls[i], urls[target]) for i, target in targets.items() if i not in html_heads
    ]
    frame(LINKS_SCHEMA, redirects).write.parquet(f"{tmp_path}/redirects.parquet")

    expected = reference_verdicts(
        urls, [(urls[i], urls[target]) for i, target in targets.items()]
    )
    blocked_ids = {row[0] for row in expected if row[4] == "block"}
    assert blocked_ids.issuperset([0, 99, 101, 400, 401]) and blocked_ids.isdisjoint(
        [100, *range(200, 400)]
    )
    actual = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [row[:5] for row in actual] == expected
    for i, row in enumerate(actual):
        assert row.link_kinds == sorted(
            {
                kind
                for source, kind in link_kinds.items()
                if i in (source, targets[source])
            }
        )
        is_mirror = i not in blocked_ids and not blocked_ids.isdisjoint(
            range(i % 700, 1500, 700)
        )
        assert (row.mirror_id, row.mirrors_blocked_page) == (i % 700, is_mirror)


def test_parses_unclosed_tags_in_linear_time(frame):
    tags = "<article>", "<article ", "<link ", "<meta a='", "<script>", "<!--"
    pages_df = frame(
        PAGES_SCHEMA,
        [
            (i, "http://a.test/", tag * (10**6 // len(tag)))
            for i, tag in enumerate(tags)
        ],
    )
    start_time = time.perf_counter()
    assert collect_sorted_rows(
        pages_df.where(article_digest(col("html")).isNotNull()), "page_id"
    ) == [(0,)]
    assert collect_sorted_rows(extract_redirects(pages_df)) == []
    assert time.perf_counter() - start_time < 20


def test_relative_link_resolution_matches_urljoin(frame):
    paths = [
        "/".join(path)
        for depth in range(1, 6)
        for path in product(["a", "b.", ".", ".."], repeat=depth)
    ]
    bases = "http://h.test", "http://h.test/", "http://h.test/x/y/z"
    links = [
        (base, template.format(path))
        for base in bases
        for path in paths
        for template in ("{}", "/{}", "{}/?q=../")
    ]
    resolved_df = frame(LINKS_SCHEMA, links).withColumn(
        "address", _resolve_link(col("url"), col("target"))
    )
    assert collect_sorted_rows(resolved_df) == sorted(
        (*link, urljoin(*link).removeprefix("http")) for link in links
    )


def test_resolves_links_with_many_segments_in_near_linear_time(frame):
    links = {
        "d/" * 100_000: "/x/" + "d/" * 100_000,
        "d/" * 50_000 + "../" * 60_000 + "e//f": "/e//f",
    }
    resolved_df = frame("link string", links).withColumn(
        "address", _resolve_link(lit("http://h.test/x/y"), col("link"))
    )
    start_time = time.perf_counter()
    assert collect_sorted_rows(resolved_df) == sorted(
        (link, f"://h.test{path}") for link, path in links.items()
    )
    assert time.perf_counter() - start_time < 20


def test_null_empty_and_missing_articles_have_no_digest(frame):
    htmls = [
        None,
        "",
        "<article> </article>",
        "<articles>x",
        "<ARTICLE id=1>\nx</Article>",
        "<article>x",
    ]
    digests = frame("html string", htmls).select(article_digest(col("html"))).collect()
    assert [digest for (digest,) in digests[:4]] == [None] * 4 and digests[
        4
    ] == digests[5] != digests[0]
