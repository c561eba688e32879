"""Tests for page text: tokenization, bigram counts, collocation matching and phrase detection."""

import random

from tests import brute_force
from tests.comparing import approx_rows, collect_sorted_rows
from wordpairs.analysis.passages import (
    chain_collocations,
    build_concordance,
    grow_phrases,
    tag_pages,
    with_page_hits,
)
from wordpairs.analysis.wording import suggest_wording
from wordpairs.operators.parsing import parse_ngrams
from wordpairs.operators.text import documents_to_ngrams, pages_to_ngrams, tokenize
from wordpairs.sources.corpus import format_ngrams

PAGES_SCHEMA = "page_id bigint, book_id bigint, year int, text string"
PAIRS_SCHEMA = "decade int, w1 string, w2 string"


def test_punctuation_and_non_ascii_whitespace_are_tokens(frame):
    text = "Cafe\u0301 no.7\r\nit's\x0b\ta\u00a0b\u2028 😀!"
    expected = [
        "Cafe\u0301",
        "no",
        ".",
        "7",
        "it",
        "'",
        "s",
        "a",
        "\u00a0",
        "b",
        "\u2028",
        "😀",
        "!",
    ]
    assert collect_sorted_rows(tokenize(frame("text string", [text, " ", None]))) == [
        ([],),
        (expected,),
    ]


def test_pairs_are_counted_by_occurrence_page_and_book(frame):
    dated_rows = [
        (1, 1995, "a b a b"),
        (1, 1995, "a b"),
        (2, 1995, "a\nb"),
        (2, 1995, "b"),
        (2, 1995, ""),
        (2, 1995, None),
    ]
    invalid_year_rows = [(3, None, "a b"), (3, -1, "a b"), (3, 10_000, "a b")]
    pages = frame(
        PAGES_SCHEMA,
        [
            (page_id, *page)
            for page_id, page in enumerate(dated_rows + invalid_year_rows)
        ],
    )
    assert collect_sorted_rows(pages_to_ngrams(pages)) == [
        ("a", "b", 1995, 4, 3, 2),
        ("b", "a", 1995, 1, 1, 1),
    ]
    documents = pages.toDF("id", "book", "published", "body")
    assert collect_sorted_rows(documents_to_ngrams(documents, "body", "published")) == [
        ("a", "b", 1995, 4),
        ("b", "a", 1995, 1),
    ]


def test_page_ngrams_round_trip_through_format_and_parse(frame):
    ngrams = pages_to_ngrams(frame(PAGES_SCHEMA, [(1, 1, 7, 'say "a\u00a0b" \\ 9')]))
    columns = ["w1", "w2", "year", "occurrences"]
    assert collect_sorted_rows(
        parse_ngrams(format_ngrams(ngrams, "n_pages", "n_books")), *columns
    ) == collect_sorted_rows(ngrams, *columns)


def test_tags_do_not_overlap_and_reach_the_end_of_a_long_page(frame):
    pages = [
        (1, 1, 1995, "a b c x b c a a a a a"),
        (2, 1, 1985, "a b"),
        (3, 1, 1995, " "),
        (4, 1, 1995, "a " * 30_001),
    ]
    collocations = frame(
        PAIRS_SCHEMA, [(1990, "a", "b"), (1990, "b", "c"), (1990, "a", "a")]
    )
    assert collect_sorted_rows(
        tag_pages(
            frame(PAGES_SCHEMA, [*pages, (5, 1, None, "a b"), (6, 1, 1995, None)]),
            collocations,
        )
    ) == [
        (1, 11, 4, [1, 5, 7, 9]),
        (2, 2, 0, []),
        (3, 0, 0, []),
        (4, 30_001, 15_000, list(range(1, 30_000, 2))),
    ]


def test_concordance_numbers_hits_and_truncates_context_at_page_boundaries(frame):
    pages = frame(
        PAGES_SCHEMA,
        [
            (9, 1, 1995, "a b a b"),
            (2, 1, 1995, "a b 1 2 3 4 5 6 a b"),
            (1, 1, 1985, "a b"),
        ],
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(
            build_concordance(
                pages, frame(PAIRS_SCHEMA, [(1990, "a", "b"), (1990, "x", "y")])
            )
        )
    ] == [
        (1, 4, 2, 1, "", "1 2 3 4 5"),
        (2, 4, 2, 9, "2 3 4 5 6", ""),
        (3, 4, 9, 1, "", "a b"),
    ]


def test_chains_require_counts_within_a_factor_of_two(frame):
    counts = {
        ("a", "m"): 15,
        ("m", "low"): 7,
        ("m", "half"): 8,
        ("m", "double"): 30,
        ("m", "high"): 31,
    }
    counts["ha", "ha"] = 5
    collocations = frame(
        f"{PAIRS_SCHEMA}, c12 bigint, npmi double",
        [(1990, *pair, n, n / 100) for pair, n in counts.items()],
    )
    pages = frame(
        PAGES_SCHEMA, [(1, 1, 1995, "ha ha ha ha a m half"), (2, 1, 1985, "a m double")]
    )
    assert collect_sorted_rows(
        with_page_hits(chain_collocations(collocations), pages)
    ) == [
        (1990, "a", "m", "double", 15, 30, 0.15, 0),
        (1990, "a", "m", "half", 15, 8, 0.08, 1),
        (1990, "ha", "ha", "ha", 5, 5, 0.05, 2),
    ]


def test_grow_phrases_matches_reference_implementation(frame):
    rng = random.Random(3)
    fragments = [
        "one two three four five six",
        "ha ha ha",
        "red wine",
        "red the wine",
        *"the , 7 x y é ha".split(),
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(25)]
    pages = frame(
        PAGES_SCHEMA,
        [(page_id, 1, 1900 + page_id, text) for page_id, text in enumerate(texts)],
    )
    expected = brute_force.learn_phrases(texts, {"the"})
    assert max(n_words for _, n_words, _ in expected) > 4
    assert (
        collect_sorted_rows(grow_phrases(pages, frame("word string", ["the"])))
        == expected
    )


def test_unseen_pair_gets_best_suggestion_from_same_decade(frame):
    collocation_rows = [
        ("strong", "tea", 0.8),
        ("powerful", "brew", 0.5),
        ("mighty", "tea", 0.9),
        ("weak", "tea", -0.5),
    ]
    collocation_rows += [
        ("strong", "wind", 0.9),
        ("strong", "the", 0.9),
        ("tea", "brew", 0.6),
    ]
    similarity_rows = [
        ("powerful", "strong", 0.5),
        ("tea", "brew", 0.8),
        ("powerful", "mighty", 0.1),
    ]
    similarity_rows += [("powerful", "weak", 1.0)]
    counts = frame(
        f"{PAIRS_SCHEMA}, c12 bigint",
        [(1990, "powerful", "wind", 1), (1990, "powerful", "tea", 0)],
    )
    page_rows = [
        (1995, "powerful tea tea"),
        (1995, "Powerful tea, powerful, tea. powerful wind; powerful the"),
    ]
    page_rows += [
        (1985, "powerful tea"),
        (None, "powerful tea"),
        (1995, None),
        (1999, "A powerful tea"),
    ]
    suggestions = suggest_wording(
        frame(
            PAGES_SCHEMA,
            [(page_id, 1, *page) for page_id, page in enumerate(page_rows)],
        ),
        frame("word string", ["the"]),
        counts,
        frame(
            f"{PAIRS_SCHEMA}, npmi double", [(1990, *row) for row in collocation_rows]
        ),
        frame(
            "decade int, word string, neighbour string, cosine double",
            [(1990, *row) for row in similarity_rows],
        ),
    )
    expected_suggestion = "powerful", "tea", 3, "powerful", "brew", 0.4
    expected = [
        (0, 1, *expected_suggestion),
        (0, 2, "tea", "tea", 1, "tea", "brew", 0.48),
        (5, 2, *expected_suggestion),
    ]
    assert collect_sorted_rows(suggestions) == approx_rows(expected)
