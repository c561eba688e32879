"""Synthetic test documents and text helpers."""

import random
import re

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row cut part node score kept rule counts digest original label words start length offset piece ids
    n_words n_removed component component_id sequence_id text_hash trains unit order size suspects tie host path
    verdict address target tag""".split()


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, "one"),
    (
        6,
        "Éa éa \N{KELVIN SIGN} a\N{NO-BREAK SPACE}b \x00 😀 it's <|endoftext|> x\x1cy  \n\nZ",
    ),
    (7, random_text(7, 40_000)),
    (8, "x" * 70_000),
    (9, "ha " * 300),
    (10, random_text(10, 60)),
    (10, random_text(10, 60)),
    (10, random_text(11, 60)),
    (None, random_text(12, 60)),
    (None, random_text(12, 60)),
    (None, None),
    (-(2**63), random_text(13, 35)),
    (2**63 - 1, random_text(13, 35)),
]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
