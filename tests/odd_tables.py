"""Synthetic input tables with nulls, duplicates, malformed lines and boundary years."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = [
    *"a A b aa Aa AA aaaa green greet greens Green house mouse hou se the The null NaN it's".split(),
    *(
        "",
        "x" * 40,
        "\N{KELVIN SIGN}",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "😀",
        "אב",
        "גד",
    ),
]
YEARS = [
    0,
    1,
    4,
    5,
    9,
    10,
    15,
    25,
    35,
    45,
    99,
    100,
    1985,
    1990,
    1991,
    1995,
    1999,
    2000,
    9989,
    9990,
    9999,
]
INVALID_YEARS = [-1, 10_000, 2**31 - 1, -(2**31), None]
MALFORMED_LINES = [
    None,
    "",
    "\t",
    "a A\t1\t1\rA a\t2\t2",
    "\r\na A\t5\t3\t1\r\n",
    '"a A\t5\t5',
    "a\x00 A\t5\t5",
]
INVALID_YEAR_LINES = [f"aa b\t{year}\t5" for year in (-(2**31), 2**31 - 1, -1, "+1990")]
STOP_LISTS = {
    "eng": ["the\rb", " the", None, "\N{KELVIN SIGN}", "é", "it's"],
    "eng_revised": ["The\nthe"],
    "": ["z"],
}


def write_edge_case_tables(output_dir: Path, like: str) -> str:
    """Write the edge-case tables to `output_dir`, reusing the table schemas from the `like` directory."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return datetime(rng.choice([1969, 2024]), 12, 31, tzinfo=UTC) + timedelta(
            minutes=rng.randrange(3000)
        )

    def random_line() -> str | None:
        count = rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 20, "050", 1000, "?"])
        suffix = rng.choice(["", "\t", "\t1\t5", "\t\t30\t"])
        line = f"{rng.choice(WORDS)} {rng.choice(WORDS)}\t{rng.choice(YEARS)}\t{count}{suffix}"
        return rng.choice(MALFORMED_LINES) if rng.random() < 0.03 else line

    def random_pair() -> list[str | None]:
        return rng.choices([*WORDS, "a b", "a\n", None], k=2)

    def random_year() -> int | None:
        return rng.choice(YEARS + INVALID_YEARS)

    def random_count() -> int | None:
        return rng.choice([None, -1, 0, 1, 2, 30])

    def random_text() -> str | None:
        length = rng.choice([None, 0, 1, 2, 50, 90])
        return (
            None
            if length is None
            else " ".join(rng.choices([*WORDS, "a a a a", ",", "\r\n"], k=length))
        )

    lines = [
        (
            rng.randrange(-50, 3000),
            rng.choice(["", "s"]),
            random_timestamp(),
            random_line(),
        )
        for _ in range(2500)
    ]
    lines += [
        (i, "s", random_timestamp(), text) for i, text in enumerate(INVALID_YEAR_LINES)
    ]
    operations = ["set", "set", "delete", "SET", None]
    labels = ["GOOD", "bad ", " Good", "unsure", None]
    tables = {
        "bigram_lines": lines + lines[:300],
        "hebrew_lines": lines,
        "stop_lines": [
            (name, *entry)
            for name, entries in STOP_LISTS.items()
            for entry in enumerate(entries)
        ],
        "fiction_bigrams": [
            (*random_pair(), random_year(), random_count()) for _ in range(900)
        ],
        "count_corrections": [
            (
                i,
                *random_pair(),
                random_year(),
                rng.choice(operations),
                random_count(),
                random_timestamp(),
            )
            for i in range(900)
        ]
        * 2,
        "pair_reviews": [
            (i, rng.choice(labels), random_year(), *random_pair())
            for i in range(-100, 3000)
        ],
        "book_pages": [
            (
                i,
                rng.randrange(20),
                None,
                random_year(),
                random_timestamp(),
                random_text(),
            )
            for i in range(-20, 130)
        ],
        "documents": [
            (i, random_text(), rng.choice(["", "en", "EN", None]), "source", 0)
            for i in range(100)
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), schema=schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
