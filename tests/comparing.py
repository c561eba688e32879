"""Test helpers for comparing results against DuckDB, expected rows and output files."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from wordpairs.queries.sql import load_sql


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_main_corpus(tables_dir: str, query: str, *shared_ctes: str) -> pd.DataFrame:
    """Run a query against the main corpus CTEs and any additional `shared_ctes`."""
    ctes = ",\n".join(load_sql(f"shared/{name}") for name in ("main", *shared_ctes))
    return connect_duckdb(tables_dir).sql(f"WITH {ctes}\n{query}").df()


def _normalize_frame(table: pa.Table) -> pd.DataFrame:
    sort_columns = [
        field.name
        for field in table.schema
        if not pa.types.is_floating(field.type) and not field.type.num_fields
    ]
    pdf = table.sort_by([(name, "ascending") for name in sort_columns]).to_pandas(
        integer_object_nulls=True
    )
    for field in table.schema:
        if pa.types.is_timestamp(field.type):
            pdf[field.name] = pdf[field.name].dt.tz_convert("UTC")
        elif field.type.num_fields:
            pdf[field.name] = pdf[field.name].map(lambda items: repr(items.tolist()))
    return pdf


def assert_matches_sql(result: pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that the result matches the query's schema and rows: doubles to nine digits, other types exactly."""
    actual = _normalize_frame(result)
    expected = _normalize_frame(connect_duckdb(tables_dir).sql(sql).to_arrow_table())
    assert list(actual.dtypes.items()) == list(expected.dtypes.items())
    pd.testing.assert_frame_equal(
        actual.select_dtypes(exclude="float"),
        expected.select_dtypes(exclude="float"),
        check_exact=True,
    )
    pd.testing.assert_frame_equal(
        actual.select_dtypes("float"),
        expected.select_dtypes("float"),
        rtol=1e-9,
        atol=1e-11,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only `columns`. Nulls sort last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def approx_rows(rows: Iterable[tuple], tolerance: float = 1e-9) -> list:
    """Sort the rows and wrap floats in `pytest.approx` for comparison with `collect_sorted_rows` output."""
    return [
        tuple(
            (
                pytest.approx(value, rel=0, abs=tolerance)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted(rows)
    ]


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Return the lines of all part files in a directory, in file name order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]


def assert_interchangeable_words_recall(
    actual: Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that there are no duplicates or false positives and that recall is high enough.

    At most 5% of the rows with Jaccard >= 0.7 and 20% of all rows may be missing, rounded up.
    """
    actual, expected = list(actual), set(expected)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    for min_jaccard, max_miss_rate in ((0.7, 0.05), (0.5, 0.2)):
        relevant = {row for row in expected if row[3] >= min_jaccard}
        assert len(relevant.difference(actual)) <= math.ceil(
            max_miss_rate * len(relevant)
        )
