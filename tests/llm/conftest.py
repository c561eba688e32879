import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.texts import CONFLICTING_COLUMNS, DOCS_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(frame) -> DataFrame:
    """Return edge-case documents (null, empty, very long, duplicate) with extra columns to test name collisions."""
    return (
        frame(DOCS_SCHEMA, EDGE_CASE_ROWS)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        .repartition(3)
    )


@pytest.fixture(scope="session")
def no_docs(frame) -> DataFrame:
    return frame(DOCS_SCHEMA)
