"""Independent reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements favour readability over performance. `{{name}}` inlines the relations defined in `shared/name.sql`.
"""

import re
from importlib.resources import files


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the named query's SQL, expanding includes recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_sql(f"shared/{match[1]}"), template
    ).strip()
