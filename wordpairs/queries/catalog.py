"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordpairs.queries import (
    extraction,
    history,
    intake,
    maintenance,
    pages,
    quality,
    reporting,
    steps,
    streams,
    tuning,
    variants,
    words,
)

_TOPICS = (
    extraction,
    intake,
    maintenance,
    variants,
    reporting,
    tuning,
    quality,
    history,
    words,
    pages,
    streams,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
