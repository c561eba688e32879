"""Intermediate text files passed between pipeline stages. The line format is `decade w1 w2<TAB>value value ...`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from wordpairs.sources.filesystem import is_complete, require_absent

_KEY_TYPES = {"decade": "int", "w1": "string", "w2": "string"}

# Validation regex for each type. Positive exponents are limited to two digits so that every score is finite.
_TYPE_PATTERNS = {
    "int": r"[0-9]{1,4}",
    "string": r"[^ \t]+",
    "bigint": r"[0-9]{1,19}",
    "double": r"[+-]?(?:[0-9]{1,19}(?:\.[0-9]*)?|\.[0-9]+)(?:[eE](?:-[0-9]+|\+?0*[0-9]{1,2}))?",
}


@dataclass(frozen=True)
class Layout:
    """The schema of the value fields that follow the tab."""

    value_types: dict[str, str]

    @property
    def column_types(self) -> dict[str, str]:
        return _KEY_TYPES | self.value_types

    @property
    def pattern(self) -> str:
        key, values = (
            " ".join(map(_TYPE_PATTERNS.get, types.values()))
            for types in (_KEY_TYPES, self.value_types)
        )
        return rf"\A{key}\t{values}\z"

    def __str__(self) -> str:
        return f"{' '.join(_KEY_TYPES)}<TAB>{' '.join(self.value_types)}"


COUNTS_N = Layout({"c12": "bigint", "n": "bigint"})
COUNTS_C1 = Layout({"c12": "bigint", "n": "bigint", "c1": "bigint"})
SCORES = Layout({"npmi": "double"})


def write_stage_text(
    df: DataFrame, folder: str, layout: Layout, may_exist: bool = False
) -> None:
    """Write rows in their current order, followed by a `_SUCCESS` marker. Scores round-trip losslessly.

    Set `may_exist` to append to a folder that the same job has already created.
    """
    if not may_exist:
        require_absent(df.sparkSession, folder)
    line = concat_ws(
        "\t", concat_ws(" ", *_KEY_TYPES), concat_ws(" ", *layout.value_types)
    )
    writer = df.select(line).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.mode("append" if may_exist else "errorifexists").text(folder)


def read_stage_text(
    spark: SparkSession, folder: str, layout: Layout, with_places: bool = False
) -> DataFrame:
    """Parse a completed stage's output into typed columns. Any line that does not match the layout fails the job.

    `with_places` adds the `block` and `place` columns, which `with_row_number` uses to compute line numbers.
    """
    if not is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} is missing or was not written to its end")
    error_message = concat(lit(f"A line in {folder} is not '{layout}': "), "value")
    parts = when(
        col("value").rlike(layout.pattern),
        expr(r"split(replace(value, '\t', ' '), ' ')"),
    )
    # Use a generator so validation runs once per line, regardless of downstream filters and column pruning.
    lines = spark.read.text(folder).select(
        struct("_metadata.file_name", "_metadata.file_block_start").alias("block"),
        explode(array(parts.otherwise(raise_error(error_message)))).alias("parts"),
    )
    columns = [
        f"CAST(parts[{i}] AS {dtype}) AS {name}"
        for i, (name, dtype) in enumerate(layout.column_types.items())
    ]
    position_columns = (
        ["block", "monotonically_increasing_id() AS place"] if with_places else []
    )
    return lines.selectExpr(*columns, *position_columns)
