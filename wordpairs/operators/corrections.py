"""Upserts and deletes of individual yearly counts.

A corrected table stores the `issued_at` and `correction_id` of the latest correction for each key, and keeps
deleted keys as tombstones with null `occurrences`. A late-arriving older correction therefore has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, when

from wordpairs.functions.periods import is_valid_year
from wordpairs.operators.counting import with_decade

YEARLY_KEY = ["w1", "w2", "year"]


def validate_corrections(corrections: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid corrections."""
    reason = (
        when(expr("w1 IS NULL OR w2 IS NULL"), "missing_word")
        .when(isnull("year") | ~is_valid_year(), "bad_year")
        .when(
            expr("change_type IS NULL OR change_type NOT IN ('set', 'delete')"),
            "bad_change_type",
        )
        .when(
            expr("change_type = 'set' AND (occurrences IS NULL OR occurrences < 0)"),
            "bad_count",
        )
    )
    return corrections.withColumn("reason", reason)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each key, breaking ties by the highest `correction_id`."""
    candidate = "struct(issued_at, correction_id, change_type, IF(change_type = 'set', occurrences, NULL) AS count)"
    valid = validate_corrections(corrections).filter("reason IS NULL")
    latest = valid.groupBy(YEARLY_KEY).agg(expr(f"max({candidate}) AS winner"))
    return latest.selectExpr(
        *YEARLY_KEY,
        "winner.correction_id",
        "winner.issued_at",
        "winner.change_type",
        "winner.count AS occurrences",
    )


def to_corrected_schema(yearly_counts: DataFrame) -> DataFrame:
    """Convert yearly counts to the corrected table schema."""
    null_correction = "CAST(NULL AS STRUCT<issued_at: TIMESTAMP, correction_id: BIGINT>) AS correction"
    return with_decade(
        yearly_counts.selectExpr(*YEARLY_KEY, "occurrences", null_correction)
    )


def merge_corrections(target: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Upsert or soft-delete rows of a corrected table where the incoming correction is newer than the stored one."""
    updates = latest_corrections.selectExpr(
        *YEARLY_KEY,
        "occurrences AS offered",
        "struct(issued_at, correction_id) AS offer",
    )
    is_newer = "offer IS NOT NULL AND (correction IS NULL OR offer > correction)"
    merged = target.join(updates, YEARLY_KEY, "full").selectExpr(
        *YEARLY_KEY,
        f"IF({is_newer}, offered, occurrences) AS occurrences",
        f"IF({is_newer}, offer, correction) AS correction",
    )
    return with_decade(merged)


def get_active_counts(table: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a corrected table, with a `corrected` flag."""
    active = table.filter("occurrences IS NOT NULL")
    return active.selectExpr(
        *YEARLY_KEY, "occurrences", "correction IS NOT NULL AS corrected"
    )
