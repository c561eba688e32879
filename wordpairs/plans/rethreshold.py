"""Evaluate threshold settings against the saved output of the scoring stage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis.calibration import validate_settings, evaluate_settings
from wordpairs.sources.stage_text import SCORES, read_stage_text

_log = logging.getLogger(__name__)


def rethreshold(
    spark: SparkSession, scores_folder: str, settings: DataFrame, report_folder: str
) -> DataFrame:
    """Count the pairs each valid setting selects. Write invalid settings and their errors to `report_folder` as JSON."""
    invalid_settings = validate_settings(settings).filter("problem IS NOT NULL")
    invalid_settings.write.json(report_folder)
    if examples := dict(invalid_settings.select("setting_id", "problem").take(10)):
        _log.warning(
            "Skipping invalid settings such as %s. All are listed in %s",
            examples,
            report_folder,
        )
    return evaluate_settings(read_stage_text(spark, scores_folder, SCORES), settings)
