"""Queries for tuning the stop list and thresholds, and for sizing a run."""

from pyspark.sql import DataFrame, SparkSession

from wordpairs.analysis import calibration, sketches, stop_words
from wordpairs.analysis.comparison import diff_selections
from wordpairs.operators.cleaning import clean_ngrams, remove_stopwords
from wordpairs.operators.counting import bigram_counts, pair_counts
from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.operators.periods import DECADE_HALF, with_decade_halves
from wordpairs.plans.mining import MiningPipeline
from wordpairs.plans.rethreshold import rethreshold
from wordpairs.queries.inputs import THRESHOLDS, QueryInputs, export_stage_folder
from wordpairs.sources.scratch import materialize, scratch_path
from wordpairs.sources.stage_text import SCORES


def stop_word_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much of the corpus each stop word removes and identify unused entries."""
    inputs = QueryInputs(spark, tables)
    return stop_words.measure_stop_word_impact(inputs.records(), inputs.stopwords())


def stop_word_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest as stop words the 100 words in the cleaned corpus with the most distinct collocates."""
    inputs = QueryInputs(spark, tables)
    return stop_words.find_stop_word_candidates(
        inputs.all_time_counts(), inputs.stopwords()
    )


def stop_list_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Return the collocations the revised stop list would add or remove. The corpus is aggregated only once."""
    inputs = QueryInputs(spark, tables)
    stop_lists = old_stopwords, new_stopwords = inputs.stopwords(
        "eng"
    ), inputs.stopwords("eng_revised")
    counts = materialize(
        bigram_counts(
            clean_ngrams(
                inputs.records(), old_stopwords.join(new_stopwords, "word", "left_semi")
            )
        )
    )
    old_results, new_results = (
        MiningPipeline(remove_stopwords(counts, stopwords), THRESHOLDS).tested
        for stopwords in stop_lists
    )
    changes = stop_words.flag_direct_changes(
        diff_selections(old_results, new_results), old_stopwords, new_stopwords
    )
    return changes.select(*DECADE_PAIR_KEY, "change", "direct", "old_npmi", "new_npmi")


def rethreshold_saved_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Count the saved scores that pass each threshold setting. Invalid settings are reported and skipped."""
    inputs = QueryInputs(spark, tables)
    scores_dir = export_stage_folder(inputs.scores(), SCORES)
    return rethreshold(
        spark,
        scores_dir,
        inputs.read("run_settings"),
        scratch_path(spark, "invalid-settings"),
    )


def threshold_for_top_share(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the thresholds that keep the top 1, 5, 10 and 25 percent of each decade's scores."""
    return calibration.compute_top_percent_thresholds(
        QueryInputs(spark, tables).mining().scores
    )


def collocation_replication(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how many collocations from a decade's even years replicate in its odd years, by occurrence count."""
    counts = materialize(
        pair_counts(
            with_decade_halves(QueryInputs(spark, tables).clean_records()), DECADE_HALF
        )
    )
    return calibration.compute_replication_rates(
        MiningPipeline(counts, THRESHOLDS, DECADE_HALF).tested
    )


def approx_score_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate score percentiles per decade as a low-cost guide to choosing thresholds."""
    return sketches.estimate_score_quantiles(QueryInputs(spark, tables).scores())


def approx_vocabulary_growth(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate per-decade and cumulative distinct counts of words and pairs."""
    return sketches.estimate_vocabulary_growth(
        QueryInputs(spark, tables).clean_records()
    )


def approx_frequent_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the heavy hitters (pairs with at least 0.1% of a decade's occurrences) without counting every pair."""
    return sketches.estimate_frequent_pairs(QueryInputs(spark, tables).clean_records())
