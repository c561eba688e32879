"""Queries for pipeline reports and diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wordpairs.analysis import reports, significance
from wordpairs.operators.counting import bigram_counts, word_counts
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.ranking import top_k_per_decade
from wordpairs.operators.scoring import explain_pairs
from wordpairs.plans.publishing import WordIndex, write_report
from wordpairs.queries.inputs import QueryInputs
from wordpairs.sources.scratch import materialize, scratch_path


def decade_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write a text report of the top ten collocations per decade and return its lines."""
    report = materialize(
        reports.format_report(
            top_k_per_decade(QueryInputs(spark, tables).mining().collocations)
        )
    )
    write_report(report, scratch_path(spark, "report"))
    return report


def stage_volumes(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the row count and key size in bytes after each pipeline stage."""
    pipeline = QueryInputs(spark, tables).mining(count("*").alias("n_records"))
    stages = {
        "clean_records": pipeline.counts,
        "counts": pipeline.counts,
        "scores": pipeline.scores,
        "collocations": pipeline.collocations,
    }
    return reports.measure_stage_volumes(
        stages, row_weights={"clean_records": "n_records"}
    )


def decade_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each decade's size, vocabulary, pruned pairs, score sum and collocation yield."""
    pipeline = QueryInputs(spark, tables).mining()
    return reports.decade_profile(
        explain_pairs(pipeline.statistics), pipeline.words, pipeline.tested
    )


def word_position_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count word occurrences per decade, separately for the first and second position."""
    return word_counts(bigram_counts(QueryInputs(spark, tables).clean_records()))


def pair_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's joint, marginal and total counts, probability, PMI, NPMI and pruning outcome."""
    return explain_pairs(QueryInputs(spark, tables).mining().statistics)


def relative_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's NPMI as a fraction of its decade's sum, with the result of each threshold check."""
    threshold_results = QueryInputs(spark, tables).mining().tested
    return threshold_results.select(
        *DECADE_PAIR_KEY,
        "npmi",
        "npmi_sum",
        "rel_npmi",
        "passes_absolute",
        "passes_relative"
    )


def association_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Compute additional association measures and rank the collocations by each."""
    return significance.with_association_measures(
        QueryInputs(spark, tables).mining().collocations
    )


def significant_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the positively associated pairs that are significant at a 1% false discovery rate."""
    return significance.find_significant_pairs(QueryInputs(spark, tables).scores())


def well_attested_top_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten collocations per decade among those that are frequent and dispersed across years and books."""
    well_attested = reports.filter_well_attested(
        QueryInputs(spark, tables).mining(*reports.dispersion_aggregates()).collocations
    )
    return top_k_per_decade(well_attested).select(
        "decade", "rank", *PAIR_KEY, "c12", "n_years", "n_books", "npmi"
    )


def publish_word_index(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return an index of each word's top left and right collocates per decade."""
    index = WordIndex(spark, scratch_path(spark, "word-index"))
    index.publish(
        reports.find_word_partners(QueryInputs(spark, tables).mining().collocations)
    )
    return index.read()
