"""Streaming jobs over raw corpus lines.

These jobs use no watermark: every record is counted, regardless of its arrival time or year. State that grows with
the corpus is therefore merged into stored tables on each micro-batch instead of being held in the state store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
    window,
)

from wordpairs.functions.lines import is_record, record_columns
from wordpairs.functions.words import ENGLISH
from wordpairs.operators.cleaning import classify_lines, clean_lines
from wordpairs.operators.counting import bigram_counts, distinct_decades, with_decade
from wordpairs.operators.joins import DECADE_PAIR_KEY, PAIR_KEY
from wordpairs.operators.novelty import probably_among, filter_new_rows
from wordpairs.operators.ranking import top_k_per_decade
from wordpairs.operators.selection import Thresholds, select_collocations
from wordpairs.plans.mining import score_partial_counts
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stored_table import BatchId, KeyedTable, StoredTable
from wordpairs.streaming.job import StreamJob

_PAIR_COUNTS_SCHEMA = "decade int, w1 string, w2 string, c12 bigint"


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


def maintain_pair_counts(
    job: StreamJob, lines: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> KeyedTable:
    """Maintain pair counts per decade in a single pass over the feed. Each batch writes only its partial sums.

    Malformed rows go to the job's `quarantine` table, with their `reason` and number of `copies`.
    """
    counts = KeyedTable(
        job.table("counts"), DECADE_PAIR_KEY, _sum_columns("c12", "n_records")
    )
    counts.log.create_if_absent(f"{_PAIR_COUNTS_SCHEMA}, n_records bigint")
    quarantine = job.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        rejected = when(isnotnull("reason"), struct(*lines.columns, "reason")).alias(
            "rejected"
        )
        agg_exprs = expr("sum(IF(reason IS NULL, occurrences, 0)) AS c12"), count(
            "*"
        ).alias("n_records")
        batch_counts = materialize(
            with_decade(batch_df).groupBy(*DECADE_PAIR_KEY, rejected).agg(*agg_exprs)
        )
        quarantine.append(
            batch_counts.filter("rejected IS NOT NULL").selectExpr(
                "rejected.*", "n_records AS copies"
            ),
            batch_id,
        )
        quarantine.compact()
        counts.upsert(
            batch_counts.filter("rejected IS NULL").drop("rejected"), batch_id
        )

    job.run(
        classify_lines(lines, stopwords, alphabet).filter(
            "reason IS NOT NULL OR clean_words"
        ),
        "counts",
        process_batch,
    )
    return counts


def maintain_top_collocations(
    job: StreamJob,
    lines: DataFrame,
    stopwords: DataFrame,
    thresholds: Thresholds,
    k: int = 10,
    alphabet: str = ENGLISH,
) -> StoredTable:
    """Maintain the top `k` collocations per decade.

    A new record changes its decade's totals and therefore all of that decade's scores, so each batch rescores the
    affected decades. A batch stores only its partial counts, which are summed during scoring.
    """
    counts = KeyedTable(
        job.table("counts", partition_by="decade"), DECADE_PAIR_KEY, _sum_columns("c12")
    )
    counts.log.create_if_absent(_PAIR_COUNTS_SCHEMA)
    top_table = job.table("top")
    top_table.create_if_absent(
        "decade int, rank int, w1 string, w2 string, npmi double"
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts.log.append(bigram_counts(batch_df), batch_id)
        if not top_table.has_applied(batch_id):
            is_affected = col("decade").isin(
                distinct_decades(counts.log.read_last_change())
            )
            scores = score_partial_counts(counts.log.read().filter(is_affected)).select(
                *DECADE_PAIR_KEY, "npmi"
            )
            top_k = top_k_per_decade(
                select_collocations(materialize(scores, "zstd"), thresholds), k
            )
            unaffected = top_table.read().filter(~is_affected)
            top_table.replace(
                unaffected.union(top_k.select(unaffected.columns)), batch_id
            )
        # Compact only after publishing the rankings, since the affected decades are read from the latest commit.
        counts.compact()

    job.run(
        clean_lines(lines, stopwords, alphabet).select(
            *PAIR_KEY, "year", "occurrences"
        ),
        "counts",
        process_batch,
    )
    return top_table


def maintain_distinct_records(job: StreamJob, lines: DataFrame) -> KeyedTable:
    """Deduplicate records into the job's `records` table, and maintain and return the yearly totals.

    Rows with the same `record_id` and `line` are duplicates, regardless of arrival time. Each batch is deduplicated
    map-side before the shuffle. On the stored side, little more than the keys of redelivered records is shuffled.
    """
    agg_exprs = _sum_columns("n_records", "occurrences")
    dedup_key = ("record_id", "digest")
    records = job.table("records", sort_by=dedup_key)
    totals = KeyedTable(job.table("totals"), ["year"], agg_exprs)
    derived_columns = {"digest": unhex(sha2("line", 256)), **record_columns()}
    valid_lines = lines.filter(is_record()).select("record_id", "line")
    records.create_if_absent(valid_lines.withColumns(derived_columns).schema)
    totals.log.create_if_absent("year int, n_records bigint, occurrences bigint")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not records.has_applied(batch_id):
            records.append(
                filter_new_rows(
                    materialize(batch_df.distinct()).withColumns(derived_columns),
                    records.read(),
                    dedup_key,
                ),
                batch_id,
            )
        totals.upsert(
            records.read_last_change()
            .withColumn("n_records", lit(1))
            .groupBy("year")
            .agg(*agg_exprs),
            batch_id,
        )
        # Compact only after updating the totals, since they read this batch from the latest commit.
        records.compact()

    job.run(valid_lines, "records", process_batch)
    return totals


def maintain_intake_metrics(
    job: StreamJob, lines: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> KeyedTable:
    """Maintain counts of malformed, filtered and clean lines per UTC hour of `exported_at`."""
    hourly_metrics = (
        classify_lines(lines, stopwords, alphabet)
        .groupBy(window("exported_at", "1 hour"))
        .agg(
            count("*").alias("n_lines"),
            count("reason").alias("n_rejected"),
            expr("count_if(reason IS NULL AND NOT clean_words) AS n_filtered"),
            expr("count_if(reason IS NULL AND clean_words) AS n_clean"),
        )
    )
    return job.keep(
        hourly_metrics.selectExpr("window.start AS hour_start", "* EXCEPT (window)"),
        "health",
        ["hour_start"],
    )


def maintain_first_attestations(
    job: StreamJob, lines: DataFrame, stopwords: DataFrame, alphabet: str = ENGLISH
) -> KeyedTable:
    """Maintain each pair's first and last observed year, and the record ID of its earliest occurrence.

    Most records change nothing, so a pair is upserted only if the batch changes its stored values. Stored rows are
    prefiltered, so little more than those matching the batch's pairs is shuffled.
    """
    table = KeyedTable(job.table("attestations"), PAIR_KEY)
    attestations = clean_lines(lines, stopwords, alphabet).filter("occurrences > 0")
    attestations = attestations.selectExpr(
        *PAIR_KEY, "year AS first_year", "year AS last_year", "record_id"
    )
    table.log.create_if_absent(attestations.schema)

    def aggregate_year_bounds(df: DataFrame) -> DataFrame:
        """Return one row per pair, with `is_new` set if either bound comes from a new row. Ties favor stored rows."""
        bounds = df.groupBy(PAIR_KEY).agg(
            expr("min(struct(first_year, record_id, is_new)) AS earliest"),
            expr("min(struct(-last_year AS negated_year, is_new)) AS latest"),
        )
        year_exprs = "earliest.first_year", "-latest.negated_year AS last_year"
        return bounds.selectExpr(
            *PAIR_KEY,
            *year_exprs,
            "earliest.record_id",
            "earliest.is_new OR latest.is_new AS is_new",
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_bounds = materialize(
            aggregate_year_bounds(batch_df.withColumn("is_new", lit(True)))
        )
        stored_bounds = probably_among(
            table.log.read(), batch_bounds.select(PAIR_KEY), batch_bounds.count()
        )
        merged_bounds = aggregate_year_bounds(
            batch_bounds.unionByName(stored_bounds.withColumn("is_new", lit(False)))
        )
        table.upsert(merged_bounds.filter("is_new").drop("is_new"), batch_id)

    job.run(attestations, "attestations", process_batch)
    return table
