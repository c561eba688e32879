"""Streaming job that counts collocation matches in newly scanned pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.operators.joins import DECADE_PAIR_KEY
from wordpairs.operators.novelty import probably_among
from wordpairs.operators.text import tokenize_dated_pages, explode_page_pairs
from wordpairs.sources.scratch import materialize
from wordpairs.sources.stored_table import BatchId, KeyedTable
from wordpairs.streaming.job import StreamJob


def maintain_match_counts(
    job: StreamJob, pages: DataFrame, collocations: DataFrame
) -> KeyedTable:
    """Maintain each collocation's match count, page count and first and last scan times over pages from its decade.

    Every scan has a unique `page_id`, so counts are additive across batches. Each batch is aggregated before the
    join with the collocations, so even the most frequent pair contributes only one row. Nearly all collocations
    absent from the batch are filtered out before the shuffle.
    """
    collocation_keys = materialize(collocations.select(DECADE_PAIR_KEY))
    agg_exprs = [
        F.sum("n_hits").alias("n_hits"),
        F.sum("n_pages").alias("n_pages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    occurrences = explode_page_pairs(
        tokenize_dated_pages(pages), "decade", "scanned_at"
    ).selectExpr(
        *DECADE_PAIR_KEY,
        "1L AS n_hits",
        "bigint(once_per_page) AS n_pages",
        "scanned_at AS first_seen",
        "scanned_at AS last_seen",
    )
    table = KeyedTable(job.table("sightings"), DECADE_PAIR_KEY, agg_exprs)
    table.log.create_if_absent(occurrences.schema)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        counts = materialize(batch_df.groupBy(DECADE_PAIR_KEY).agg(*agg_exprs))
        table.upsert(
            counts.join(
                probably_among(
                    collocation_keys, counts.select(DECADE_PAIR_KEY), counts.count()
                ),
                DECADE_PAIR_KEY,
            ),
            batch_id,
        )

    job.run(occurrences, "sightings", process_batch)
    return table
