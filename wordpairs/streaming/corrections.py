"""Streaming job for corrections that arrive out of order."""

from pyspark.sql import DataFrame

from wordpairs.operators.corrections import YEARLY_KEY, get_latest_corrections
from wordpairs.sources.stored_table import KeyedTable
from wordpairs.streaming.job import StreamJob


def maintain_latest_corrections(job: StreamJob, corrections: DataFrame) -> KeyedTable:
    """Maintain the latest correction per pair and year. Deletes leave tombstones so older counts cannot undo them."""
    return job.keep(get_latest_corrections(corrections), "corrections", YEARLY_KEY)
