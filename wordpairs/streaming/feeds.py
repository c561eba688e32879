"""Streaming file sources. A feed is a folder that continuously receives Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_feed(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the folder's Parquet files, oldest first, processing each file once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_as_feed(
    df: DataFrame, folder: str, min_batches: int = 3, max_batch_rows: int = 10**9
) -> DataFrame:
    """Copy a stored table to a new feed and stream it in batches of bounded size, to backfill a streaming job."""
    spark = df.sparkSession
    target_rows_per_file = math.ceil(
        df.count() / (min_batches * max(1, df.rdd.getNumPartitions()))
    )
    rows_per_file = min(max(target_rows_per_file, 1), max_batch_rows)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files = spark.read.format("binaryFile").load(folder).count()
    files_per_batch = min(
        math.ceil(n_files / min_batches), max_batch_rows // rows_per_file
    )
    return read_feed(spark, folder, df.schema, files_per_batch)
