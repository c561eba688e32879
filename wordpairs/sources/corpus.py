"""Corpus readers and writers. Every reader returns one row per record, with its text in the `line` column."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

DEFLATE_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def scan_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles with long keys and text values, ignoring the keys. Compression is detected per file.

    `SparkContext.sequenceFile` would pickle every record through a Python worker. Spark's Java API
    can treat Hadoop's `Text` as a JavaBean (a byte buffer and its used length), which keeps the scan in the JVM.
    """
    hadoop_io = spark._jvm.org.apache.hadoop.io
    key_class = hadoop_io.LongWritable().getClass()
    value_class = hadoop_io.Text().getClass()
    values = spark._jsc.sequenceFile(
        path, key_class, value_class, spark.sparkContext.defaultParallelism
    ).values()
    buffers = DataFrame(
        spark._jsparkSession.createDataFrame(values, value_class), spark
    )
    return buffers.selectExpr("string(substring(bytes, 1, length)) AS line")


def write_sequencefile(lines: DataFrame, path: str, codec: str | None = None) -> None:
    """Write the non-null lines as SequenceFiles keyed by `record_id`, without leaving the JVM.

    Pass a Hadoop codec class name as `codec` to enable block compression.
    """
    jvm = lines.sparkSession._jvm
    spark_api = jvm.org.apache.spark
    key_encoder = spark_api.sql.Encoders.LONG()
    value_encoder = spark_api.sql.Encoders.STRING()
    records = lines.filter("line IS NOT NULL").select("record_id", "line")
    pair_rdd = getattr(records._jdf, "as")(
        spark_api.sql.Encoders.tuple(key_encoder, value_encoder)
    ).rdd()
    writer = spark_api.rdd.RDD.rddToSequenceFileRDDFunctions(
        pair_rdd,
        key_encoder.clsTag(),
        value_encoder.clsTag(),
        spark_api.WritableFactory.longWritableFactory(),
        spark_api.WritableFactory.stringWritableFactory(),
    )
    writer.saveAsSequenceFile(
        path,
        jvm.scala.Option.apply(jvm.java.lang.Class.forName(codec) if codec else None),
    )


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files with one record per line. Quotes and backslashes are read literally."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_text(lines: DataFrame, path: str) -> None:
    """Write the non-null lines as UTF-8 text files."""
    lines.filter("line IS NOT NULL").select("line").write.text(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with a `line` column. Other columns are kept to help identify malformed records."""
    return spark.read.parquet(path)


def format_ngrams(ngrams: DataFrame, *extra_fields: str) -> DataFrame:
    """Format typed records as tab-separated corpus lines, appending `extra_fields` after the count."""
    pair = concat_ws(" ", "w1", "w2")
    return ngrams.select(
        concat_ws("\t", pair, "year", "occurrences", *extra_fields).alias("line")
    )


CORPUS_READERS = {
    "sequencefile": scan_sequencefile,
    "text": scan_text,
    "parquet": scan_parquet,
}
