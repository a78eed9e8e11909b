"""Streaming sources of raw topic records.

Both sources give the same columns as Spark's Kafka source, with key and value
as text: ``key, value, partition, offset, timestamp``. ``as_feed_records``
renames them to the archive's names so every operator works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.schemas import FEED_RECORD

KAFKA_COLUMNS = ["key", "value", "partition", "offset", "timestamp"]


def kafka_message_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribes to one topic. Offsets are tracked in the query's checkpoint;
    ``starting_offsets`` applies only to a query with no checkpoint yet."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def file_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived records arriving as Parquet files in ``path`` (declared schema)."""
    reader = spark.readStream.schema(FEED_RECORD).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.load(path)
    return raw.select(
        F.col("record_key").alias("key"),
        F.col("payload").alias("value"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        F.col("broker_ts").alias("timestamp"),
    )


def heartbeats(spark: SparkSession) -> DataFrame:
    """One row without a record for each trigger, so that a query has something to do when nothing arrives."""
    beats = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    types = {"key": "string", "value": "string", "partition": "int", "offset": "bigint", "timestamp": "timestamp"}
    # Taken from the row, not written as constants, as the source would be optimised away.
    return beats.select(*[F.when(F.col("value") < 0, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()])


def as_feed_records(stream: DataFrame) -> DataFrame:
    """Kafka-style columns renamed to the archive's record columns."""
    return stream.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
    )
