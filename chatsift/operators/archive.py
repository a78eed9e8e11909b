"""Checks of the stored topic archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsift.functions.timing import DEFAULT_BATCH_SECONDS, batch_start
from chatsift.schemas import RECORD_KEY

STRETCH = 100_000


def archive_gaps(records: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS, stretch: int = STRETCH) -> DataFrame:
    """Runs of offsets that no record of their partition has, with the arrival batches on either side.

    Offsets are compared within stretches of ``stretch``, and then the ends of neighbouring stretches, so that a busy partition
    is shared by many tasks. Records stored twice count once.
    """
    rows = records.groupBy(*RECORD_KEY).agg(batch_start(F.min("broker_ts"), seconds).alias("batch"))
    place = F.struct(F.col("kafka_offset").alias("offset"), "batch")
    rows = rows.select("kafka_partition", F.floor(F.col("kafka_offset") / stretch).alias("stretch"), place.alias("first"), place.alias("last"))
    ends = rows.groupBy("kafka_partition", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def gaps(places: DataFrame, within: list[str]) -> DataFrame:
        before = F.lag("last").over(Window.partitionBy(*within).orderBy("first"))
        return places.withColumn("before", before).where(F.col("first.offset") > F.col("before.offset") + 1)

    found = gaps(rows, ["kafka_partition", "stretch"]).unionByName(gaps(ends, ["kafka_partition"]))
    return found.select(
        "kafka_partition", (F.col("before.offset") + 1).alias("first_missing"), (F.col("first.offset") - 1).alias("last_missing"),
        (F.col("first.offset") - F.col("before.offset") - 1).alias("n_missing"), F.col("before.batch").alias("batch_before"), F.col("first.batch").alias("batch_after"))
