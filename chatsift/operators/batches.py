"""Arrival batches: which fixed processing-time slice each record falls in.

The live job decides per slice (15 seconds by default) and keeps nothing
between slices. On a stored archive the slice is recomputed from the broker
arrival time, so replay and stream agree when their boundaries do. A late
message counts in the slice of its arrival, not of its own send time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.functions.payload import DECODED
from chatsift.functions.timing import DEFAULT_BATCH_SECONDS, batch_start


def assign_batches(messages: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS, ts_col: str = "broker_ts") -> DataFrame:
    """Adds ``batch_start``: the arrival time rounded down to the batch width."""
    return messages.withColumn("batch_start", batch_start(F.col(ts_col), seconds))


def batch_activity(classified: DataFrame, seconds: int = DEFAULT_BATCH_SECONDS) -> DataFrame:
    """Per arrival batch with records: records, decoded messages, and whether it writes.

    ``classified`` holds one row per record with ``payload_state`` and
    ``messages``. A batch that decodes to no message writes nothing.
    """
    n_msgs = F.when(F.col("payload_state") == DECODED, F.size("messages")).otherwise(F.lit(0))
    per_batch = (
        classified.select(batch_start(F.col("broker_ts"), seconds).alias("batch_start"), n_msgs.alias("n"))
        .groupBy("batch_start")
        .agg(F.count(F.lit(1)).alias("n_records"), F.sum("n").cast("bigint").alias("n_messages"))
    )
    return per_batch.withColumn("writes", F.col("n_messages") > 0)


def stamp_processing_time(df: DataFrame, clock: F.Column | None = None, name: str = "timestamp") -> DataFrame:
    """Adds the processing time of the batch.

    ``current_timestamp()`` is fixed once per query, so every row of one run (and
    so of one batch) gets the same value; a streaming handler calls this once per
    micro-batch. Callers may pass their own clock column.
    """
    return df.withColumn(name, (clock if clock is not None else F.current_timestamp()).cast("timestamp"))
