"""Holds topic records back until their arrival window has closed, by the records' own times or by the clock.

Below ``root``, ``records`` keeps every record in one folder for each micro-batch, and ``windows`` the state after
each micro-batch: the open windows, with the micro-batches that hold their records. So an ordinary micro-batch reads the state
before it and the folders that its closing windows name, and lists no others. Only a record that comes after its window has
closed makes it look further back. For that, the folders of each 240 micro-batches are merged into one table in
``merged``; ``records`` of merged micro-batches can then be deleted, and ``merged`` needs keeping for as long as late records matter.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.functions.timing import DEFAULT_BATCH_SECONDS, batch_start
from chatsift.sinks.runs import read_or_empty
from chatsift.sources.stream import KAFKA_COLUMNS

RECORDS = "key string, value string, partition int, offset bigint, timestamp timestamp, batch_start timestamp"
# All times are microseconds. The row without a batch_start holds the latest time that the clock has shown.
STATE = "batch_start timestamp, newest bigint, received bigint, epochs array<int>, late boolean, due boolean"
MERGED_TOGETHER = 240
SETTLE_SECONDS = 10


def _records_of(root: str, epoch_id: int) -> str:
    return f"{root}/records/block={epoch_id // MERGED_TOGETHER}/epoch={epoch_id}"


def _stored(spark, root: str, epoch_id: int) -> DataFrame:
    """All records of earlier micro-batches and this one, with their epoch."""
    block = epoch_id // MERGED_TOGETHER
    current = spark.read.option("basePath", f"{root}/records/block={block}").schema(f"{RECORDS}, epoch int").parquet(f"{root}/records/block={block}")
    return read_or_empty(spark, f"{root}/merged", f"{RECORDS}, epoch int, block int").drop("block").unionByName(current)


def _merge_last_block(spark, root: str, epoch_id: int) -> None:
    """Merges the folders of the 240 micro-batches before this one, in order of window so that readers can skip most of it."""
    last = epoch_id // MERGED_TOGETHER - 1
    records = read_or_empty(spark, f"{root}/records/block={last}", f"{RECORDS}, epoch int")
    records.repartitionByRange("batch_start").sortWithinPartitions("batch_start").write.mode("overwrite").parquet(f"{root}/merged/block={last}")


def _new_state(arrived: DataFrame, epoch_id: int, root: str, seconds: int, settle: int, now: int) -> DataFrame:
    """Keeps this micro-batch's records and works out which windows are open and which of them are due."""
    spark = arrived.sparkSession
    arrived.where("partition is not null").select(*KAFKA_COLUMNS, batch_start(F.col("timestamp"), seconds).alias("batch_start")).write.mode(
        "overwrite").parquet(_records_of(root, epoch_id))
    before = read_or_empty(spark, f"{root}/windows/epoch={epoch_id - 1}", STATE)
    seen = spark.read.schema(RECORDS).parquet(_records_of(root, epoch_id)).groupBy("batch_start").agg(
        F.unix_micros(F.max("timestamp")).alias("newest"), F.lit(now).alias("received"), F.array(F.lit(epoch_id)).alias("epochs"))
    arrivals = seen.agg(F.max("newest").alias("newest"))
    newest, shown = arrivals.crossJoin(before.agg(F.max(F.when(F.col("batch_start").isNull(), F.col("newest"))).alias("shown"))).first()
    # While old records are being caught up with, their own times are the clock.
    wait = (seconds + settle) * 1_000_000
    clock = now if newest is None or now - newest <= wait else newest
    closes = F.unix_micros("batch_start") + wait
    open_before = before.where("batch_start is not null and not due").drop("due")
    known = open_before.unionByName(seen.withColumn("late", closes <= F.lit(shown))).groupBy("batch_start").agg(
        F.max("newest").alias("newest"), F.max("received").alias("received"), F.array_sort(F.flatten(F.collect_list("epochs"))).alias("epochs"),
        F.coalesce(F.min_by("late", F.get("epochs", F.lit(0))), F.lit(False)).alias("late"))
    shown = spark.createDataFrame([(None, max(clock, shown or 0), None, None, None, None)], STATE)
    return known.withColumn("due", closes <= clock).unionByName(shown)


def windows_to_decide(
    arrived: DataFrame, epoch_id: int, root: str, seconds: int = DEFAULT_BATCH_SECONDS, settle: int = SETTLE_SECONDS, now: int | None = None
) -> DataFrame | None:
    """All records of each arrival window that is due in this micro-batch; None if none is.

    A window is due once ``settle`` seconds have passed since its end: by the clock (``now``, microseconds) when the job has kept up with its source, or
    nothing has arrived, and by the newest record while older ones are being caught up with. Rows without a partition are heartbeats, which only let
    the clock go on. If late records have come, a column ``decided`` marks the records that an earlier decision of their window has covered. Records that are delivered twice share their
    arrival time and count once. A micro-batch that is done again keeps the windows that were due at first.
    """
    spark = arrived.sparkSession
    state = f"{root}/windows/epoch={epoch_id}"
    if read_or_empty(spark, state, STATE).isEmpty():
        if epoch_id and epoch_id % MERGED_TOGETHER == 0:
            _merge_last_block(spark, root, epoch_id)
        now = time.time_ns() // 1000 if now is None else now
        _new_state(arrived, epoch_id, root, seconds, settle, now).coalesce(1).write.mode("overwrite").parquet(state)
    due = spark.read.schema(STATE).parquet(state).where("due").select("batch_start", "late", F.array_min("epochs").alias("since"), "epochs")
    epochs, late = due.agg(F.array_distinct(F.flatten(F.collect_set("epochs"))), F.max("late")).first()
    if not epochs:
        return None
    held = spark.read.option("basePath", f"{root}/records").schema(f"{RECORDS}, block int, epoch int").parquet(*[_records_of(root, e) for e in sorted(epochs)])
    rows = held.drop("block").join(due.drop("late", "epochs"), "batch_start")
    if not late:
        return rows.dropDuplicates(["partition", "offset"]).select(*KAFKA_COLUMNS)
    rows = rows.withColumn("decided", F.lit(False))
    older = _stored(spark, root, epoch_id).join(due.where("late").drop("late", "epochs"), "batch_start").where("epoch < since")
    rows = rows.unionByName(older.withColumn("decided", F.lit(True)))
    return rows.groupBy("batch_start", "partition", "offset").agg(
        *[F.first(c).alias(c) for c in ("key", "value")], F.min("timestamp").alias("timestamp"), F.max("decided").alias("decided")
    ).select(*KAFKA_COLUMNS, "decided")


def open_windows(spark, root: str, epoch_id: int) -> DataFrame:
    """Windows that were still open after a micro-batch."""
    return read_or_empty(spark, f"{root}/windows/epoch={epoch_id}", STATE).where("batch_start is not null and not due")
