"""Publishing ban actions: one record per action, no record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.sinks.folders import read_lines, write_lines_by_batch
from chatsift.sinks.targets import Folder, KafkaTopic


def write_actions(
    actions_json: DataFrame,
    target: KafkaTopic | Folder,
    batch_col: str | None = None,
) -> None:
    """Writes action JSON text (column ``value``) to the action topic.

    For a ``Folder``, rows are written as text lines in one sub-folder per batch
    (``batch_col``), replacing only the batches being written.
    """
    if isinstance(target, KafkaTopic):
        writer = (
            actions_json.select(F.lit(None).cast("string").alias("key"), F.col("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", target.topic)
        )
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    write_lines_by_batch(F.col("value"), actions_json, batch_col, target.path)


def read_actions(spark: SparkSession, folder: Folder) -> DataFrame:
    """What the action folder holds: batch, null key, and the JSON value."""
    return read_lines(spark, folder.path).select(
        F.col("batch_start").alias("batch_ts"),
        F.lit(None).cast("string").alias("key"),
        F.col("value"),
    )
