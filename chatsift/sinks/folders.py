"""Writing text lines into one sub-folder per batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.session import written

BATCH_FOLDER = "batch_us"
ROWS_PER_FILE = 1_000_000


def write_lines_by_batch(
    lines: Column, df: DataFrame, batch_col: str | None, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Writes ``lines`` as text; with ``batch_col``, into one sub-folder per batch.

    A batch is one file, or one for about every ``rows_per_file`` rows of it, so that no
    task writes a big batch alone; its rows are dealt by a hash of all columns of
    ``df``. The number of tasks is the session's, as adaptive execution would leave many small
    batches to one. Only the batches being written are replaced.
    The lines are kept first, as counting a batch's rows would otherwise do all the work behind ``df`` once more.
    """
    if not batch_col:
        df.select(lines.alias("value")).write.mode("overwrite").text(path)
        return
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.select(lines.alias("value"), F.col(batch_col).alias("_of"), F.xxhash64(*df.columns).alias("_hash"))
    df = written(df.sparkSession, df, "lines")
    files = df.groupBy(F.col("_of").alias("_batch")).agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    out = df.join(files, F.col("_of").eqNullSafe(F.col("_batch"))).select(
        "value", F.unix_micros("_of").alias(BATCH_FOLDER), F.pmod("_hash", "_files").alias("_file"))
    (
        out.repartition(n, BATCH_FOLDER, "_file").drop("_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_FOLDER)
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines below ``path`` with their batch, null where no folder names one; no rows from an empty folder."""
    batch = F.nullif(F.regexp_extract("_metadata.file_path", f"/{BATCH_FOLDER}=(-?\\d+)/", 1), F.lit(""))
    return spark.read.option("recursiveFileLookup", "true").text(path).select(
        "value", F.timestamp_micros(batch.cast("bigint")).alias("batch_start"))
