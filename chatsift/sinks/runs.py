"""Outputs of runs that each cover some arrival batches, with the last run of a batch in force.

Every run writes new folders and touches none of an earlier run. Once all its outputs
are written, it records which batches it covered; readers then take each batch from the last
run that covered it. So a rerun replaces its own batches whole, those that now
have no rows included, leaves all others as they are, and counts for nothing if it breaks off.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COVERED = "batch_start timestamp, finished timestamp, run string"


class Run:
    """One run's folders below ``root``."""

    def __init__(self, root: str):
        self.root, self.name = root.rstrip("/"), f"run-{uuid.uuid4().hex}"

    def folder(self, output: str) -> str:
        return f"{self.root}/{output}/run={self.name}"

    def finish(self, batches: DataFrame) -> None:
        """Puts this run's outputs in force for ``batches`` (column batch_start)."""
        finished = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        batches.select("batch_start").distinct().withColumn("finished", finished).coalesce(1).write.parquet(self.folder("covered"))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_output(spark: SparkSession, root: str, output: str, schema: str) -> DataFrame:
    """A table output (``schema`` includes batch_start) as the last run of each batch left it."""
    root = root.rstrip("/")
    covered = read_or_empty(spark, f"{root}/covered", COVERED)
    last = covered.groupBy("batch_start").agg(F.max_by("run", F.struct("finished", "run")).alias("run"))
    rows = read_or_empty(spark, f"{root}/{output}", f"{schema}, run string")
    return rows.join(last, ["run", "batch_start"]).drop("run")
