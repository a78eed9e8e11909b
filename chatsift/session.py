"""Session settings and shared-storage helpers.

Jobs take a ``SparkSession`` from the caller. ``build_session`` is a convenience
for command-line runs and tests; on a cluster the deployment decides the master
and resources, and the settings below are the ones the jobs rely on.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC batch boundaries, adaptive execution with
# skew-join splitting (hot users and hot chats), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "chatsift",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). Where it is
    unset, a session that runs on this machine alone gets a new temporary folder; on a
    cluster that is an error, since other machines could not see such a folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="chatsift-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark)}/chatsift-{purpose}-{uuid.uuid4().hex}"


def written(spark: SparkSession, df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read again.

    Later steps start from the files, so a lost executor repeats none of the work
    before them, and the planner knows the size of the table.
    """
    folder = new_run_folder(spark, purpose)
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
