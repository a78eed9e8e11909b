"""Finds messages of users in groups that the moderation job had banned them from.

Nothing tells the job whether a ban took effect, so its own later messages are the check. Below ``root``, ``bans`` keeps
who was banned where and in which window, in one folder for each micro-batch, and ``ignored_bans`` the messages found. So bans are
known after a restart, and a micro-batch that is done again replaces its own folders only. For each 240 micro-batches, all bans
so far are merged into a new folder of ``ban_history``; only the newest of these is read. A micro-batch reads the bans
but no earlier messages, unless late records have had a window decided again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsift.schemas import MESSAGE_KEY, ROUTING_FIELDS
from chatsift.session import written
from chatsift.sinks.runs import read_or_empty

BANS = "platform string, userId string, groupId string, batch_start timestamp, banned boolean, epoch int"
IGNORED = (
    "kafka_partition int, kafka_offset bigint, item int, batch_start timestamp, platform string, userId string, groupId string, "
    "banned_since timestamp, n_bans bigint"
)
MERGED_TOGETHER = 240
WINDOW_OF_USER = [*ROUTING_FIELDS, "batch_start"]


def _last_known(bans: DataFrame) -> DataFrame:
    """One row per user, group and window, as its last decision left it."""
    return bans.groupBy(*WINDOW_OF_USER).agg(F.max_by("banned", "epoch").alias("banned"), F.max("epoch").alias("epoch"))


def _is_whole(spark: SparkSession, folder: str) -> bool:
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def _earlier_bans(spark: SparkSession, root: str, epoch_id: int) -> DataFrame:
    """What micro-batches before this one have decided; merges them first if a block of micro-batches has ended."""
    block, history = epoch_id // MERGED_TOGETHER, f"{root}/ban_history/block="
    merged = next((b for b in range(block, 0, -1) if _is_whole(spark, f"{history}{b}")), 0)
    bans = read_or_empty(spark, f"{history}{merged}", BANS)
    if merged < block:
        for ended in range(merged, block):
            bans = bans.unionByName(read_or_empty(spark, f"{root}/bans/block={ended}", BANS))
        _last_known(bans).where("banned").write.mode("overwrite").parquet(f"{history}{block}")
        bans = spark.read.schema(BANS).parquet(f"{history}{block}")
    return bans.unionByName(read_or_empty(spark, f"{root}/bans/block={block}", BANS).where(F.col("epoch") < epoch_id))


def watch_bans(decisions: DataFrame, root: str, epoch_id: int, in_force: DataFrame | None = None) -> None:
    """Writes this micro-batch's messages of users whom an earlier window's decision had banned from that group.

    Platform, user and group are compared exactly; messages that lack one of them are left out. ``decisions`` holds the decision rows of whole windows, flagged ones with a log line.
    Where late records have had windows decided again, ``in_force`` gives the decision rows of all windows: later messages of the users
    concerned are then judged again too, and those that no longer count get a row with ``n_bans`` 0.
    """
    spark = decisions.sparkSession
    messages = decisions.dropna(subset=ROUTING_FIELDS)
    if in_force is not None:
        since = messages.groupBy(*ROUTING_FIELDS).agg(F.min("batch_start").alias("since"))
        messages = in_force.join(since, ROUTING_FIELDS).where("batch_start >= since")
    seen = messages.groupBy(*WINDOW_OF_USER).agg(F.max(F.col("log_line").isNotNull()).alias("banned"), F.lit(epoch_id).alias("epoch"))
    seen = written(spark, seen, "users-seen")
    earlier = _earlier_bans(spark, root, epoch_id).join(seen.select(*ROUTING_FIELDS).distinct(), ROUTING_FIELDS, "left_semi")
    before = Window.partitionBy(*ROUTING_FIELDS).orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    counted = _last_known(earlier.select(*seen.columns).unionByName(seen)).select(
        *WINDOW_OF_USER, F.min(F.when(F.col("banned"), F.col("batch_start"))).over(before).alias("banned_since"),
        F.count(F.when(F.col("banned"), 1)).over(before).alias("n_bans"))
    # Written first, so that Spark can split the messages of a hot user.
    counted = written(spark, counted if in_force is not None else counted.where("n_bans > 0"), "bans-counted")
    found = messages.join(counted, WINDOW_OF_USER).select(*MESSAGE_KEY, "batch_start", *ROUTING_FIELDS, "banned_since", "n_bans")
    found.write.mode("overwrite").parquet(f"{root}/ignored_bans/epoch={epoch_id}")
    (seen if in_force is not None else seen.where("banned")).drop("epoch").write.mode("overwrite").parquet(
        f"{root}/bans/block={epoch_id // MERGED_TOGETHER}/epoch={epoch_id}")


def ignored_bans(spark: SparkSession, root: str) -> DataFrame:
    """Messages written in spite of a ban: since when the user was banned from the group, and in how many earlier windows."""
    rows = read_or_empty(spark, f"{root}/ignored_bans", f"{IGNORED}, epoch int")
    columns = [c for c in rows.columns if c not in (*MESSAGE_KEY, "epoch")]
    last = rows.groupBy(*MESSAGE_KEY).agg(F.max_by(F.struct(*columns), "epoch").alias("last"))
    return last.select(*MESSAGE_KEY, "last.*").where("n_bans > 0")
