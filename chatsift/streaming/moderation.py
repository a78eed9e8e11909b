"""The moderation job as a Structured Streaming query.

Records are held back until their 15-second arrival window has closed; then the whole
window is decoded, scored, decided and written out inside ``foreachBatch``. So
decisions never depend on where micro-batches end or on when the job was stopped. A heartbeat beside the
source makes a micro-batch every 15 seconds, so that windows close by the clock, also when nobody writes any more. A record that
comes after its window has closed has that window decided again, with all its records (see ``windows``).
Offsets and finished micro-batches are kept in the checkpoint; a restart resumes there, never at the latest offset.

Output tables hold one sub-folder per micro-batch id (``epoch=N``), replaced
when that micro-batch is redone after a failure, so each micro-batch's output
appears exactly once. Network sinks are at-least-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsift.functions.encode import action_json_of_row, scored_json_of_row
from chatsift.functions.payload import REJECTED
from chatsift.functions.sentiment import Lexicon
from chatsift.functions.timing import DEFAULT_BATCH_SECONDS
from chatsift.operators.decode import classify_records, rejected_payloads
from chatsift.operators.moderation import ban_actions, flag_log_line, message_user_sentiment, negative_on_balance
from chatsift.plans.feed import score_feed_messages
from chatsift.plans.replay import KEY_SCHEMA, LINE_COLUMNS, LINE_SCHEMA, parsed_actions, parsed_documents
from chatsift.schemas import MESSAGE_KEY, RECORD_KEY
from chatsift.session import written
from chatsift.sinks.actions import write_actions
from chatsift.sinks.preview import show_preview
from chatsift.sinks.runs import read_or_empty
from chatsift.sinks.search_index import write_documents
from chatsift.sinks.targets import KafkaTopic, SearchIndex
from chatsift.sources.stream import as_feed_records, heartbeats
from chatsift.streaming.ban_watch import watch_bans
from chatsift.streaming.windows import SETTLE_SECONDS, STATE, windows_to_decide

DECISION_COLUMNS = [*MESSAGE_KEY, "batch_start", "userId", "avg_negativity", "avg_positivity", "platform", "groupId", "log_line"]
DECISION_SCHEMA = (
    f"{KEY_SCHEMA}, userId string, avg_negativity double, avg_positivity double, platform string, groupId string, log_line string"
)

WRITTEN_SCHEMA = "batch_start timestamp, n_messages bigint, n_actions bigint, written_at timestamp, epoch int"


@dataclass(frozen=True)
class StreamOutputs:
    """Where the stream writes.

    ``root`` holds the tables: quarantine, decisions, log, and each JSON line of both outputs with its message key. A topic and
    an index get those lines as well. ``watch_bans`` also keeps the messages that banned users still write (see ``ban_watch``).
    """

    root: str
    actions: KafkaTopic | None = None
    index: SearchIndex | None = None
    write_actions: bool = True
    write_documents: bool = True
    watch_bans: bool = False

    def epoch_folder(self, name: str, epoch_id: int) -> str:
        return f"{self.root}/{name}/epoch={epoch_id}"


def moderation_handler(
    lexicon: Lexicon,
    outputs: StreamOutputs,
    seconds: int = DEFAULT_BATCH_SECONDS,
    preview: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Writes out the topic records of whole windows.

    Where a window is decided again, its decision rows replace the earlier ones (see ``stream_decisions``); the
    other outputs get what is new: messages not written before, and bans that the last decision lacked.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # One processing stamp per micro-batch, used by every output.
        stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        spark = batch.sparkSession
        # Written, not cached: cached records would stay in as many pieces as there are shuffle partitions, and so would every table made from them.
        # Only rejects still need their raw text.
        raw = F.when(F.col("payload_state") == REJECTED, F.col("payload"))
        classified = written(spark, classify_records(as_feed_records(batch)).withColumn("payload", raw), "classified")
        earlier = as_feed_records(batch.where("decided")).select(*RECORD_KEY) if "decided" in batch.columns else None
        new = lambda rows: rows if earlier is None else rows.join(earlier, RECORD_KEY, "left_anti").select(*rows.columns)
        rejects = new(rejected_payloads(classified))
        if not rejects.isEmpty():
            rejects.write.mode("overwrite").parquet(outputs.epoch_folder("rejected", epoch_id))
        # Written, not cached: the plans of all later steps then lack the word lists, and a lost executor costs no scoring.
        scored = written(spark, score_feed_messages(classified, lexicon, seconds, stamp), "scored")
        if scored.isEmpty():
            return  # windows without messages write nothing
        decided = message_user_sentiment(scored, "batch_start", MESSAGE_KEY).withColumn("log_line", F.when(negative_on_balance(), flag_log_line()))
        decided.select(*DECISION_COLUMNS).write.mode("overwrite").parquet(outputs.epoch_folder("decisions", epoch_id))
        decisions = spark.read.schema(DECISION_SCHEMA).parquet(outputs.epoch_folder("decisions", epoch_id))
        if preview:
            show_preview(scored, MESSAGE_KEY)
            show_preview(decisions, MESSAGE_KEY)
        if outputs.watch_bans:
            watch_bans(decisions, outputs.root, epoch_id, None if earlier is None else stream_decisions(spark, outputs))
        flagged = decisions.where("log_line is not null")
        if earlier is not None:
            before = message_user_sentiment(scored.join(earlier, RECORD_KEY, "left_semi").select(*scored.columns), "batch_start", MESSAGE_KEY)
            flagged = flagged.join(before.where(negative_on_balance()).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti").select(*flagged.columns)
        flagged.select(F.col("log_line").alias("value")).write.mode("overwrite").text(outputs.epoch_folder("flag_log", epoch_id))
        if outputs.write_actions:
            lines = ban_actions(flagged, MESSAGE_KEY, "batch_start").select(*LINE_COLUMNS, action_json_of_row().alias("value"))
            lines.write.mode("overwrite").parquet(outputs.epoch_folder("actions", epoch_id))
            if outputs.actions:
                write_actions(lines, outputs.actions)
        if outputs.write_documents:
            lines = new(scored).select(*LINE_COLUMNS, scored_json_of_row().alias("value"))
            lines.write.mode("overwrite").parquet(outputs.epoch_folder("documents", epoch_id))
            if outputs.index:
                write_documents(lines.withColumnRenamed("value", "document"), outputs.index)
        counted = scored.select("batch_start", F.lit(1).alias("message"), F.lit(0).alias("action")).unionByName(
            decisions.where("log_line is not null").select("batch_start", F.lit(0).alias("message"), F.lit(1).alias("action")))
        counted.groupBy("batch_start").agg(F.sum("message").alias("n_messages"), F.sum("action").alias("n_actions")).withColumn(
            "written_at", F.lit(dt.datetime.now(dt.timezone.utc))).write.mode("overwrite").parquet(outputs.epoch_folder("written", epoch_id))

    return handle


def start_moderation_stream(
    source: DataFrame,
    lexicon: Lexicon,
    outputs: StreamOutputs,
    checkpoint: str,
    trigger_seconds: int = DEFAULT_BATCH_SECONDS,
    available_now: bool = False,
    seconds: int = DEFAULT_BATCH_SECONDS,
    handler: Callable[[DataFrame, int], None] | None = None,
    query_name: str | None = None,
    settle: int = SETTLE_SECONDS,
    preview: bool = False,
) -> StreamingQuery:
    """Starts the moderation query on a Kafka-style record stream.

    The query triggers every ``trigger_seconds``, also when nothing has arrived. ``available_now`` processes what is there and
    stops (for backfills and tests), holding back windows that later records may still join; if nothing new is there, all windows that
    have ended by the clock are decided. ``settle`` is how many seconds after its end a window waits for its records before it is first decided
    (see ``windows_to_decide``).
    """
    handle = handler or moderation_handler(lexicon, outputs, seconds, preview)

    def decide(arrived: DataFrame, epoch_id: int) -> None:
        records = windows_to_decide(arrived, epoch_id, outputs.root, seconds, settle)
        if records is not None:
            handle(records, epoch_id)

    writer = source.unionByName(heartbeats(source.sparkSession)).writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def stream_decisions(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """The decision rows in force, those of each window's last decision; flagged ones have a log line."""
    return _last_decided(read_or_empty(spark, f"{outputs.root}/decisions", f"{DECISION_SCHEMA}, epoch int")).select(*DECISION_COLUMNS)


def _last_decided(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("batch_start").agg(F.max("epoch").alias("epoch"))
    return rows.join(last, ["batch_start", "epoch"])


def stream_actions(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """The actions written, parsed from their JSON lines; those that a window's later decision has lifted are left out."""
    lines = read_or_empty(spark, f"{outputs.root}/actions", LINE_SCHEMA)
    flagged = stream_decisions(spark, outputs).where("log_line is not null").select(*MESSAGE_KEY)
    return parsed_actions(lines.join(flagged, MESSAGE_KEY, "left_semi"))


def stream_documents(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """All scored messages that the stream has indexed, parsed from their JSON lines."""
    return parsed_documents(read_or_empty(spark, f"{outputs.root}/documents", LINE_SCHEMA))


def decision_delays(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """Per window with messages: how many, how many actions, when all its records had been read, and when its last decision was written."""
    decided = _last_decided(read_or_empty(spark, f"{outputs.root}/written", WRITTEN_SCHEMA))
    windows = read_or_empty(spark, f"{outputs.root}/windows", f"{STATE}, epoch int").where("due")
    return decided.join(windows.select("batch_start", "epoch", F.timestamp_micros("received").alias("received_at")), ["batch_start", "epoch"]).select(
        "batch_start", "n_messages", "n_actions", "received_at", "written_at")
