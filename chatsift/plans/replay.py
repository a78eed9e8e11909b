"""Replaying the stored chat feed through the whole moderation job.

Stages, each one Spark job:

1. records -> de-duplicated -> classified; rejected payloads go to the
   quarantine table with their raw text;
2. decoded messages are scored once and written as the scored message table
   (this cuts the lineage: both outputs below read the written table, so a lost
   executor never forces re-parsing or re-scoring);
3. per arrival batch, users negative on balance are flagged; one ``ban`` action
   per message of theirs goes to the action sink, and one log line per flagged row to the log;
4. every scored message goes to the search index as a JSON document. Both outputs keep the message key beside each JSON line.

Actions are written before documents. A rerun over some batches replaces what
earlier runs left of them, and nothing else (see ``sinks.runs``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.functions.encode import INDEX_TIME_FORMAT, action_json_of_row, scored_json_of_row
from chatsift.functions.sentiment import Lexicon
from chatsift.functions.timing import DEFAULT_BATCH_SECONDS, batch_start
from chatsift.operators.decode import classify_records, dedupe_feed_records, rejected_payloads
from chatsift.operators.moderation import ban_actions, flag_log_lines, flag_negative_users, message_user_sentiment
from chatsift.plans.feed import SCORED_COLUMNS, score_feed_messages
from chatsift.schemas import MESSAGE_KEY
from chatsift.sinks.actions import write_actions
from chatsift.sinks.preview import show_preview
from chatsift.sinks.runs import Run, read_output
from chatsift.sinks.search_index import write_documents
from chatsift.sinks.targets import KafkaTopic, SearchIndex
from chatsift.sources.tables import tasks_for

KEY_SCHEMA = "batch_start timestamp, kafka_partition int, kafka_offset bigint, item int"
ROUTING_SCHEMA = "platform string, userId string, message string, groupId string"
LINE_SCHEMA = f"{KEY_SCHEMA}, value string"
LINE_COLUMNS = ["batch_start", *MESSAGE_KEY]
SCORED_SCHEMA = f"{KEY_SCHEMA}, {ROUTING_SCHEMA}, positivity float, negativity float, timestamp timestamp"
REJECTED_SCHEMA = (
    "batch_start timestamp, kafka_partition int, kafka_offset bigint, record_key string, broker_ts timestamp, rejected_payload string"
)
DOCUMENT_SCHEMA = f"{ROUTING_SCHEMA}, positivity float, negativity float, timestamp timestamp"


@dataclass(frozen=True)
class ReplayOutputs:
    """Where replays write. ``root`` holds the tables, the JSON lines of both outputs included; a
    topic and an index get those lines as well."""

    root: str
    actions: KafkaTopic | None = None
    index: SearchIndex | None = None


def run_replay(
    spark: SparkSession,
    records: DataFrame,
    lexicon: Lexicon,
    outputs: ReplayOutputs,
    seconds: int = DEFAULT_BATCH_SECONDS,
    preview: bool = False,
) -> None:
    """Runs the whole job over ``records`` (the archived topic records).

    The run covers every batch in which a record arrived; of those, give it all records.
    """
    run = Run(outputs.root)
    arrival = batch_start(F.col("broker_ts"), seconds).alias("batch_start")
    classified = classify_records(dedupe_feed_records(records))

    # Quarantine: rejects never reach scoring or decisions.
    rejected_payloads(classified).select(arrival, "*").write.parquet(run.folder("rejected"))

    # Score each message once; everything below reads the written table.
    score_feed_messages(classified, lexicon, seconds, tasks=tasks_for(records)).write.parquet(run.folder("scored"))
    scored = spark.read.schema(SCORED_SCHEMA).parquet(run.folder("scored"))
    if preview:
        show_preview(scored, MESSAGE_KEY)

    decisions = message_user_sentiment(scored, "batch_start", MESSAGE_KEY)
    if preview:
        show_preview(decisions, MESSAGE_KEY)
    flagged = ban_actions(flag_negative_users(decisions), MESSAGE_KEY, "batch_start")
    flagged.select(*LINE_COLUMNS, "userId", action_json_of_row().alias("value")).write.parquet(run.folder("actions"))
    actions = spark.read.schema(f"{LINE_SCHEMA}, userId string").parquet(run.folder("actions"))
    flag_log_lines(actions, ["batch_start"]).write.parquet(run.folder("flag_log"))
    if outputs.actions:
        write_actions(actions, outputs.actions)
    documents = scored.select(*LINE_COLUMNS, scored_json_of_row().alias("value"))
    documents.write.parquet(run.folder("documents"))
    if outputs.index:
        write_documents(documents.withColumnRenamed("value", "document"), outputs.index)
    run.finish(records.select(arrival))


def parsed_actions(lines: DataFrame) -> DataFrame:
    """The fields of action lines, with each action's message key."""
    return lines.select(*LINE_COLUMNS, F.from_json("value", ROUTING_SCHEMA).alias("a")).select(*LINE_COLUMNS, "a.*")


def parsed_documents(lines: DataFrame) -> DataFrame:
    """The fields of search-index documents, with each document's message key."""
    formats = {"timestampFormat": INDEX_TIME_FORMAT, "timeZone": "UTC"}
    return lines.select(*LINE_COLUMNS, F.from_json("value", DOCUMENT_SCHEMA, formats).alias("d")).select(*LINE_COLUMNS, "d.*").select(*SCORED_COLUMNS)


def replay_actions(spark: SparkSession, outputs: ReplayOutputs) -> DataFrame:
    """The actions in force, parsed from the lines written."""
    return parsed_actions(replay_lines(spark, outputs, "actions"))


def replay_documents(spark: SparkSession, outputs: ReplayOutputs) -> DataFrame:
    """The search-index documents in force, parsed from the lines written."""
    return parsed_documents(replay_lines(spark, outputs, "documents"))


def replay_rejected(spark: SparkSession, outputs: ReplayOutputs) -> DataFrame:
    """The quarantined records in force."""
    return read_output(spark, outputs.root, "rejected", REJECTED_SCHEMA)


def replay_log(spark: SparkSession, outputs: ReplayOutputs) -> DataFrame:
    """The log lines in force, one for each flagged row."""
    return read_output(spark, outputs.root, "flag_log", "batch_start timestamp, value string")


def replay_lines(spark: SparkSession, outputs: ReplayOutputs, sink: str) -> DataFrame:
    """The JSON lines in force of ``actions`` or ``documents``, with their message keys."""
    return read_output(spark, outputs.root, sink, LINE_SCHEMA)
