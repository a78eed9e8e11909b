"""Jobs that write the moderation outputs and read back what the sinks hold.

Each run writes into a fresh folder under the session's checkpoint folder,
using the folder stand-ins of the topic and the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsift.jobs import index_jobs
from chatsift.jobs.feed_jobs import scored_messages
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.functions.encode import scored_json_of_row
from chatsift.plans.replay import ReplayOutputs, replay_actions, replay_documents, run_replay
from chatsift.schemas import MESSAGE_KEY
from chatsift.session import new_run_folder
from chatsift.sinks.actions import read_actions, write_actions
from chatsift.sinks.search_index import read_documents, write_documents
from chatsift.sinks.targets import Folder
from chatsift.sources.tables import read_feed


def sink_actions(spark: SparkSession, base: str) -> DataFrame:
    """Ban actions from the index export, published to the action folder and read back."""
    folder = Folder(new_run_folder(spark, "actions"))
    records = index_jobs.action_records(spark, base)
    write_actions(records, folder, "batch_ts")
    return read_actions(spark, folder)


def sink_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Scored feed messages indexed as JSON documents, read back from the index folder."""
    folder = Folder(new_run_folder(spark, "index"), "chat-messages")
    scored = scored_messages(spark, base)
    write_documents(scored.select("batch_start", *MESSAGE_KEY, scored_json_of_row().alias("document")), folder, "batch_start")
    return read_documents(spark, folder)


def moderation_replay(spark: SparkSession, base: str) -> DataFrame:
    """The whole job over the stored feed; returns the ban actions it wrote."""
    return replay_actions(spark, _replayed(spark, base))


def moderation_replay_documents(spark: SparkSession, base: str) -> DataFrame:
    """The whole job over the stored feed; returns the search-index documents it wrote, with their message keys."""
    return replay_documents(spark, _replayed(spark, base))


def _replayed(spark: SparkSession, base: str) -> ReplayOutputs:
    outputs = ReplayOutputs(new_run_folder(spark, "replay"))
    run_replay(spark, read_feed(spark, base), lexicon_for(spark, base), outputs)
    return outputs
