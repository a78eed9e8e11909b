"""Jobs over the search-index export (``indexed_docs``): per-batch user means and
ban decisions recomputed from stored scores, and duplicate-document cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.functions.encode import action_json_of_row, scored_json_of_row
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.operators import moderation as mod
from chatsift.operators.index_docs import dedupe_index_documents, with_batch_ts
from chatsift.operators.scoring import dealt, score_messages
from chatsift.sources.tables import read_index_documents, tasks_for

SCOPE = "batch_ts"
IDS = ("doc_id",)


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return with_batch_ts(read_index_documents(spark, base))


def user_avg_positivity(spark: SparkSession, base: str) -> DataFrame:
    return mod.user_avg_positivity(_docs(spark, base), SCOPE)


def user_avg_negativity(spark: SparkSession, base: str) -> DataFrame:
    return mod.user_avg_negativity(_docs(spark, base), SCOPE)


def user_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return mod.user_sentiment(_docs(spark, base), SCOPE)


def project_routing(spark: SparkSession, base: str) -> DataFrame:
    return mod.project_routing(read_index_documents(spark, base), IDS)


def message_user_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return mod.message_user_sentiment(_docs(spark, base), SCOPE, IDS)


def flag_negative_users(spark: SparkSession, base: str) -> DataFrame:
    return mod.flag_negative_users(mod.message_user_sentiment(_docs(spark, base), SCOPE, IDS))


def flag_log(spark: SparkSession, base: str) -> DataFrame:
    """The log line of each flagged decision row."""
    return flag_negative_users(spark, base).select("doc_id", SCOPE, mod.flag_log_line().alias("log_line"))


def flagged_users(spark: SparkSession, base: str) -> DataFrame:
    return mod.flagged_users(_docs(spark, base), SCOPE)


def review_bans(spark: SparkSession, base: str) -> DataFrame:
    """Whose bans stand, fall or are new once messages are scored again with the current word lists?"""
    docs = _docs(spark, base).withColumnsRenamed({"positivity": "old_positivity", "negativity": "old_negativity"})
    again = score_messages(dealt(docs, tasks_for(docs)), lexicon_for(spark, base), "message", "full")
    return mod.review_bans(again, SCOPE)


def ban_actions(spark: SparkSession, base: str) -> DataFrame:
    return mod.moderate(_docs(spark, base), SCOPE, IDS)


def distinct_ban_actions(spark: SparkSession, base: str) -> DataFrame:
    return mod.distinct_ban_actions(ban_actions(spark, base), SCOPE)


def ban_actions_platform_scoped(spark: SparkSession, base: str) -> DataFrame:
    """Users are (platform, userId) pairs: one id on two platforms is two users."""
    decisions = mod.message_user_sentiment(_docs(spark, base), SCOPE, IDS, key=["platform", "userId"])
    return mod.ban_actions(mod.flag_negative_users(decisions), IDS, SCOPE)


def encode_action_json(spark: SparkSession, base: str) -> DataFrame:
    actions = ban_actions(spark, base)
    return actions.select("doc_id", SCOPE, action_json_of_row().alias("json"))


def encode_scored_json(spark: SparkSession, base: str) -> DataFrame:
    return read_index_documents(spark, base).select("doc_id", scored_json_of_row().alias("json"))


def dedupe_documents(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_index_documents(read_index_documents(spark, base))


def action_records(spark: SparkSession, base: str) -> DataFrame:
    """Action records as the topic receives them: batch and JSON value, with the document each came from."""
    return encode_action_json(spark, base).select("doc_id", SCOPE, F.col("json").alias("value"))
