"""Jobs over the archived message topic (``chat_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsift.functions.sentiment import Lexicon
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.operators import decode
from chatsift.operators import moderation as mod
from chatsift.operators.archive import archive_gaps as gaps_in
from chatsift.operators.batches import batch_activity
from chatsift.operators.batches import stamp_processing_time as stamp_batch_time
from chatsift.operators.scoring import dealt, score_messages, token_valences as token_valence_rows, tokenize_messages as token_rows
from chatsift.operators.index_docs import dedupe_index_documents
from chatsift.plans.feed import decoded_messages, score_feed_messages
from chatsift.schemas import MESSAGE_FIELDS, MESSAGE_KEY
from chatsift.sinks.preview import preview_rows
from chatsift.sources.tables import read_feed, read_index_documents, tasks_for


def _records(spark: SparkSession, base: str) -> DataFrame:
    return decode.dedupe_feed_records(read_feed(spark, base))


def _classified(spark: SparkSession, base: str) -> DataFrame:
    return decode.classify_records(_records(spark, base))


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return decode.explode_messages(_classified(spark, base), ["broker_ts"])


def _dealt_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages of the feed, dealt over more tasks if it is stored in few pieces."""
    return dealt(_messages(spark, base), tasks_for(read_feed(spark, base)))


def extract_payload(spark: SparkSession, base: str) -> DataFrame:
    return decode.extract_payload(read_feed(spark, base))


def dedupe_feed_records(spark: SparkSession, base: str) -> DataFrame:
    return _records(spark, base)


def decode_json_messages(spark: SparkSession, base: str) -> DataFrame:
    return _messages(spark, base)


def reject_malformed_payloads(spark: SparkSession, base: str) -> DataFrame:
    return decode.rejected_payloads(_classified(spark, base))


def conform_messages(spark: SparkSession, base: str) -> DataFrame:
    return decode.conform_messages(_messages(spark, base))


def infer_payload_schema(spark: SparkSession, base: str) -> DataFrame:
    return decode.infer_payload_schema(read_feed(spark, base))


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    return decoded_messages(_classified(spark, base)).select(*MESSAGE_KEY, "batch_start")


def skip_empty_batches(spark: SparkSession, base: str) -> DataFrame:
    return batch_activity(_classified(spark, base))


def stamp_processing_time(spark: SparkSession, base: str) -> DataFrame:
    messages = decoded_messages(_classified(spark, base))
    return stamp_batch_time(messages).select(*MESSAGE_KEY, "batch_start", "timestamp")


def tokenize_messages(spark: SparkSession, base: str) -> DataFrame:
    return token_rows(_messages(spark, base), MESSAGE_KEY)


def token_valences(spark: SparkSession, base: str) -> DataFrame:
    return token_valence_rows(_messages(spark, base), MESSAGE_KEY, lexicon_for(spark, base))


def explain_scores(spark: SparkSession, base: str) -> DataFrame:
    """What did each token add to its message's score, after all context rules?"""
    return token_valence_rows(_dealt_messages(spark, base), MESSAGE_KEY, lexicon_for(spark, base), method="full")


def _scored_basic(spark: SparkSession, base: str, lexicon: Lexicon | None = None) -> DataFrame:
    lexicon = lexicon or lexicon_for(spark, base)
    return score_messages(_dealt_messages(spark, base), lexicon, "message", "basic")


def score_sentiment_basic(spark: SparkSession, base: str) -> DataFrame:
    return _scored_basic(spark, base).select(*MESSAGE_KEY, "positivity", "negativity")


def score_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Full rule-based scores of each message, with its text for inspection."""
    messages = _dealt_messages(spark, base)
    scored = score_messages(messages, lexicon_for(spark, base), "message", "full")
    return scored.select(*MESSAGE_KEY, "message", "positivity", "negativity")


def scored_messages(spark: SparkSession, base: str) -> DataFrame:
    return score_feed_messages(_classified(spark, base), lexicon_for(spark, base), tasks=tasks_for(read_feed(spark, base)))


def feed_user_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return mod.feed_user_sentiment(scored_messages(spark, base), "batch_start")


def sink_preview(spark: SparkSession, base: str) -> DataFrame:
    first = preview_rows(_messages(spark, base), MESSAGE_KEY)
    scored = score_messages(first, lexicon_for(spark, base), "message", "basic")
    return scored.select(*MESSAGE_KEY, *MESSAGE_FIELDS, "positivity", "negativity")


def repeat_offenders(spark: SparkSession, base: str) -> DataFrame:
    """Which users are banned in batch after batch?"""
    return mod.repeat_offenders(scored_messages(spark, base))


def feed_ban_actions(spark: SparkSession, base: str) -> DataFrame:
    """Ban actions of the replayed feed, computed without writing any output."""
    scored = scored_messages(spark, base)
    actions = mod.moderate(scored, "batch_start", MESSAGE_KEY)
    return actions.select("batch_start", *MESSAGE_KEY, "platform", "userId", "message", "groupId")


def archive_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Which topic records does the archive lack, and which batches do they touch?"""
    return gaps_in(read_feed(spark, base))


def chat_trends(spark: SparkSession, base: str) -> DataFrame:
    """Which chats have more hostile messages this week than last week?"""
    lexicon = lexicon_for(spark, base)
    documents = read_index_documents(spark, base)
    # Dealt however they are stored: removing the copies shuffles them, and adaptive execution would leave the short texts to few tasks.
    before = dealt(dedupe_index_documents(documents).select("groupId", "message"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    now = _dealt_messages(spark, base).select("groupId", "message")
    score = lambda messages: score_messages(messages.where("groupId is not null"), lexicon, "message", "full")
    return mod.chat_trends(score(before), score(now))
