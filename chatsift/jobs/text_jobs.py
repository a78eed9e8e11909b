"""Bulk scoring of free text outside chat, with the same word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsift.functions.sentiment import with_full_scores
from chatsift.jobs.lexicon_jobs import lexicon_for
from chatsift.operators import moderation
from chatsift.operators.scoring import dealt, score_messages, score_texts
from chatsift.sources.tables import read_table, tasks_for


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "documents")
    return score_texts(docs, lexicon_for(spark, base), ["doc_id"], tasks=tasks_for(docs))


def score_conversations(spark: SparkSession, base: str) -> DataFrame:
    turns = read_table(spark, base, "conversations")
    return score_texts(turns, lexicon_for(spark, base), ["conv_id", "turn", "role"], tasks=tasks_for(turns))


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    """Documents that are labelled toxic or harmless."""
    labels = read_table(spark, base, "labels").where("toxic in (0, 1)").select("doc_id", "toxic")
    documents = read_table(spark, base, "documents").select("doc_id", "lang", "text")
    return dealt(documents.join(labels, "doc_id").select("lang", "toxic", "text"), tasks_for(documents))


def evaluate_ban_rule(spark: SparkSession, base: str) -> DataFrame:
    """How often, per language, does the ban rule catch toxic text and hit harmless text?"""
    return moderation.ban_rule_accuracy(score_messages(_labelled(spark, base), lexicon_for(spark, base), "text", "full"))


def misleading_words(spark: SparkSession, base: str) -> DataFrame:
    """Which words are behind bans of harmless text in each language?"""
    return moderation.misleading_words(with_full_scores(_labelled(spark, base), "text", lexicon_for(spark, base), keep_token_arrays=True))


def tune_ban_margin(spark: SparkSession, base: str) -> DataFrame:
    """How far should negativity exceed positivity in each language for bans to agree best with human labels?"""
    return moderation.tune_ban_margin(score_messages(_labelled(spark, base), lexicon_for(spark, base), "text", "full"))
