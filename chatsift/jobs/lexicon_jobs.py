"""Loading the word lists from the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from chatsift.functions.sentiment import Lexicon
from chatsift.operators.lexicon import build_lexicon, lexicon_entries, lexicon_rejects, report_rejects, rule_entries, rule_rejects
from chatsift.operators.lexicon_learning import latest_batches, learn_valences, score_correlation
from chatsift.session import written
from chatsift.sources.tables import read_index_documents, read_lexicon_table, read_rules_table

log = logging.getLogger(__name__)


def load_lexicon(spark: SparkSession, base: str) -> DataFrame:
    raw = read_lexicon_table(spark, base)
    report_rejects(lexicon_rejects(raw), "lexicon")
    return lexicon_entries(raw)


def load_lexicon_rules(spark: SparkSession, base: str) -> DataFrame:
    raw = read_rules_table(spark, base)
    report_rejects(rule_rejects(raw), "lexicon rule")
    return rule_entries(raw)


def lexicon_for(spark: SparkSession, base: str) -> Lexicon:
    """The validated word lists of one run, shared by all its scoring."""
    return build_lexicon(read_lexicon_table(spark, base), read_rules_table(spark, base))


def learn_lexicon(spark: SparkSession, base: str) -> DataFrame:
    """Which words make messages friendly or hostile, by the scores in the search index?

    The latest batches are held out; how well the learned words score them is logged.
    """
    docs = read_index_documents(spark, base)
    latest = latest_batches(docs)
    learned = written(spark, learn_valences(docs.where(~latest), read_rules_table(spark, base)), "lexicon")
    log.info("correlation of learned and stored scores on held-out messages: %s", score_correlation(docs.where(latest), learned))
    return learned
