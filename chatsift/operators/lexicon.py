"""Loading and validating the sentiment word lists.

The lexicon and the modifier rules are small dimension tables of fixed size.
Invalid entries are reported by name and left out. The validated lists are collected
once per run and embedded in scoring plans.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.functions.sentiment import Lexicon

log = logging.getLogger(__name__)

RULE_KINDS = ("booster", "dampener", "negator", "idiom")
VALENCE_BOUND = 4.0


def _valid_valence(col: F.Column) -> F.Column:
    return col.isNotNull() & ~F.isnan(col) & (col >= -VALENCE_BOUND) & (col <= VALENCE_BOUND)


def lexicon_entries(raw: DataFrame) -> DataFrame:
    """Entries with a token and a finite valence in [-4, 4], copied exactly."""
    return raw.where(F.col("token").isNotNull() & _valid_valence(F.col("valence"))).select(
        "token", F.col("valence").cast("double").alias("valence")
    )


def lexicon_rejects(raw: DataFrame) -> DataFrame:
    """Entries left out of the lexicon, with the reason."""
    return raw.where(~F.coalesce(F.col("token").isNotNull() & _valid_valence(F.col("valence")), F.lit(False))).select(
        "token",
        "valence",
        F.when(F.col("token").isNull(), F.lit("missing token")).otherwise(F.lit("valence not in [-4, 4]")).alias(
            "reason"
        ),
    )


def rule_entries(raw: DataFrame) -> DataFrame:
    """Rules of a known kind whose valence is given exactly for idioms; with word count."""
    kind, valence = F.col("kind"), F.col("valence")
    is_idiom = kind == "idiom"
    valid = F.col("phrase").isNotNull() & kind.isin(*RULE_KINDS) & (is_idiom == valence.isNotNull())
    return raw.where(valid).select(
        "phrase",
        "kind",
        valence.cast("double").alias("valence"),
        F.size(F.split(F.col("phrase"), " ")).cast("int").alias("n_words"),
    )


def rule_rejects(raw: DataFrame) -> DataFrame:
    kind, valence = F.col("kind"), F.col("valence")
    valid = F.col("phrase").isNotNull() & kind.isin(*RULE_KINDS) & ((kind == "idiom") == valence.isNotNull())
    return raw.where(~F.coalesce(valid, F.lit(False))).select("phrase", "kind", "valence")


def report_rejects(rejects: DataFrame, what: str) -> int:
    """Logs each entry that was left out; returns their number."""
    rows = rejects.collect()
    for row in rows:
        log.warning("%s entry left out as invalid: %s", what, row.asDict())
    return len(rows)


def build_lexicon(lexicon_raw: DataFrame, rules_raw: DataFrame) -> Lexicon:
    """Validates both tables and returns the word lists shared by all scoring of a run.

    The tables are hand-kept word lists that do not grow with the chat.
    """
    report_rejects(lexicon_rejects(lexicon_raw), "lexicon")
    report_rejects(rule_rejects(rules_raw), "lexicon rule")
    entries = lexicon_entries(lexicon_raw).collect()
    rules = rule_entries(rules_raw).collect()
    one_word = {r.phrase: r.kind for r in rules if r.n_words == 1}
    return Lexicon(
        valences={r.token: float(r.valence) for r in entries},
        boosters=frozenset(p for p, k in one_word.items() if k == "booster"),
        dampeners=frozenset(p for p, k in one_word.items() if k == "dampener"),
        negators=frozenset(p for p, k in one_word.items() if k == "negator"),
        idioms={r.phrase: float(r.valence) for r in rules if r.kind == "idiom"},
    )
