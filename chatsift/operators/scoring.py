"""Sentiment scoring operators: tokens, base valences and message scores.

Scoring runs inside each row (array functions over the tokens), so it is a
narrow stage: no shuffle, and it works the same on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.functions.sentiment import Lexicon, with_basic_scores, with_full_scores
from chatsift.functions.text import tokenize


def tokenize_messages(messages: DataFrame, keys: Sequence[str], text: str = "message") -> DataFrame:
    """One row per token: the keys, ``pos`` (0-based among kept tokens) and ``token``."""
    return messages.select(*keys, F.posexplode(tokenize(F.col(text))).alias("pos", "token")).select(
        *keys, F.col("pos").cast("int").alias("pos"), "token"
    )


def token_valences(
    messages: DataFrame, keys: Sequence[str], lexicon: Lexicon, text: str = "message", method: str = "basic"
) -> DataFrame:
    """One row per token with what it adds to its message's score.

    ``basic`` gives the base valence from the lexicon alone, ``full`` the valence after all context rules.
    """
    add_scores = {"basic": with_basic_scores, "full": with_full_scores}[method]
    scored = add_scores(messages.select(*keys, text), text, lexicon, keep_token_arrays=True)
    zipped = F.arrays_zip(F.col("tokens").alias("token"), F.col("valences").alias("valence"))
    return scored.select(*keys, F.posexplode(zipped).alias("pos", "t")).select(
        *keys, F.col("pos").cast("int").alias("pos"), F.col("t.token").alias("token"), F.col("t.valence").alias("valence")
    )


def score_messages(messages: DataFrame, lexicon: Lexicon, text: str = "message", method: str = "basic") -> DataFrame:
    """Adds FLOAT ``positivity`` and ``negativity`` to each row.

    ``method`` is ``basic`` (lexicon valences alone) or ``full`` (all context rules).
    """
    if method == "basic":
        return with_basic_scores(messages, text, lexicon)
    if method == "full":
        return with_full_scores(messages, text, lexicon)
    raise ValueError(f"unknown scoring method {method!r}")


def dealt(df: DataFrame, tasks: int | None) -> DataFrame:
    """Rows dealt evenly over so many tasks; as they are if ``tasks`` is None.

    For small tables that are stored in fewer pieces than the session has task slots, as scoring a text costs far more than moving it.
    """
    return df if tasks is None else df.repartition(tasks)


def score_texts(
    df: DataFrame,
    lexicon: Lexicon,
    keep: Sequence[str],
    text: str = "text",
    method: str = "basic",
    tasks: int | None = None,
) -> DataFrame:
    """Scores free text in bulk (whole texts, any length): ``keep`` columns plus both scores.

    Texts are scored where they are read, without a shuffle, unless ``tasks`` says over how many tasks to deal them first.
    """
    return score_messages(dealt(df.select(*keep, text), tasks), lexicon, text, method).select(*keep, "positivity", "negativity")
