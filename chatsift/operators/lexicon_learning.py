"""Learning word valences from messages that an outside scorer has scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.functions.text import tokenize
from chatsift.operators.lexicon import VALENCE_BOUND

LEAST_MESSAGES = 3


def _words(text: str) -> Column:
    return F.transform(tokenize(F.col(text)), lambda t: F.lower(t))


def latest_batches(docs: DataFrame, stamp: str = "timestamp", one_in: int = 10) -> Column:
    """Condition for the documents of the latest batches: one in ``one_in`` of the distinct stamps, rounded up."""
    stamps = docs.select(stamp).distinct()
    n = stamps.count()
    if n == 0:
        return F.lit(False)
    first = stamps.orderBy(F.desc(stamp)).offset(-(-n // one_in) - 1).first()[0]
    return F.col(stamp) >= F.lit(first)


def learn_valences(scored: DataFrame, rules: DataFrame) -> DataFrame:
    """Words (token, valence) that move the scores of the messages they stand in.

    ``scored`` holds message, positivity and negativity. In a message of n tokens, a word of
    valence v moves positivity - negativity by about (|v| + 1) / n in its direction, while the other
    words cancel out over many messages. So a word's scores summed over its messages, divided by the
    sum of 1 / n, estimate |v| + 1; words that reach no more than 1 are neutral and left
    out, as are words in fewer than three messages, and modifier words, whose valence scoring ignores.
    """
    words = scored.select(
        (F.col("positivity").cast("double") - F.col("negativity").cast("double")).alias("score"), _words("message").alias("words")
    ).select("score", F.size("words").alias("n"), F.explode(F.array_distinct("words")).alias("token"))
    moved = words.groupBy("token").agg(
        F.count("*").alias("messages"), (F.sum("score") / (1 + F.sum(1 / F.col("n")))).alias("moved"))
    size = F.least(F.abs("moved") - 1, F.lit(VALENCE_BOUND))
    modifiers = rules.where("kind in ('booster', 'dampener')").select(F.col("phrase").alias("token"))
    return (
        moved.where((F.col("messages") >= LEAST_MESSAGES) & (F.col("token") != "kind"))  # "kind of" has no valence either
        .join(modifiers, "token", "left_anti")
        .select("token", F.round(F.signum("moved") * size, 2).alias("valence"), size.alias("size"))
        .where("size > 0 and valence != 0").drop("size")
    )


def score_correlation(scored: DataFrame, learned: DataFrame, key: str = "doc_id") -> float | None:
    """Pearson correlation of stored positivity - negativity with basic scores by the ``learned`` words."""
    words = scored.select(key, F.explode(_words("message")).alias("token")).join(learned, "token", "left")
    v = F.coalesce("valence", F.lit(0.0))
    weight = F.when(v == 0, F.lit(1.0)).otherwise(F.abs(v) + 1)
    sums = words.groupBy(key).agg(F.sum(F.signum(v) * weight).alias("balance"), F.sum(weight).alias("total"))
    both = scored.join(sums, key, "left").select(
        F.coalesce(F.col("balance") / F.col("total"), F.lit(0.0)).alias("new"),
        (F.col("positivity").cast("double") - F.col("negativity").cast("double")).alias("stored"))
    return both.agg(F.corr("new", "stored")).first()[0]
