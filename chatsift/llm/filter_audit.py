"""What each of several filters removes, in every order in which they could run.

A row that fails filters is removed by the first of them, so what a filter seems to do depends on
those before it. The rows removed by a coalition of filters are those that fail at least one of them. Counts by set of
failed filters therefore tell the outcome of every order, and each filter's fair share of the removals (its
Shapley value) is what the game's potential loses without it.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.session import written

WORD_GAP = r"[\x20\x09-\x0D]+"
COUNTS = ["rows", "good", "toxic"]


def coalition_losses(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """What each coalition of filters (a bit mask) removes, given ``counts`` of rows by the mask of filters they fail."""
    coalitions = np.arange(1 << filters)
    return ((coalitions[:, None] & failed[None, :]) != 0).astype(np.int64) @ counts


def potentials(worth: Sequence[int], filters: int) -> list[int]:
    """Hart and Mas-Colell's potential of each coalition's game, times the number of orders.

    The potential of no filter is 0; that of a coalition is its worth plus the potentials without each
    member, divided by its size. Times the factorial of ``filters``, all are whole numbers.
    """
    result = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [1 << i for i in range(filters) if coalition >> i & 1]
        result[coalition] = (factorial(filters) * int(worth[coalition]) + sum(result[coalition ^ m] for m in members)) // len(members)
    return result


def order_steps(names: str, failed: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row for each step of each order of the filters ``names``; ``counts`` holds rows, good and toxic ones by mask."""
    n = len(names)
    losses, grand = coalition_losses(failed, counts, n), (1 << n) - 1
    total, potential = int(counts[:, 0].sum()), potentials(losses[:, 0], n)
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            own = 1 << i
            removed, good, toxic = (losses[before | own] - losses[before]).tolist()
            steps.append((
                "".join(names[k] for k in order), step, total - int(losses[before | own, 0]), removed, int(losses[own, 0]) - removed,
                int(losses[grand, 0] - losses[grand ^ own, 0]), good, toxic, potential[grand] - potential[grand ^ own]))
            before |= own
    return pd.DataFrame(steps, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too few words (A), too few different ones (B), capitals (C), symbols (D)."""
    words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
    return {
        "A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text), "D": text.rlike("[#$%&*|]"),
    }


def with_later_copies(docs: DataFrame, id_column: str, digest: str) -> DataFrame:
    """Adds ``later_copy``: does a row with a smaller id have the same ``digest``?

    Only digests that occur more than once are joined back, from a written table, so that Spark can split a large group of copies.
    """
    copies = docs.groupBy(digest).agg(F.min(id_column).alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    first = written(docs.sparkSession, copies.drop("_copies"), "copies")
    return docs.join(first, digest, "left").withColumn("later_copy", F.coalesce(F.col("_first") < F.col(id_column), F.lit(False))).drop("_first")


def audit_filters(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id") -> DataFrame:
    """For each part of ``docs`` and each order of the filters A to E: what every step keeps and removes.

    Filters A to D are those of ``text_failures``; E removes texts that a row with a smaller id has too, anywhere in the table. Returns part,
    filter_order, step (from 1) and, within the part: kept (after the step), removed (by it), redundant (failing its filter, but
    removed earlier), unique_fails (failing no other filter), good_lost and toxic_lost (removed by it although labelled good, or labelled
    toxic) and shapley (what its filter removes, summed over all orders).

    A null text counts as empty and a null part as the empty one. A row with a null id has no smaller one and no labels; rows that repeat an id
    are no later copies of each other. If a document has several labels, one that says good or toxic is enough. An empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    bit = lambda condition, i: F.when(condition, 1 << i).otherwise(0)
    own = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        sum(bit(condition, i) for i, condition in enumerate(failures.values())).alias("failed"))
    says = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(says("quality").alias("good"), says("toxic").alias("toxic"))
    rows = with_later_copies(written(docs.sparkSession, own.join(known, "id", "left"), "failures"), "id", "digest")
    failed = (F.col("failed") + bit(F.col("later_copy"), len(failures))).alias("failed")
    counts = rows.groupBy("part", failed).agg(
        F.count("*").alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    names = "".join(failures) + "E"

    def steps(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        result = order_steps(names, group["failed"].to_numpy(), group[COUNTS].to_numpy())
        result.insert(0, "part", key[0])
        return result

    return counts.groupBy("part").applyInPandas(
        steps, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")
