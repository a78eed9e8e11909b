"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Scores are exact whole-number inner products, computed fast in 32-bit floats: vectors are taken
modulo a few small primes, whose products a float holds without rounding, and the signed score is put
together again from its remainders (Chinese remainder theorem).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsift.llm.vector_search import scaled_vectors
from chatsift.session import written

BLOCK_ROWS = 65_536
STRIP_ROWS = 4_096
ANCHOR_ROWS = 512
EXACT_FLOAT = 2**24
MOST = 2**46  # products beyond this leave no room for the tie-breaking row number


def primes_for(size: int, most: int) -> list[int]:
    """Primes whose remainders give exact 32-bit products of vectors of ``size`` and scores up to ``most`` either way."""
    candidate = 2 * int((EXACT_FLOAT / size) ** 0.5) + 1
    primes, reached = [], 1
    while reached <= 2 * most + 1:
        if candidate < 3:
            raise ValueError(f"no primes are left for vectors of {size} components and products up to {most}")
        if all(candidate % k for k in range(3, int(candidate**0.5) + 1, 2)):
            primes.append(candidate)
            reached *= candidate
        candidate -= 2
    return primes


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -(prime - 1) / 2 and (prime - 1) / 2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices, as 64-bit integers."""
    longest = [float((m.astype(float) ** 2).sum(axis=1).max(initial=0)) ** 0.5 for m in (left, right)]
    most = int(longest[0] * longest[1]) + 1
    if most >= MOST:
        raise ValueError("vectors are too long for exact products; use a smaller scale")
    total, base, earlier = np.zeros((len(left), len(right)), dtype=np.int64), 1, []
    for prime in primes_for(left.shape[1], most):
        product = centred(left, prime).astype(np.float32) @ centred(right, prime).astype(np.float32).T
        # The next digit of the score in the mixed base of all primes so far.
        digit = centred((product.astype(np.int64) - total) * pow(base, -1, prime), prime)
        total += digit * base
        base *= prime
    return total


def best_in_windows(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row within each of its windows, ties to the earlier column.

    ``low`` and ``high`` hold one row of inclusive bounds for each row of ``scores``. Returns row, window and
    column of each score found.
    """
    n = scores.shape[1]
    keys = np.sort(scores * n + np.arange(n - 1, -1, -1), axis=1)
    top = np.stack([(keys < (bound[:, None] + 1) * n).sum(axis=1) for bound in high.T], axis=1)
    place = top[:, :, None] - np.arange(1, k + 1)
    found = np.take_along_axis(keys, place.clip(0).reshape(len(keys), -1), axis=1).reshape(place.shape)
    row, window, step = np.nonzero((place >= 0) & (found >= low[:, :, None] * n))
    return row, window, n - 1 - found[row, window, step] % n


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Block:
    """Rows in order of label, with their vectors as one matrix."""

    def __init__(self, batches: list[pa.RecordBatch]):
        self.ids, self.labels = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("vec_id", "label"))
        self.parts = np.concatenate([_matrix(b.column("parts")) for b in batches])

    def strips(self, label: int, same_label: bool):
        """The rows of this label, or all others, a few thousand at a time."""
        first, last = np.searchsorted(self.labels, label), np.searchsorted(self.labels, label, "right")
        for start, end in [(first, last)] if same_label else [(0, first), (last, len(self.ids))]:
            for cut in range(start, end, STRIP_ROWS):
                own = np.arange(cut, min(end, cut + STRIP_ROWS))
                yield own[np.argsort(self.ids[own], kind="stable")]

    def matches(self, anchors: pa.RecordBatch, k: int, same_label: bool):
        """The ``k`` best rows for each window of each anchor, from each strip."""
        ids, labels, parts = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("parts"))
        sizes, bounds = anchors.column("windows").value_lengths().to_numpy(), anchors.column("windows").flatten()
        low, high = bounds.field("low").to_numpy(), bounds.field("high").to_numpy()
        starts = np.cumsum(sizes) - sizes
        for label, count in sorted({(x, n) for x, n in zip(labels.tolist(), sizes.tolist())}):
            alike = np.flatnonzero((labels == label) & (sizes == count))
            for cut in range(0, len(alike), ANCHOR_ROWS):
                own = alike[cut : cut + ANCHOR_ROWS]
                windows = starts[own][:, None] + np.arange(count)
                for strip in self.strips(label, same_label):
                    scores = exact_products(parts[own], self.parts[strip])
                    scores[ids[own][:, None] == self.ids[strip]] = -2 * MOST  # no row matches itself
                    row, window, column = best_in_windows(scores, low[windows], high[windows], k)
                    found = ids[own][row], window, self.ids[strip][column], scores[row, column]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor_id", "window", "vec_id", "score"])


def scored_in_windows(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its score windows, the ``k`` best rows of the same label, or of all others.

    ``vectors`` holds vec_id, label, size (number of components) and parts; ``anchors`` these and windows, an array of structs
    (low, high). Vectors are dealt into blocks of about ``block_rows``. A task keeps one block in memory and
    lets all anchors pass by in Arrow batches, so that only the few anchors are copied for each block, and no
    task holds more than a block. Returns anchor_id, window (number), vec_id, score.
    """
    blocks = max(1, -(-vectors.count() // block_rows))
    none = F.lit(None).cast("array<struct<low: bigint, high: bigint>>")
    rows = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("windows", none)
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    own = (
        rows.unionByName(asked).withColumn("asks", F.col("windows").isNotNull())
        .repartition(blocks, "block", "size").sortWithinPartitions("block", "size", "asks", "label", "vec_id")
        .select("block", "size", "asks", "label", "vec_id", "parts", "windows")
    )

    def search(batches):
        block, rows, table = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "size", "asks")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if end == start:
                    continue
                if block != tuple(keys[start, :2]):
                    block, rows, table = tuple(keys[start, :2]), [], None
                part = batch.slice(start, end - start)
                if not keys[start, 2]:
                    rows.append(part)
                elif rows:
                    table = table or Block(rows)
                    yield from table.matches(part, k, same_label)

    return own.mapInArrow(search, "anchor_id long, window long, vec_id long, score long")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rows of other labels that score between two shares of a positive's score, for each anchor and positive.

    ``is_anchor`` is a condition on vec_id. An anchor's positives are the ``positives`` other rows of its label with
    the highest inner products; for each, the ``negatives`` highest-scoring rows of other labels are returned whose score is at
    least ``least_percent`` and at most ``most_percent`` of the positive's. Components count ``scale`` times, rounded down, so that
    scores are whole numbers; ties go to the smaller id.

    Rows take no part if their id, label or vector is null or a component is null or not finite. Of several rows with one id,
    the first by label and vector is the anchor; they never match each other, and each counts for other anchors. Vectors of different lengths have no product. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score; no rows for an empty table. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = scaled_vectors(vectors.where(F.col(label_column).isNotNull()), id_column, vector_column, scale, [F.col(label_column).cast("long").alias("label")])
    data = written(spark, sound.select("vec_id", "label", F.size("parts").alias("size"), F.col("parts").cast("array<bigint>").alias("parts")), "vectors")
    window = lambda low, high: F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
    anchors = data.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "size", "parts")).alias("row")).select("vec_id", "row.*")

    everything = anchors.withColumn("windows", F.array(window(F.lit(-MOST), F.lit(MOST))))
    friends = scored_in_windows(data, everything, positives, True, block_rows)
    best = lambda *groups: F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id"))
    friends = written(spark, friends.withColumn("rank", best("anchor_id")).where(F.col("rank") <= positives), "positives")

    down = lambda hundredths: F.floor((hundredths - F.pmod(hundredths, F.lit(100))) / 100)  # exact for all longs
    windows = friends.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "rank", (-down(-F.col("score") * least_percent)).alias("low"), down(F.col("score") * most_percent).alias("high")))).alias("windows"))
    asked = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn(
        "windows", F.transform("windows", lambda w: window(w["low"], w["high"])))
    rivals = scored_in_windows(data, asked, negatives, False, block_rows)
    rivals = rivals.withColumn("rank", best("anchor_id", "window")).where(F.col("rank") <= negatives)
    return rivals.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
        friends.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "window"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
