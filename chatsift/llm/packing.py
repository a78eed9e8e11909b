"""Packs tokenised documents into training sequences with a controlled mixture of sources."""

from __future__ import annotations

import functools
from codecs import charmap_decode

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatsift.llm.shared import slices
from chatsift.session import written

SCALE = 1 << 16
MOST_QUEUES = 100
# Byte-level tokenizers write each byte as a letter: visible Latin-1 ones as themselves, the rest from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = "".join(chr(b) if b in VISIBLE else chr(256 + sum(x not in VISIBLE for x in range(b))) for b in range(256))
MOST_KNOWN_WORDS = 500_000


# Bytes that end a word, and those on either side of a cut between a word and its full stop or comma.
SPACES, LETTERS, STOPS = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
SPACES[[10, 32]] = LETTERS[65:91] = LETTERS[97:123] = STOPS[[44, 46]] = True


def cut_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """Pieces between spaces and line ends, a last full stop or comma apart, and their number in each text."""
    coded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *coded, b""]), dtype=np.uint8)
    space = SPACES[data]
    begins = space[:-1] & ~space[1:]
    begins[np.flatnonzero(LETTERS[data[:-2]] & STOPS[data[1:-1]] & space[2:])] = True
    starts = np.flatnonzero(begins) + 1
    inside = ~space
    offsets = np.concatenate([[0], np.cumsum(inside)])[np.append(starts, len(data))]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    first = np.cumsum([1, *(len(t) + 1 for t in coded)])
    return words, np.diff(np.searchsorted(starts, first))


class WordTokens:
    """Token ids of whole texts, for tokenizers that ignore letter case, white space and what stands around a word.

    Each distinct word is encoded once and remembered, up to a bound.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Words of Latin letters go straight to the model, which is much faster; the others take all steps."""
        tokenize = self.tokenizer.model.tokenize
        plain, others = [], []
        for w in words:
            (plain if w.isalpha() and (w.isascii() or max(w) < "\u0250" and "\u0130" not in w) else others).append(w)
        found = [[t.id for t in tokenize(charmap_decode(w.lower().encode(), "strict", BYTE_NAMES)[0])] for w in plain]
        found += [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        self.known.update(zip(plain + others, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), dtype="<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        words, per_text = cut_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > MOST_KNOWN_WORDS:
            self.forget()
            new = distinct
        if new:
            self.learn(new)
        word = np.array([self.known[w] for w in distinct], dtype=np.int64)[np.asarray(coded.indices)]
        lengths = self.ends[word + 1] - self.ends[word]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.ends[word] - total[:-1], lengths) + np.arange(total[-1])]
        return ids, np.diff(total[np.concatenate([[0], np.cumsum(per_text)])])


@functools.cache
def word_tokens(path: str) -> WordTokens:
    """One per Python worker, kept between tasks."""
    return WordTokens(path)


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, and where they start among its task's ids of that source."""

    def encode(batches):
        tokens, task, queued = word_tokens(tokenizer), TaskContext.get().partitionId(), {}
        for batch in slices(batches, "text", 1 << 20):
            ids, counts = tokens.encode(batch.column("text").to_pylist())
            ends = np.cumsum(counts)
            whole = np.insert(ids, ends, end_id).astype("<u4").tobytes()
            counts, cuts = counts + 1, np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]) * 4
            starts = []
            for source, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([task] * len(counts), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([whole[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "source", "task", "start", "n_tokens", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        encode, f"doc_id {kind}, source string, task int, start long, n_tokens long, ids binary"
    )


class RoundRobin:
    """Where deficit round-robin sends each quantum of each queue, for any quantum at once.

    In every round a queue earns credit in proportion to its weight and sends as many
    whole quanta as its credit pays for; the rest is carried into the next round. So
    the number of quanta a queue has sent by the end of a round follows from the round
    alone, and every task can place its own documents where the tasks before it stop.
    """

    def __init__(self, totals: list[int], weights: list[float], window: int, quantum: int):
        self.totals, self.quantum = np.array(totals, dtype=np.int64), quantum
        share = np.array(weights, dtype=float) / sum(weights)
        self.credit = np.maximum(1, np.rint(share * window * SCALE)).astype(np.int64)

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has sent after so many rounds."""
        quanta = rounds * self.credit[queue] // (self.quantum * SCALE)
        return np.minimum(quanta * self.quantum, self.totals[queue])

    def position(self, queue: int, quanta: np.ndarray) -> np.ndarray:
        """Tokens sent by all queues before the given quanta of ``queue``."""
        rounds = -((quanta + 1) * -self.quantum * SCALE // self.credit[queue])
        before = quanta * self.quantum
        for other in range(len(self.totals)):
            if other != queue:
                before = before + self.sent(other, rounds - (other > queue))
        return before


def pieces(dealer: RoundRobin, queue: int, start: np.ndarray, size: np.ndarray, window: int):
    """Document row, first token, length, sequence and offset of each piece of documents in one queue."""
    quantum = dealer.quantum
    first, last = start // quantum, (start + size - 1) // quantum
    number = last - first + 1
    row = np.repeat(np.arange(len(start)), number)
    quanta = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + first[row]
    a = np.maximum(start[row], quanta * quantum)
    b = np.minimum(start[row] + size[row], (quanta + 1) * quantum)
    at = dealer.position(queue, quanta) + a - quanta * quantum
    # A quantum can cross the end of a sequence (once, as it is no longer than one).
    cut = np.minimum(b - a, window - at % window)
    rest = b - a - cut
    more = np.flatnonzero(rest)
    row, a, at, size_of = (np.concatenate(x) for x in ((row, row[more]), (a, (a + cut)[more]), (at, (at + cut)[more]), (cut, rest[more])))
    order = np.lexsort((a, row))
    row, a, at, size_of = row[order], a[order], at[order], size_of[order]
    # Neighbours that land side by side in one sequence are one piece.
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1] + size_of[:-1]) | (at[1:] % window == 0)
    heads = np.flatnonzero(new)
    return row[heads], a[heads] - start[row[heads]], np.add.reduceat(size_of, heads), at[heads] // window, at[heads] % window


def shared_order(rows: DataFrame, weights: dict[str | None, float] | None) -> DataFrame:
    """Where each document of many small sources starts in the queue that they share.

    ``rows`` holds source, start (within the source) and n_tokens. Sources send at the rate of their weights (by default their size), so a
    document's turn comes at its start divided by its source's weight. Documents are dealt over tasks by their turn, and every task adds up
    its own after the sums of those before it. Returns name (the source), own_start and shared_start.
    """
    spark = rows.sparkSession
    if weights is None:
        weight = rows.groupBy(F.col("source").alias("name")).agg(F.sum("n_tokens").cast("double").alias("weight"))
    else:
        weight = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "name string, weight double")
    weighted = rows.join(weight, F.col("source").eqNullSafe(F.col("name")), "left")
    turn = F.col("start") / F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-9))
    dealt = written(spark, weighted.select("source", "start", "n_tokens", turn.alias("turn")).repartitionByRange("turn", "source").withColumn(
        "part", F.spark_partition_id()), "turns")
    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each task
    bases = written(spark, sums.select("part", F.coalesce(F.sum("n").over(before("part")), F.lit(0)).alias("base")), "turn-sums")
    own = Window.partitionBy("part").orderBy("turn", "source", "start").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum("n_tokens").over(own), F.lit(0))
    return dealt.join(bases, "part").select(F.col("source").alias("name"), F.col("start").alias("own_start"), start.alias("shared_start"))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    window: int = 2048,
    quantum: int = 128,
    weights: dict[str | None, float] | None = None,
    most_queues: int = MOST_QUEUES,
) -> DataFrame:
    """Packs all documents into sequences of ``window`` tokens with steady proportions of sources.

    Each source is a queue; deficit round-robin fills every sequence to the target
    proportions (``weights``; by default the sources' own share of all tokens, so that
    all queues end together) in quanta of ``quantum`` tokens. A queue that ends leaves its
    share to the others. Only the last sequence can be short.

    ``tokenizer`` is a tokenizer file that ignores letter case and white space. Returns one row per piece: doc_id,
    start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id,
    offset, source. A null or empty text is its end token alone; a null source is a
    queue like any other; repeated rows are packed each; other columns are ignored; an
    empty table gives no rows. Texts of any length are packed whole. Sources beyond the ``most_queues`` largest share one queue, in which
    their documents follow each other in the order in which queues of their own would send them; so their proportions hold as well.
    """
    if not 0 < quantum <= window:
        raise ValueError("quantum must be between 1 and window")
    spark = docs.sparkSession
    tokens = written(spark, tokenised(docs, tokenizer, end_id), "tokens", compression="zstd")
    by_task = tokens.groupBy("source", "task").agg(F.sum("n_tokens").alias("n"))
    largest = by_task.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(most_queues).collect()
    queue_of = {r["source"]: k for k, r in enumerate(largest)}
    rest = len(queue_of)

    queues = spark.createDataFrame([(s, k) for s, k in queue_of.items()], "name string, queue int")
    order = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(spark, (
        by_task.join(F.broadcast(queues), F.col("source").eqNullSafe(F.col("name")), "left")
        .withColumn("queue", F.coalesce("queue", F.lit(rest)))
        .withColumn("base", F.coalesce(F.sum("n").over(order), F.lit(0)))
        .select(F.col("source").alias("name"), F.col("task").alias("part"), "queue", "base", "n")
    ), "queues")
    sums = {r["queue"]: r["n"] for r in starts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}
    totals = [sums[k] for k in sorted(sums)]
    shares = totals if weights is None else [weights.get(s, 0) for s in queue_of] + [
        sum(w for s, w in weights.items() if s not in queue_of)] * (rest in sums)
    if totals and not sum(shares) > 0:
        raise ValueError("no source has a weight")
    dealer = RoundRobin(totals, shares, window, quantum) if totals else None

    def place(batches):
        for batch in batches:
            queue, start, size = (np.asarray(batch.column(c)) for c in ("queue", "start", "n_tokens"))
            ids = batch.column("ids")
            for own in np.unique(queue):
                rows = np.flatnonzero(queue == own)
                row, first, length, sequence, offset = pieces(dealer, int(own), start[rows], size[rows], window)
                row = rows[row]
                whole, now, parts = b"", -1, []
                for r, a, n in zip(row.tolist(), first.tolist(), length.tolist()):
                    if r != now:
                        whole, now = ids[r].as_py(), r
                    parts.append(whole[4 * a : 4 * (a + n)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(first), pa.array(length), pa.array(parts, pa.binary()),
                     pa.array(size[row]), pa.array(sequence), pa.array(offset), batch.column("source").take(pa.array(row))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "source"],
                )

    here = F.col("source").eqNullSafe(F.col("name")) & (F.col("task") == F.col("part"))
    placed = tokens.join(starts, here).select("doc_id", "source", "queue", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")
    if rest in sums:
        shared = placed.where(F.col("queue") == rest)
        order = shared_order(shared.select("source", "start", "n_tokens"), weights)
        same = F.col("source").eqNullSafe(F.col("name")) & (F.col("start") == F.col("own_start"))
        shared = shared.join(order, same).drop("start").withColumnRenamed("shared_start", "start").select(*placed.columns)
        placed = placed.where(F.col("queue") < rest).unionByName(shared)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(
        place, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, source string"
    )


def ids_checksum(packed: DataFrame) -> DataFrame:
    """The packed pieces with the CRC-32 of their ids in place of the ids."""
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source"
    )
