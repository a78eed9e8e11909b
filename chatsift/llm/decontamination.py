"""Finds passages of benchmark items in training documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsift.llm.fm_index import FMIndex
from chatsift.llm.shared import slices
from chatsift.session import written

# Bytes of lower-cased text (A-Z only) that are part of words: digits, letters, all beyond ASCII.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD = np.zeros(256, dtype=bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True

SHARD_BYTES = 8 << 20
SPANS = "array<struct<start:int,end:int>>"


def split_words(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the text that each is in."""
    coded = [(t or "").encode() for t in texts]
    data = LOWER[np.frombuffer(b" ".join([b"", *coded, b""]), dtype=np.uint8)]
    inside = WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    first = np.cumsum([1, *(len(t) + 1 for t in coded)])
    return words, np.searchsorted(first, starts, side="right") - 1


@dataclass
class Phrases:
    """Distinct windows of words of a bounded number of benchmark items."""

    vocabulary: pa.Array
    windows: dict[int, np.ndarray]  # by length: a row of word numbers (from 2) for each window
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: (window, item) pairs in order of window
    items: list[str | None]

    @classmethod
    def of(cls, items: list[str | None], texts: list[str | None], window: int) -> Phrases:
        words, owner = split_words(texts)
        coded = words.dictionary_encode()
        number = np.asarray(coded.indices, dtype=np.int64) + 2
        counts = np.bincount(owner, minlength=len(texts))
        starts = np.cumsum(counts) - counts
        windows, owners = {}, {}
        for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
            own = np.flatnonzero(np.minimum(counts, window) == length)
            each = counts[own] - length + 1
            at = np.repeat(starts[own] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            windows[length], inverse = np.unique(number[at[:, None] + np.arange(length)], axis=0, return_inverse=True)
            pairs = np.unique(np.stack([inverse.ravel(), np.repeat(own, each)], axis=1), axis=0)
            owners[length] = (pairs[:, 0], pairs[:, 1])
        return cls(coded.dictionary, windows, owners, items)


def search(texts: list[str | None], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For one shard of texts: words per text, the text of each word, whether each word is hit, (text, item) pairs."""
    words, text_of = split_words(texts)
    n_words, hit = np.bincount(text_of, minlength=len(texts)), np.zeros(len(words) + 1, dtype=np.int64)
    pairs = [np.empty((0, 2), dtype=np.int64)]
    number = np.asarray(pc.fill_null(pc.index_in(words, phrases.vocabulary), -1), dtype=np.int64) + 2
    # Only runs of benchmark words at least as long as the shortest window can hold an
    # occurrence; the index is built over those runs, with a 1 after each and a 0 at the end.
    breaks = np.flatnonzero((number[1:] == 1) | (number[:-1] == 1) | (text_of[1:] != text_of[:-1])) + 1 if len(number) else []
    edges = np.concatenate([[0], breaks, [len(number)]]).astype(np.int64)
    starts, sizes = edges[:-1], np.diff(edges)
    keep = sizes >= min(phrases.windows, default=1)
    keep &= number[np.minimum(starts, max(0, len(number) - 1))] > 1 if len(number) else False
    starts, sizes = starts[keep], sizes[keep]
    if phrases.windows and len(starts):
        spread = sizes + 1
        at = np.repeat(starts - (np.cumsum(spread) - spread), spread) + np.arange(spread.sum())
        text = np.where(np.isin(np.arange(len(at)), np.cumsum(spread) - 1), 1, number[np.minimum(at, len(number) - 1)])
        index = FMIndex(np.append(text, 0), len(phrases.vocabulary) + 2)
        for length, windows in phrases.windows.items():
            low, high = index.ranges(windows)
            counts = high - low
            which = np.repeat(np.arange(len(windows)), counts)
            found = at[index.locate(np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum()))]
            hit += np.bincount(found, minlength=len(hit)) - np.bincount(found + length, minlength=len(hit))
            seen = np.unique(np.stack([text_of[found], which], axis=1), axis=0)
            window, item = phrases.owners[length]
            first, last = np.searchsorted(window, seen[:, 1]), np.searchsorted(window, seen[:, 1], side="right")
            each = last - first
            own = np.repeat(first - (np.cumsum(each) - each), each) + np.arange(each.sum())
            pairs.append(np.stack([np.repeat(seen[:, 0], each), item[own]], axis=1))
    return n_words, text_of, np.cumsum(hit[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.
    Each task builds an FM-index over a shard of its documents, searches every window
    backward in it, locates the occurrences and merges their words into spans.

    Adds n_words, spans (start and end word of merged occurrences, the end excluded), n_hit
    (words in them) and items (ids, as text, of items with occurring windows, null ids
    left out). A null text has no words; neither a document nor an item without words
    matches; repeated rows are judged each; columns of ``docs`` with these names are replaced;
    an empty table gives no rows. Benchmark items travel to the tasks in blocks of
    about ``block_bytes``; a larger benchmark takes more passes over the documents.
    """
    spark = docs.sparkSession
    names = ["n_words", "n_hit", "spans", "items"]
    own = [c for c in docs.columns if c not in names]
    found = docs.select(
        *own, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases.of([r["item"] for r in rows], [r["text"] for r in rows], window))
        found = found.mapInArrow(_searcher(phrases), found.schema)
        if block + 1 < blocks:
            found = written(spark, found, "passages")
    return found


def _searcher(phrases):
    def run(batches):
        for batch in slices(batches, "text", SHARD_BYTES):
            known = phrases.value
            n_words, text_of, hit, pairs = search(batch.column("text").to_pylist(), known)
            base = np.cumsum(n_words) - n_words
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for k, earlier in enumerate(spans):  # of the blocks before this one
                for s in earlier:
                    hit[base[k] + s["start"] : base[k] + s["end"]] = True
            for text, item in pairs.tolist():
                if known.items[item] is not None:
                    items[text].append(known.items[item])
            edge = np.diff(np.concatenate([[False], hit]).astype(np.int8))
            new_text = np.concatenate([[True], text_of[1:] != text_of[:-1]])[: len(hit)]
            starts = np.flatnonzero(hit & ((edge == 1) | new_text))
            lasts = np.flatnonzero(hit & np.concatenate([~hit[1:] | new_text[1:], [True]])[: len(hit)])
            spans = [[] for _ in spans]
            for text, a, b in zip(text_of[starts].tolist(), starts.tolist(), lasts.tolist()):
                spans[text].append({"start": a - int(base[text]), "end": b + 1 - int(base[text])})
            new = {
                "n_words": pa.array(n_words, pa.int64()),
                "n_hit": pa.array(np.bincount(text_of[hit], minlength=len(n_words)), pa.int64()),
                "spans": pa.array(spans, batch.schema.field("spans").type),
                "items": pa.array([sorted(set(i)) for i in items], batch.schema.field("items").type),
            }
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return run


def is_contaminated() -> Column:
    """True where benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
