"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.llm.components import connected_components
from chatsift.llm.shared import slices
from chatsift.session import written

HASH_SEED = 42
TILE = 16_384
BLOCK = 512
MOST_TASKS = 10_000
LANES = np.uint64(0x0101010101010101)


def text_fingerprint_hashes(text: bytes, shingle_words: int) -> list[int]:
    """XXH64 of each run of ``shingle_words`` words of a text, repeats included."""
    words = text.lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return []
    runs = [b" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))]
    return [xxhash.xxh64_intdigest(run, HASH_SEED) for run in runs]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of ``counts`` hashes in a row, the bits set in over half of them (no hashes: zero)."""
    result = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return result
    # Each byte of a 64-bit sum counts one bit, for at most 255 hashes at a time.
    sizes = counts[filled]
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    cuts = np.repeat(np.cumsum(sizes) - sizes, parts) + within * 255
    ones = np.stack([np.add.reduceat((hashes >> np.uint64(k)) & LANES, cuts) for k in range(8)], axis=1)
    ones = np.add.reduceat(ones.view(np.uint8).reshape(-1, 8, 8).astype(np.int64), first, axis=0)
    weights = np.uint64(1) << (np.arange(8)[:, None] + 8 * np.arange(8)[None, :]).astype(np.uint64)
    set_bits = 2 * ones > sizes[:, None, None]
    result[filled] = np.where(set_bits, weights, np.uint64(0)).sum(axis=(1, 2), dtype=np.uint64)
    return result


def with_fingerprints(docs: DataFrame, id_column: str, shingle_words: int) -> DataFrame:
    """Each row's id and the SimHash fingerprint (signed long) of its whole text."""

    def fingerprints(batches):
        for batch in slices(batches, "text", 4 << 20):
            hashes = [text_fingerprint_hashes((t or "").encode(), shingle_words) for t in batch.column("text").to_pylist()]
            counts = np.array([len(h) for h in hashes], dtype=np.int64)
            flat = np.fromiter((h for own in hashes for h in own), dtype=np.uint64, count=counts.sum())
            bits = majority_bits(flat, counts).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(bits)], [id_column, "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInArrow(fingerprints, f"`{id_column}` {kind}, fingerprint long")


def linked_in_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two tiles that are linked within ``radius``, each with one representative of its group.

    Compares every pair by exclusive-or and bit count, but for pairs of blocks whose
    population counts (of the lower and the upper half) differ beyond the radius.
    """
    nodes = np.unique(np.concatenate([left, right]))
    label = np.arange(len(nodes))
    half = np.uint64(0xFFFFFFFF)

    def blocks(tile):
        low, high = np.bitwise_count(tile & half).astype(int), np.bitwise_count(tile >> np.uint64(32)).astype(int)
        order = np.lexsort((high, low))
        tile, low, high, place = tile[order], low[order], high[order], np.searchsorted(nodes, tile[order])
        for i in range(0, len(tile), BLOCK):
            own = slice(i, i + BLOCK)
            yield tile[own], place[own], (low[own].min(), low[own].max()), (high[own].min(), high[own].max())

    apart = lambda a, b: max(0, a[0] - b[1], b[0] - a[1])
    others = list(blocks(right))
    for a, place_a, low_a, high_a in blocks(left):
        for b, place_b, low_b, high_b in others:
            if apart(low_a, low_b) + apart(high_a, high_b) > radius:
                continue
            i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= radius)
            i, j = place_a[i], place_b[j]
            while (open_links := label[i] != label[j]).any():
                i, j = i[open_links], j[open_links]
                np.minimum.at(label, np.maximum(label[i], label[j]), np.minimum(label[i], label[j]))
                while (label[label] != label).any():
                    label = label[label]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def fingerprint_links(fingerprints: DataFrame, radius: int, tile_rows: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    Fingerprints are dealt into tiles by population count; a tile meets only tiles
    whose population count differs by at most the radius. A pair of tiles gives at
    most one link per fingerprint, however many of its pairs are within the radius. Each pair
    of tiles gets a task of its own, up to ``MOST_TASKS``; beyond that, tasks take several.
    """
    spark = fingerprints.sparkSession
    distinct = fingerprints.select("fingerprint").distinct().withColumn("ones", F.bit_count("fingerprint").cast("int"))
    counts = {r["ones"]: r["count"] for r in distinct.groupBy("ones").count().collect()}  # 65 rows at most
    tiles_of = [-(-counts.get(p, 0) // tile_rows) for p in range(65)]
    pairs = sum(n * (n + 1) // 2 + n * sum(tiles_of[p + 1 : p + 1 + radius]) for p, n in enumerate(tiles_of))
    tiles = F.lit(tiles_of)
    numbered = distinct.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.element_at(tiles, F.col("ones") + 1)).cast("int"))

    def pair(p, i, q, j):
        return F.struct(p.alias("p"), i.alias("i"), q.alias("q"), j.alias("j"))

    def partners(step: int):
        """Keys of the pairs of this tile with those of ``step`` more or fewer set bits."""
        other = F.col("ones") + step
        number = F.when(other.between(0, 64), F.get(tiles, other)).otherwise(0)
        each = F.when(number > 0, F.sequence(F.lit(0), number - 1)).otherwise(F.array().cast("array<int>"))
        if step > 0:
            return F.transform(each, lambda j: pair(F.col("ones"), F.col("tile"), other, j))
        if step < 0:
            return F.transform(each, lambda j: pair(other, j, F.col("ones"), F.col("tile")))
        return F.transform(each, lambda j: pair(F.col("ones"), F.least("tile", j), F.col("ones"), F.greatest("tile", j)))

    keyed = (
        numbered.groupBy("ones", "tile").agg(F.collect_list("fingerprint").alias("prints"))
        .withColumn("pair", F.explode(F.concat(*[partners(s) for s in range(-radius, radius + 1)])))
        .select("pair.*", "ones", "tile", "prints")
    )

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sides = [np.asarray(x, dtype=np.int64).view(np.uint64) for x in group["prints"]]
        a, b = linked_in_tiles(sides[0], sides[-1], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # A number of tasks by name, as Spark would merge the pairs by their few bytes, not by the work they take.
    dealt = keyed.repartition(max(1, min(pairs, MOST_TASKS)), "p", "i", "q", "j")
    return written(spark, dealt.groupBy("p", "i", "q", "j").applyInPandas(compare, "a long, b long"), "links")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Groups of documents whose fingerprints are linked by chains of at most ``radius`` differing bits.

    Returns one row per row of ``docs``: its id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest id in its group. Texts without words, null ones
    included, have fingerprint zero and are linked like any other; a row with a null
    id keeps its fingerprint and takes the smallest id of its group, if any. Other columns are
    ignored. Texts of any length count whole. An empty table gives no rows. Copies share one fingerprint, so a group of
    any size is compared once.
    """
    prints = written(docs.sparkSession, with_fingerprints(docs, id_column, shingle_words), "fingerprints")
    groups = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_column).alias("first")).join(groups, "fingerprint", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "fingerprint"))
    # Written before it is joined back, so that Spark can split a large group over several tasks.
    smallest = written(docs.sparkSession, firsts.groupBy("component").agg(F.min("first").alias("component_id")), "smallest")
    named = written(docs.sparkSession, firsts.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select(
        id_column, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
