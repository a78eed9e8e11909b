"""Evens out the sizes of a table's shards by moving as few bytes as possible."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsift.session import new_run_folder, written

BLOCKS_PER_SHARD = 1024


def text_bytes(column: str = "text") -> Column:
    """Stored size of a document: the UTF-8 bytes of its text (none if null) and one more."""
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long") + 1


def cheapest_flow(supply: list[int], demand: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Amounts to send from each supply to each demand (equal sums) at the least total cost.

    Minimum-cost flow by successive shortest paths; node potentials keep every
    reduced cost at zero or more, so that Dijkstra's search finds each path.
    """
    n, m = len(supply), len(demand)
    supply, demand = list(supply), list(demand)
    flow = [[0] * m for _ in range(n)]
    potential = [0] * (n + m)
    while any(supply):
        distance = [0 if s else None for s in supply] + [None] * m
        came: list[int | None] = [None] * (n + m)
        queue = [(0, i) for i in range(n) if supply[i]]
        done = set()
        while queue:
            d, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            if node < n:
                steps = [(n + j, cost[node][j]) for j in range(m)]
            else:
                steps = [(i, -cost[i][node - n]) for i in range(n) if flow[i][node - n]]
            for to, price in steps:
                new = d + price + potential[node] - potential[to]
                if distance[to] is None or new < distance[to]:
                    distance[to], came[to] = new, node
                    heapq.heappush(queue, (new, to))
        end = min((j for j in range(m) if demand[j]), key=lambda j: distance[n + j] + potential[n + j])
        far = max(d for d in distance if d is not None)
        potential = [p + (far if d is None else d) for p, d in zip(potential, distance)]
        path = [n + end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b][a - n] for a, b in zip(path, path[1:]) if a >= n]
        amount = min(supply[path[0]], demand[end], *back)
        for a, b in zip(path, path[1:]):
            if a < n:
                flow[a][b - n] += amount
            else:
                flow[b][a - n] -= amount
        supply[path[0]] -= amount
        demand[end] -= amount
    return flow


def block_moves(blocks: dict[tuple[int, int], int], shards: int) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, number) that must leave its shard, so that all sizes are near equal."""
    sizes = [0] * max([shards, *(s + 1 for s, _ in blocks)])
    for (shard, _), size in blocks.items():
        sizes[shard] += size
    total = sum(sizes)
    wanted = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    flow = cheapest_flow(sizes, wanted, [[int(i != j) for j in range(shards)] for i in range(len(sizes))])
    moves = {}
    for shard, targets in enumerate(flow):
        left = {j: amount for j, amount in enumerate(targets) if j != shard and amount}
        stays = targets[shard] if shard < shards else None
        own = sorted(((size, key) for key, size in blocks.items() if key[0] == shard), reverse=True)
        # Largest blocks first, each to where most room is left.
        for size, key in own:
            best = max(left, key=lambda j: left[j], default=None)
            if stays is not None and (best is None or stays >= left[best]):
                stays -= size
            else:
                left[best] -= size
                moves[key] = best
    return moves


def reshard_table(spark: SparkSession, path: str, shards: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Deals the rows of a Parquet table of texts into ``shards`` shards of near equal size.

    The old shard of a row is its file's (files are dealt to old shards by name). The sizes of
    1,024 blocks per shard (rows by a hash of their id) go to the driver; a minimum-cost
    flow from old sizes to equal new ones says how many bytes each shard gives to
    which other, and whole blocks carry them. Only shards that gain or lose a block are
    written anew; the files of the others stay.

    Returns all columns with old_shard, shard and slot (place in the shard's files, from
    0 without gaps), which replace columns of these names. Null texts and null ids are rows like
    others, and so are very long texts; repeated rows stay repeated; an empty table gives no rows.
    """
    new = ["old_shard", "shard", "slot"]
    table = spark.read.parquet(path)
    columns = [c for c in table.columns if c.lower() not in new]
    taken = {c.lower() for c in columns}
    file, row, place, to = (next(name for k in range(len(taken) + 1) if (name := f"{word}{'_' * k}") not in taken) for word in ("file", "row", "block", "to"))
    quoted = [f"`{c.replace('`', '``')}`" for c in columns]
    position = [F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row)]
    docs = table.select(*quoted, F.pmod(F.xxhash64("_metadata.file_name"), F.lit(shards)).cast("int").alias("old_shard"), *position)
    block = F.pmod(F.xxhash64(id_column, F.lit(1)), F.lit(BLOCKS_PER_SHARD)).cast("int")
    sizes = docs.groupBy("old_shard", block.alias(place)).agg(F.sum(text_bytes()).alias("size")).collect()
    moves = block_moves({(r["old_shard"], r[place]): r["size"] for r in sizes}, shards)
    changed = sorted({s for (old, _), to in moves.items() for s in (old, to)})

    # At most one row for each block: 1,024 a shard.
    moved = spark.createDataFrame([(*key, to) for key, to in moves.items()], f"old_shard int, {place} int, {to} int")
    folder = new_run_folder(spark, "shards")
    (
        docs.where(F.col("old_shard").isin(changed)).drop(file, row).withColumn(place, block)
        .join(F.broadcast(moved), ["old_shard", place], "left")
        .withColumn("shard", F.coalesce(to, "old_shard")).drop(place, to)
        .write.partitionBy("shard").parquet(folder)
    )
    kept = docs.where(~F.col("old_shard").isin(changed)).withColumn("shard", F.col("old_shard"))
    schema = kept.drop(file, row).schema
    rewritten = spark.read.schema(schema).parquet(folder).select(
        *quoted, "old_shard", *position, "shard")
    everything = rewritten.unionByName(kept) if len(changed) < shards else rewritten
    return _with_slots(spark, everything, file, row).select(*quoted, *new)


def _with_slots(spark: SparkSession, rows: DataFrame, file: str, row: str) -> DataFrame:
    """Adds each row's slot: its place in its file, after the rows of the shard's earlier files."""
    files = rows.groupBy("shard", file).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    slots = files.select("shard", file, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("slot"))
    return rows.join(written(spark, slots, "files"), ["shard", file]).withColumn("slot", F.col("slot") + F.col(row))
