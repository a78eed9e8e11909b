"""Exact nearest vectors by inner product, with cover trees over both queries and data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
MOST_CHILDREN = 32
LONG_MAX = 2**63 - 1


@dataclass
class Node:
    """A ball around one vector that covers all vectors below it."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray  # of the tree's vectors
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Each level's centres lie farther apart than half the radius above them and cover everything below."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = vectors[rows[0]]
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(centre, float(distance.max()), rows)
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner, own = distance, np.zeros(len(rows), dtype=int), 0
    while nearest.max() > node.radius / 2 and own < MOST_CHILDREN - 1:
        own += 1
        other = np.linalg.norm(vectors[rows] - vectors[rows[nearest.argmax()]], axis=1)
        closer = other < nearest
        nearest, owner = np.where(closer, other, nearest), np.where(closer, own, owner)
    node.children = [cover_tree(vectors, rows[owner == k]) for k in range(own + 1) if (owner == k).any()]
    return node


def best_matches(
    queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of the query, id of the match and inner product of the ``k`` best matches of each query in the data.

    Both sides hold whole numbers as floats. Pairs of tree nodes are visited together, the most
    promising first; a pair is left out when the product that its radii allow
    is below the kth best of every query in the group. A query never matches its own id; ties go to smaller ids.
    """
    best = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), LONG_MAX, dtype=np.int64)

    def merge(a: Node, b: Node) -> None:
        products = queries[a.rows] @ data[b.rows].T
        products[query_ids[a.rows][:, None] == data_ids[b.rows][None, :]] = -np.inf
        row, column = np.nonzero((products >= best[a.rows, -1:]) & (products > -np.inf))
        if not len(row):
            return
        changed, group = np.unique(row, return_inverse=True)
        changed = a.rows[changed]
        group = np.concatenate([np.repeat(np.arange(len(changed)), k), group])
        score = np.concatenate([best[changed].ravel(), products[row, column]])
        name = np.concatenate([ids[changed].ravel(), data_ids[b.rows[column]]])
        order = np.lexsort((name, -score, group))
        sizes = np.bincount(group)
        first = (np.cumsum(sizes) - sizes)[:, None] + np.arange(k)  # every query has k entries at least
        best[changed], ids[changed] = score[order[first]], name[order[first]]

    def visit(a: Node, b: Node) -> None:
        if not a.children and not b.children:
            merge(a, b)
            return
        left, right = a.children or [a], b.children or [b]
        centres, others = np.stack([x.centre for x in left]), np.stack([y.centre for y in right])
        radius, reach = np.array([x.radius for x in left])[:, None], np.array([y.radius for y in right])[None, :]
        norms, lengths = np.linalg.norm(centres, axis=1)[:, None], np.linalg.norm(others, axis=1)[None, :]
        most = centres @ others.T + radius * lengths + reach * norms + radius * reach
        most += 1e-9 * (norms + radius) * (lengths + reach) + 1e-6  # for rounding
        for pair in np.argsort(-most, axis=None):
            x, y = divmod(int(pair), len(right))
            if most[x, y] >= best[left[x].rows, -1].min():
                visit(left[x], right[y])

    visit(cover_tree(queries), cover_tree(data))
    row, place = np.nonzero(np.isfinite(best))
    return row, ids[row, place], best[row, place]


def scaled_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int, keep: Sequence[Column] = ()) -> DataFrame:
    """Ids, ``keep`` and whole-number vectors (each component times ``scale``, rounded down); broken vectors are left out."""
    parts = F.col(vector_column).cast("array<double>")
    sound = F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & F.forall(
        parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.coalesce(sound, F.lit(False))).select(
        F.col(id_column).cast("long").alias("vec_id"), *keep, F.transform(parts, lambda x: F.floor(x * scale).cast("double")).alias("parts"))


def nearest_by_product(
    vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
    scale: int = 1024, block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` rows with the largest whole-number inner product for each query row, over all other rows.

    ``is_query`` is a condition on vec_id. Queries and data are dealt into blocks of about
    ``block_rows``; each pair of blocks is searched with two cover trees, and the best of
    all blocks are merged. Vectors that are null, empty or have null, infinite or not-a-number
    components take no part, nor do rows with a null id; a pair of different lengths has no product.
    Products must stay below 2^53. Rows with repeated ids never match each other, and each is a match of its own for others. Ties
    go to the smaller id. Returns query_id, rank (from 1), vec_id, score; fewer than ``k`` rows if
    there are fewer matches; none for an empty table. Other columns are ignored.
    """
    data = scaled_vectors(vectors, id_column, vector_column, scale).withColumn("size", F.size("parts"))
    n, m = data.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    data_blocks, query_blocks = max(1, -(-n // block_rows)), max(1, -(-m // block_rows))
    number = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = (
        data.withColumn("d", number(data_blocks)).withColumn("q", every(query_blocks)).withColumn("query", F.lit(False))
        .unionByName(data.where(is_query).withColumn("q", number(query_blocks)).withColumn("d", every(data_blocks)).withColumn("query", F.lit(True)))
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asked, rest = group[group["query"]], group[~group["query"]]
        if asked.empty or rest.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = asked["vec_id"].to_numpy()
        row, found, score = best_matches(np.stack(asked["parts"]), own, np.stack(rest["parts"]), rest["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": own[row], "vec_id": found, "score": score.astype(np.int64)})

    found = sides.groupBy("size", "q", "d").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
