"""Connected components of a graph that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.session import checkpoint_root, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns a, b of one orderable type) with its smallest reachable node.

    Two steps alternate until nothing changes: every node first hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Nodes are
    never gathered: a hot node costs one partial minimum per task, and as the minima are
    written before they are joined back, Spark can split its links over several tasks. Edges with a null end are left out, and so are
    nodes without edges. Returns node, component; an empty graph gives no rows.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = (
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
        .distinct().checkpoint()
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = written(spark, both.groupBy("node").agg(F.min("parent").alias("least")), "least")
        larger = (
            both.join(least, "node").where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent")).distinct().checkpoint()
        )
        least = written(spark, larger.groupBy("node").agg(F.min("parent").alias("least")), "least")
        links = (
            larger.join(least, "node").where("parent != least")
            .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
            .unionByName(least.withColumnRenamed("least", "parent")).distinct().checkpoint()
        )
    roots = links.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return links.withColumnRenamed("parent", "component").unionByName(roots)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent")),
                           F.sum(F.xxhash64("parent", "node").cast("decimal(38,0)"))).first())
