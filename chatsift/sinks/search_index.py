"""Indexing scored messages as JSON documents, with no document id (append only)."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.sinks.folders import read_lines, write_lines_by_batch
from chatsift.sinks.targets import Folder, SearchIndex


def bulk_action_line(index: str) -> str:
    """The bulk-format action line that precedes each document."""
    return json.dumps({"index": {"_index": index}}, separators=(",", ":"))


def write_documents(
    documents: DataFrame,
    target: SearchIndex | Folder,
    batch_col: str | None = None,
) -> None:
    """Writes document JSON text (column ``document``) to the index.

    The index is created if missing. For a ``Folder``, documents are written in
    bulk format (an action line, then the document) in one sub-folder per batch,
    replacing only the batches being written.
    """
    if isinstance(target, SearchIndex):
        writer = (
            documents.select(F.col("document").alias("value"))
            .write.format("org.elasticsearch.spark.sql")
            .option("es.nodes", target.nodes)
            .option("es.resource", target.index)
            .option("es.index.auto.create", "true")
            .option("es.input.json", "true")
            .mode("append")
        )
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    lines = F.concat(F.lit(bulk_action_line(target.name) + "\n"), F.col("document"))
    write_lines_by_batch(lines, documents, batch_col, target.path)


def read_documents(spark: SparkSession, folder: Folder) -> DataFrame:
    """What the index folder holds: batch and document JSON, action lines removed."""
    lines = read_lines(spark, folder.path)
    return lines.where(~F.col("value").startswith('{"index":')).select("batch_start", F.col("value").alias("document"))
