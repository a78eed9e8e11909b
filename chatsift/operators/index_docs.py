"""Operators over the search-index export of scored messages.

In the index every document of one processing batch shares one ``timestamp``,
so that value identifies the batch (``batch_ts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.schemas import MESSAGE_FIELDS

DOCUMENT_FIELDS = [*MESSAGE_FIELDS, "positivity", "negativity", "timestamp"]


def with_batch_ts(docs: DataFrame) -> DataFrame:
    """Adds ``batch_ts``: the shared processing time of a document's batch."""
    return docs.withColumn("batch_ts", F.col("timestamp"))


def dedupe_index_documents(docs: DataFrame) -> DataFrame:
    """Collapses documents a retried write stored twice under new ids.

    Copies agree on all seven fields (nulls equal to nulls, text compared
    exactly). One row per group: the smallest ``doc_id`` in binary order and the
    group size. ``min`` and ``count`` aggregate partially, so a large group of
    copies collapses before the shuffle.
    """
    return (
        docs.groupBy(*DOCUMENT_FIELDS)
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n_copies"))
        .select("doc_id", *DOCUMENT_FIELDS, "n_copies")
    )
