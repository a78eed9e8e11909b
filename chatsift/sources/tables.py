"""Batch readers for the stored Parquet tables.

Every reader takes the folder that holds the tables; columns are selected by
name so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from ``base``."""
    return spark.read.parquet(table_path(base, name))


def tasks_for(table: DataFrame) -> int | None:
    """Over how many tasks to deal the rows of a stored ``table`` before heavy work on them.

    None if it is stored in at least as many pieces as the session has task slots: then rows are worked on where they are read.
    """
    spark = table.sparkSession
    if table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism:
        return None
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """The archived records of the chat message topic (``chat_feed``)."""
    return read_table(spark, base, "chat_feed").select(
        "kafka_partition", "kafka_offset", "record_key", "payload", "broker_ts"
    )


def read_index_documents(spark: SparkSession, base: str) -> DataFrame:
    """The export of the search index of scored messages (``indexed_docs``)."""
    return read_table(spark, base, "indexed_docs").select(
        "doc_id", "platform", "userId", "message", "groupId", "positivity", "negativity", "timestamp"
    )


def read_lexicon_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_lexicon").select("token", "valence")


def read_rules_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon_rules").select("phrase", "kind", "valence")
