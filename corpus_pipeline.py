"""Turns raw documents into training sequences: filter by quality, drop near copies and benchmark texts, pack.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept. Texts of any length are read whole, a null text counts as one without words, repeated rows are rows of their own unless the stage
says otherwise, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.llm import decontamination, packing, quality, simhash
from chatsift.llm.jobs import GOOD_SCORE, HELD_OUT
from chatsift.session import written
from chatsift.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are scored like others."""
    model = quality.learn_quality(docs, read_table(spark, base, "labels").where(f"not ({HELD_OUT})"))
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; exactly one row, also among equal and null ids."""
    rows = written(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicate_groups(rows, "_row").select("_row", "component_id")
    grouped = written(spark, groups.join(rows.select("_row", "doc_id"), "_row"), "copies")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    others = grouped.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth; texts without words stay."""
    found = decontamination.find_passages(docs, read_table(spark, base, "benchmark"))
    return found.where(~decontamination.is_contaminated()).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of 2,048 tokens, with the sources in steady proportions; a text without words is its end token alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents table in ``base``; each stage's result is written and read again."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, base), name)
    return docs
