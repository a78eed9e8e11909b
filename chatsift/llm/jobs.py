"""Ready-made jobs over a folder of corpus tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsift.llm import (
    decontamination, filter_audit, hard_negatives, html_text, licences, packing, quality, resharding, simhash, text_rules, url_filters, vector_search, warc,
)
from chatsift.sources.tables import read_table, table_path

SHARDS = 8
GOOD_SCORE = 0.3
# Labels of these documents are never learned from; they measure the classifier.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
URL_POLICY = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def reshard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which shard and slot holds each document once shard sizes are evened out?"""
    docs = resharding.reshard_table(spark, table_path(base, "documents"), SHARDS)
    return docs.select(
        "doc_id", resharding.text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are nearly the same text?"""
    return simhash.near_duplicate_groups(read_table(spark, base, "documents"))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items?"""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def score_text_quality(spark: SparkSession, base: str) -> DataFrame:
    """How good is each document's text? Learned without the fifth of labels held out for measuring."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = quality.learn_quality(docs, labels.where(f"not ({HELD_OUT})"))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def scan_licences(spark: SparkSession, base: str) -> DataFrame:
    """Which licences does each document state?"""
    return licences.find_licences(read_table(spark, base, "documents").select("doc_id", "source", "text")).drop("text")


def search_nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of each query vector (ids divisible by 100)."""
    return vector_search.nearest_by_product(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def pack_training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where in the training sequences does each piece of each document lie?"""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.ids_checksum(packing.pack_documents(read_table(spark, base, "documents"), tokenizer))


def archive_and_read_pages(spark: SparkSession, base: str) -> DataFrame:
    """What do the WARC archives hold for each page?"""
    return warc.archive_pages(read_table(spark, base, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judge_page_urls(spark: SparkSession, base: str) -> DataFrame:
    """May each page be used, by its address and that of its aliases?"""
    return url_filters.judge_urls(read_table(spark, base, "pages"), URL_POLICY).select("page_id", "host", "path", "rule", "verdict")


def extract_page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each page."""
    return html_text.extract_main_text(read_table(spark, base, "pages")).select("page_id", "url", "text", "n_chars")


def audit_text_filters(spark: SparkSession, base: str) -> DataFrame:
    """What does each text filter remove in each source, whatever the order of the filters?"""
    return filter_audit.audit_filters(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def judge_document_texts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents read like texts of their language?"""
    return text_rules.judge_texts(read_table(spark, base, "documents"))


def mine_embedding_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Which vectors of other labels are hard to tell from each anchor's positives (ids divisible by 50)?"""
    mislabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base, "embeddings").withColumn("label", mislabelled)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
