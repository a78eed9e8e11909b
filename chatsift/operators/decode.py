"""Raw topic records to chat messages: payload extraction, archive de-duplication,
decoding, quarantine of malformed payloads, and the fixed message shape."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.functions.payload import BLANK, DECODED, REJECTED, parse_payload, payload_state
from chatsift.schemas import MESSAGE_FIELDS, RECORD_KEY
from chatsift.session import written


def extract_payload(records: DataFrame) -> DataFrame:
    """Only the record value, as text: one row per record, repeats kept."""
    return records.select(F.col("payload").cast("string").alias("value"))


def dedupe_feed_records(records: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); copies of a record are identical.

    Repeats are rare, so payloads are not shuffled: a first pass over the key columns
    finds the repeated keys and the place of one copy of each, and the second pass drops the
    other copies. Records that do not come from files have no place and are
    de-duplicated by a shuffle. Producer retries (same payload, new offset) are kept.
    """
    try:
        placed = records.withColumn("_place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return records.dropDuplicates(RECORD_KEY)
    copies = placed.groupBy(*RECORD_KEY).agg(F.count("*").alias("_copies"), F.min("_place").alias("_kept"))
    repeated = written(records.sparkSession, copies.where("_copies > 1").drop("_copies"), "repeats")
    return placed.join(repeated, RECORD_KEY, "left").where("_kept is null or _kept = _place").select(*records.columns)


def classify_records(records: DataFrame) -> DataFrame:
    """Adds ``messages`` (parsed payload) and ``payload_state`` to each record."""
    parsed = records.withColumn("messages", parse_payload(F.col("payload")))
    return parsed.withColumn("payload_state", payload_state(F.col("payload"), F.col("messages")))


def explode_messages(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message of decoded records: the key columns, ``item``, ``keep``
    columns, then the four message fields."""
    keep = [c for c in (keep or []) if c not in RECORD_KEY]
    # Not a filter, as Spark would parse the payloads once more to test it first.
    decoded = F.when(F.col("payload_state") == DECODED, F.col("messages"))
    exploded = classified.select(*RECORD_KEY, *keep, F.posexplode(decoded).alias("item", "m"))
    return exploded.select(*RECORD_KEY, F.col("item").cast("int").alias("item"), *keep, *[
        F.col("m")[f].alias(f) for f in MESSAGE_FIELDS
    ])


def decode_json_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Chat messages of each record: key, ``item``, ``broker_ts`` and the four fields.

    ``records`` must already hold one row per record key (see
    ``dedupe_feed_records``).
    """
    keep = ["broker_ts"] + [c for c in (keep or []) if c != "broker_ts"]
    return explode_messages(classify_records(records), keep)


def rejected_payloads(classified: DataFrame) -> DataFrame:
    """Records quarantined because their payload is not blank yet not decodable."""
    return classified.where(F.col("payload_state") == REJECTED).select(
        *RECORD_KEY, "record_key", "broker_ts", F.col("payload").alias("rejected_payload")
    )


def reject_malformed_payloads(records: DataFrame) -> DataFrame:
    return rejected_payloads(classify_records(records))


def conform_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The fixed message shape: platform, userId, message, groupId as text, in order,
    after the message key and any ``keep`` columns; all other fields dropped."""
    lead = [c for c in ["kafka_partition", "kafka_offset", "item"] if c in messages.columns]
    keep = [c for c in (keep or []) if c not in lead]
    return messages.select(*lead, *keep, *[F.col(f).cast("string").alias(f) for f in MESSAGE_FIELDS])


def infer_payload_schema(records: DataFrame) -> DataFrame:
    """Infers the message schema from the payloads themselves (a full pass).

    Returns one row per top-level field of the messages with the type that fits all
    its values (VARIANT if none does). Inference over the data is what a declared schema avoids: one
    record's shape can change the type of a field for the whole batch.
    """
    value = F.try_parse_json("payload")
    whole = records.select(value.alias("v")).where("schema_of_variant(v) like 'OBJECT%' or schema_of_variant(v) like 'ARRAY<OBJECT%'")
    items = whole.select(F.explode(F.coalesce(F.try_variant_get("v", "$", "array<variant>"), F.array("v"))).alias("m"))
    fields = items.select(F.explode(F.try_variant_get("m", "$", "map<string,variant>")).alias("field", "value"))
    return fields.groupBy("field").agg(F.schema_of_variant_agg("value").alias("data_type")).withColumn("nullable", F.lit(True))
