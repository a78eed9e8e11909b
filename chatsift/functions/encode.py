"""Wire formats: scored messages as search-index JSON, actions as topic JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsift.schemas import MESSAGE_FIELDS

# UTC instant with milliseconds, e.g. 2024-01-01T00:00:15.123Z
INDEX_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def scored_json(
    platform: Column, user_id: Column, message: Column, group_id: Column,
    positivity: Column, negativity: Column, timestamp: Column,
) -> Column:
    """The search-index document: seven keys in order, null values left out,
    FLOAT scores in their shortest decimal form, time in UTC milliseconds."""
    doc = F.struct(
        platform.alias("platform"),
        user_id.alias("userId"),
        message.alias("message"),
        group_id.alias("groupId"),
        positivity.cast("float").alias("positivity"),
        negativity.cast("float").alias("negativity"),
        timestamp.alias("timestamp"),
    )
    return F.to_json(doc, {"timestampFormat": INDEX_TIME_FORMAT, "timeZone": "UTC", "ignoreNullFields": "true"})


def scored_json_of_row() -> Column:
    """``scored_json`` over columns named as in the message shape."""
    return scored_json(*[F.col(c) for c in MESSAGE_FIELDS], F.col("positivity"), F.col("negativity"), F.col("timestamp"))


def action_json(platform: Column, user_id: Column, message: Column, group_id: Column) -> Column:
    """The action record: four keys in order, null values written as null."""
    doc = F.struct(platform.alias("platform"), user_id.alias("userId"), message.alias("message"), group_id.alias("groupId"))
    return F.to_json(doc, {"ignoreNullFields": "false"})


def action_json_of_row() -> Column:
    return action_json(*[F.col(c) for c in MESSAGE_FIELDS])
