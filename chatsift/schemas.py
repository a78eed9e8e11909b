"""Column names and Spark types shared by every job."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The four fields of a chat message, in the fixed order of the message shape.
MESSAGE_FIELDS = ["platform", "userId", "message", "groupId"]

# Fields that route an action back to its chat: the message shape minus the text.
ROUTING_FIELDS = ["platform", "userId", "groupId"]

# Identity of one stored topic record and of one message inside its payload.
RECORD_KEY = ["kafka_partition", "kafka_offset"]
MESSAGE_KEY = ["kafka_partition", "kafka_offset", "item"]

MESSAGE = StructType([StructField(name, StringType(), True) for name in MESSAGE_FIELDS])

# A payload holds one message object or an array of them. Parsing with an array
# schema accepts both forms; anything else parses to null.
PAYLOAD = ArrayType(MESSAGE, containsNull=True)

# Archived records of the message topic.
FEED_RECORD = StructType(
    [
        StructField("kafka_partition", IntegerType(), True),
        StructField("kafka_offset", LongType(), True),
        StructField("record_key", StringType(), True),
        StructField("payload", StringType(), True),
        StructField("broker_ts", TimestampType(), True),
    ]
)

__all__ = [
    "ArrayType",
    "FEED_RECORD",
    "MESSAGE",
    "MESSAGE_FIELDS",
    "MESSAGE_KEY",
    "PAYLOAD",
    "RECORD_KEY",
    "ROUTING_FIELDS",
]
