"""chatsift: chat sentiment scoring and moderation on Apache Spark.

The library reads raw chat-message records (from a Kafka topic or an archived
table of it), decodes their JSON payloads, scores every message with a
lexicon-based sentiment method written entirely as Spark column expressions,
averages the scores per user within short arrival batches, emits ``ban``
actions for users who are negative on balance, and publishes every scored
message to a search index.

Every transformation is a pure ``DataFrame -> DataFrame`` function, so the same
code serves batch replay of a stored archive and Structured Streaming.
"""

__version__ = "0.1.0"
