"""Where outputs go: a Kafka topic, a search index, or a folder standing in for one.

Network connectors need their connector packages on the cluster's classpath.
The folder stand-ins keep one sub-folder per batch and replace it when that
batch is written again, so reruns are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index reached through its Spark connector."""

    nodes: str
    index: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Folder:
    """A folder of text files standing in for a topic or an index."""

    path: str
    name: str = "chat"
