"""Live topic-log reads from Kafka with explicit partition assignment."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def kafka_options(
    bootstrap: str, topics: list[str], starts: dict[str, dict[int, int]] | None
) -> dict[str, str]:
    """Kafka source options: the given partitions from the given offsets, else all topics from the earliest.

    Topics in ``starts`` that are not in ``topics`` are ignored.
    """
    if starts is None:
        return {
            "kafka.bootstrap.servers": bootstrap,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
        }
    chosen = {t: parts for t, parts in starts.items() if t in topics}
    return {
        "kafka.bootstrap.servers": bootstrap,
        "assign": json.dumps({t: sorted(parts) for t, parts in chosen.items()}),
        "startingOffsets": json.dumps({t: {str(p): o for p, o in parts.items()} for t, parts in chosen.items()}),
    }


def kafka_stream(
    spark: SparkSession, bootstrap: str, topics: list[str], starts: dict[str, dict[int, int]] | None
) -> DataFrame:
    """A Kafka stream with the topic-log columns: key, value, topic, partition, offset, timestamp."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap, topics, starts).items():
        reader = reader.option(k, v)
    return reader.load()
