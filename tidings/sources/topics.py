"""The topic source: raw records of the subscribed topics.

Live data comes from Kafka (one source subscribed to all topics, so one query
serves them all); a replayed export of the same columns comes from files.
Either way the result has the fixed topic-record columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidings.operators.records import subscribed
from tidings.schema import ENVELOPE_COLUMNS, SUBSCRIBED_TOPICS


def kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster. Needs the Kafka connector on
    the classpath. Progress is kept by the query's checkpoint, so
    ``starting_offsets`` only applies to a query's first run."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*ENVELOPE_COLUMNS)


def topic_source(records: DataFrame, topics: Iterable[str] = SUBSCRIBED_TOPICS) -> DataFrame:
    """Raw records of the subscribed topics, all seven columns, repeats kept."""
    return subscribed(records, topics).select(*ENVELOPE_COLUMNS)
