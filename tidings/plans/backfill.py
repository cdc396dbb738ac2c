"""Loading historical topic records into a post table without streaming state.

``start_ingest`` remembers every identity in its state store, which for a long
history grows as large as the identity set. Here a record is new if the table
doesn't hold its identity yet: ``store_new_posts`` looks that up for one
micro-batch of a stream, and ``backfill`` loads a whole history in one batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.operators.records import ingest_records, subscribed
from tidings.schema import IDENTITY, POST_TABLE_SCHEMA, SUBSCRIBED_TOPICS
from tidings.sinks import versions
from tidings.sinks.tables import files_per_topic, write_partitioned


def backfill(records: DataFrame, output: str, topics: Iterable[str] = SUBSCRIBED_TOPICS,
             raw_payload: bool = False) -> str:
    """Write one row per identity of the subscribed topics to the new folder ``output``."""
    posts = ingest_records(records, topics, raw_payload)
    return write_partitioned(posts, output, "topic", rebalance=True)


def read_backfill(
    spark: SparkSession, output: str, schema: StructType = POST_TABLE_SCHEMA, before: int | None = None
) -> DataFrame:
    """The posts that ``store_new_posts`` has written to ``output``, optionally of the batches before one."""
    written = versions.complete_versions(spark, output)
    paths = [path for number, path in written.items() if before is None or number < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", output).parquet(*paths).select(*schema.names)


def store_new_posts(
    batch: DataFrame,
    output: str,
    number: int,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    raw_payload: bool = False,
    files: int = 1,
) -> None:
    """Write the posts of a micro-batch that no earlier one has stored, partitioned by topic.

    A batch that is written already adds nothing. Of the stored posts only the
    identities are read, in the partitions and ranges of offsets that the batch has.
    """
    spark, topics = batch.sparkSession, tuple(topics)
    if versions.version_complete(spark, output, number):
        return
    posts = ingest_records(batch, topics, raw_payload)
    if number > 0:
        # One row for each partition of a subscribed topic; each has offsets of its own.
        ranges = subscribed(batch, topics).groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        near = [
            (F.col("topic") == r.topic) & (F.col("partition") == r.partition) & F.col("offset").between(r.low, r.high)
            for r in ranges.collect()
        ]
        stored = read_backfill(spark, output, before=number).where(reduce(or_, near, F.lit(False)))
        posts = posts.join(stored.select(*IDENTITY), list(IDENTITY), "left_anti")
    write_partitioned(files_per_topic(posts, files, len(topics)), versions.new_attempt(output, number))
