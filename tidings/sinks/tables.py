"""Writing tables partitioned by topic.

Streams use Spark's file sink, which commits each micro-batch to a metadata
log in the output folder: a batch replayed after a failure is not written
twice, and batch readers see committed files only. Batch jobs write into a
fresh folder and never replace an existing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidings.session import use_disk_state
from tidings.sinks.versions import folder_exists


def files_per_topic(df: DataFrame, files: int, topics: int, salt_columns=("partition", "offset")) -> DataFrame:
    """Regroup rows so each micro-batch writes about ``files`` files per topic.

    Rows are hash-partitioned on (topic, salt) with ``files`` salt values per
    topic, so a topic holding most of a batch is still written by ``files``
    tasks rather than one. Costs one exchange of the batch (not of any state).
    """
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(files))
    return df.repartition(files * topics, "topic", salt)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: str | None = "topic",
    fmt: str = "parquet",
    rebalance: bool = False,
) -> str:
    """Write ``df`` to a new folder ``path``, one subfolder per ``partition_by`` value.

    Each task writes one file per topic it holds. ``rebalance`` adds one
    exchange so that adaptive execution groups rows by topic into tasks of its
    advisory size, splitting a large topic over many tasks: fewer, evenly sized
    files, never a write limited to one task per topic.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", partition_by)
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(path)
    return path


def stream_writer(
    df: DataFrame,
    checkpoint: str,
    partition_by: str | None = "topic",
    trigger: str | None = None,
    fmt: str = "parquet",
    query_name: str | None = None,
) -> DataStreamWriter:
    """A checkpointed append writer. ``trigger`` is ``"available_now"`` (process
    what exists, then stop), an interval such as ``"30 seconds"``, or None for
    Spark's default of starting each batch when the previous one ends."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def refuse_new_checkpoint(spark: SparkSession, written: str, output: str, checkpoint: str) -> None:
    """Raise if ``written`` shows that ``output`` belongs to another checkpoint.

    What is written is known by batch number only. A new checkpoint numbers its
    batches from 0 again, so what it reads would pass for written.
    """
    if folder_exists(spark, written) and not folder_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{output} was written under another checkpoint; go on with that one or give the new one a folder of its own"
        )


def start_files(
    df: DataFrame, checkpoint: str, partition_by: str | None, trigger: str | None, output: str
) -> StreamingQuery:
    """Start ``stream_writer`` into the folder ``output``, which no other checkpoint may have written to."""
    spark = df.sparkSession
    refuse_new_checkpoint(spark, f"{output}/_spark_metadata", output, checkpoint)
    use_disk_state(spark)
    return stream_writer(df, checkpoint, partition_by, trigger).start(output)
