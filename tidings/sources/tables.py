"""Batch and streaming readers for the tables the jobs consume.

A table is addressed as ``{root}/{name}.parquet``, which may be one Parquet
file or a folder of part files. Streams read a folder, so a single-file table
is streamed through its parent folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidings.schema import ENVELOPE_SCHEMA, STORE_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _is_folder(spark: SparkSession, path: str) -> bool:
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(hadoop_path).isDirectory()
    except Exception:
        # Without a JVM handle, a name ending in ".parquet" is taken as one file
        # unless the local file system says otherwise.
        import os

        local = path[len("file:"):] if path.startswith("file:") else path
        return os.path.isdir(local) or not path.endswith(".parquet")


def table_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Size of a table's files, as the file system reports it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A table as a file stream with a fixed schema (no inference). Micro-batches
    can be bounded by file count or by input bytes."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if _is_folder(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


def read_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "envelopes", ENVELOPE_SCHEMA)


def stream_envelopes(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    return stream_table(spark, root, "envelopes", ENVELOPE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_posts", STORE_SCHEMA)


def stream_store(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    return stream_table(spark, root, "stored_posts", STORE_SCHEMA, max_files_per_trigger, max_bytes_per_trigger)
