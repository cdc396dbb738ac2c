"""Numbered, immutable folders written at most once.

Folder ``v=N`` holds one complete write for number ``N`` (a micro-batch id, or
the last batch a compacted store includes). Each attempt goes to its own
subfolder and is complete once Spark's ``_SUCCESS`` marker is there; the
writes are deterministic, so every complete attempt of one number holds the
same rows. A replayed batch finds its number complete and writes nothing, and
nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs(spark, path)
    return fs.exists(folder)


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root``; none if it doesn't exist."""
    fs, base = _fs(spark, root)
    return sorted(s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()) if fs.exists(base) else []


def complete_versions(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """Number -> path of one complete attempt, for every complete number above
    ``after``; folders up to it are not looked into."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return {}
    jvm = spark.sparkContext._jvm
    found: dict[int, str] = {}
    for version in fs.listStatus(base):
        name = version.getPath().getName()
        if not (version.isDirectory() and name.startswith("v=")):
            continue
        number = int(name[2:])
        if number <= after:
            continue
        for attempt in sorted(fs.listStatus(version.getPath()), key=lambda s: s.getPath().getName()):
            marker = jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")
            if attempt.isDirectory() and fs.exists(marker):
                found.setdefault(number, attempt.getPath().toString())
                break
    return found


def version_complete(spark: SparkSession, root: str, number: int) -> bool:
    """Whether number ``number`` has a complete attempt (looks at that folder only)."""
    fs, folder = _fs(spark, f"{root.rstrip('/')}/v={number}")
    if not fs.exists(folder):
        return False
    jvm = spark.sparkContext._jvm
    for attempt in fs.listStatus(folder):
        if attempt.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
            return True
    return False


def new_attempt(root: str, number: int) -> str:
    """A new folder for ``number``; named like a partition, so that partitioned
    attempts of several numbers can be read together."""
    return f"{root.rstrip('/')}/v={number}/attempt={uuid.uuid4().hex}"
