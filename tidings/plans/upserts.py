"""Post-store upserts that cost one micro-batch, not one store, per batch.

Each micro-batch is written once as an immutable change set: its records,
parsed, under ``{root}/changes/<source>/v=<batch id>``, where the source stands
for the stream's checkpoint. Copies of a record are kept there, as reading has to
compare the records of all change sets anyway. The store
is read as the last compacted base with the newer change sets applied
(merge on read): per identity the latest change wins, and ``merge_into_store``
gives it the smallest doc_id the base had for that identity, or a new one.
``compact_store`` writes that result as a new base, recording the last batch it
includes, so reads stay bounded.

A base is divided by topic and range of offsets. Changes come mostly at the end
of a partition, so a compaction rewrites the few ranges that have any, and a
list says where each of the others was written before.
"""

from __future__ import annotations

import hashlib
import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidings.operators.records import ingest_records
from tidings.plans.store import merge_into_store
from tidings.schema import IDENTITY, POST_TABLE_COLUMNS, POST_TABLE_SCHEMA, STORE_COLUMNS, STORE_SCHEMA, SUBSCRIBED_TOPICS
from tidings.sinks import versions

_WRITTEN = "_written"
_CHANGE_SCHEMA = StructType([*POST_TABLE_SCHEMA.fields, StructField(_WRITTEN, LongType())])
# What a compacted base includes: the last batch of each source.
_INCLUDED_SCHEMA = "source string, batch long"
# Where each part of a base lies.
_PARTS_SCHEMA = "topic string, range string, path string"
RANGE = 1 << 20  # offsets


def _changes_root(root: str, source: str = "") -> str:
    return f"{root.rstrip('/')}/changes/{source}".rstrip("/")


def _bases_root(root: str) -> str:
    return f"{root.rstrip('/')}/base"


def _included_root(root: str) -> str:
    return f"{root.rstrip('/')}/included"


def _parts_root(root: str) -> str:
    return f"{root.rstrip('/')}/parts"


def _with_range(rows: DataFrame) -> DataFrame:
    """Documents without an identity share a range of their own, which never changes."""
    named = F.concat_ws("-", F.col("partition"), F.floor(F.col("offset") / RANGE))
    return rows.withColumn("range", F.when(F.col("partition").isNotNull() & F.col("offset").isNotNull(), named).otherwise("none"))


def source_name(source: str) -> str:
    """The folder name that stands for a source, such as a checkpoint's path."""
    return "source-" + hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]


def write_change_set(batch: DataFrame, root: str, batch_id: int, topics=SUBSCRIBED_TOPICS, source: str = "") -> None:
    """Record one micro-batch's records, unless that batch of that source is already recorded.

    Every checkpoint numbers its batches from 0, so ``source`` tells them apart.
    """
    folder = _changes_root(root, source_name(source))
    if versions.version_complete(batch.sparkSession, folder, batch_id):
        return
    rows = ingest_records(batch, topics, dedupe=False).withColumn(_WRITTEN, F.lit(time.time_ns()).cast("long"))
    # Change sets stay unpartitioned (topic is a column) so that many of them
    # can be read together; the compacted base is partitioned by topic.
    rows.write.parquet(versions.new_attempt(folder, batch_id))


def _last_base(spark: SparkSession, root: str) -> tuple[int, dict[tuple[str, str], str], dict[str, int]]:
    """The latest base's number (-1: none), the path of each of its parts, and the last batch of each source in it."""
    written = versions.complete_versions(spark, _parts_root(root))
    if not written:
        return -1, {}, {}
    number = max(written)
    listed = versions.complete_versions(spark, _included_root(root), after=number - 1)[number]
    parts = {(r.topic, r.range): r.path for r in spark.read.schema(_PARTS_SCHEMA).parquet(written[number]).collect()}
    return number, parts, {r.source: r.batch for r in spark.read.schema(_INCLUDED_SCHEMA).parquet(listed).collect()}


def _read_parts(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).option("basePath", _bases_root(root)).parquet(*paths).select(*STORE_COLUMNS)


def _base(spark: SparkSession, root: str, number: int, paths: list[str], initial_store: str | None) -> DataFrame:
    if number < 0 and initial_store:
        return spark.read.schema(STORE_SCHEMA).parquet(initial_store).select(*STORE_COLUMNS)
    return _read_parts(spark, root, paths)


def _newer(spark: SparkSession, root: str, included: dict[str, int]) -> dict[str, dict[int, str]]:
    """Change sets that the base lacks, by source and batch."""
    found = {
        source: versions.complete_versions(spark, _changes_root(root, source), after=included.get(source, -1))
        for source in versions.subfolders(spark, _changes_root(root))
    }
    return {source: sets for source, sets in found.items() if sets}


def _changes(spark: SparkSession, newer: dict[str, dict[int, str]]) -> DataFrame:
    return spark.read.schema(_CHANGE_SCHEMA).parquet(*[path for sets in newer.values() for path in sets.values()])


def _changed_parts(changes: DataFrame, parts: dict[tuple[str, str], str]) -> list[str]:
    """Paths of the parts that have changes. Only if there are parts to choose from are the changes read."""
    if not parts:
        return []
    changed = {(r.topic, r.range) for r in _with_range(changes).select("topic", "range").distinct().collect()}
    return [path for part, path in parts.items() if part in changed]


def _latest(changes: DataFrame) -> DataFrame:
    """One row per identity, the last written."""
    content = [c for c in POST_TABLE_COLUMNS if c not in IDENTITY]
    latest = changes.groupBy(*IDENTITY).agg(F.max_by(F.struct(*content), F.col(_WRITTEN)).alias("c"))
    # The identity comes from the grouping, not from the struct: so a join on it
    # needs no second shuffle, and whoever wants identities only doesn't shuffle posts.
    return latest.select(*IDENTITY, "c.*").select(*POST_TABLE_COLUMNS)


def current_store(spark: SparkSession, root: str, initial_store: str | None = None) -> DataFrame:
    """The store with every recorded batch; of several changes to a record the last written wins."""
    number, parts, included = _last_base(spark, root)
    base = _base(spark, root, number, list(parts.values()), initial_store)
    newer = _newer(spark, root, included)
    return merge_into_store(base, _latest(_changes(spark, newer))) if newer else base


def compact_store(spark: SparkSession, root: str, initial_store: str | None = None) -> str | None:
    """Write the parts of the store that have changes anew; returns the folder of what the latest compaction wrote.

    The first compaction writes the whole store. Without newer change sets nothing
    is written; None if there was never anything. Read the result with ``current_store``.
    """
    number, parts, included = _last_base(spark, root)
    newer = _newer(spark, root, included)
    if not newer:
        return versions.complete_versions(spark, _bases_root(root), after=number - 1)[number] if number >= 0 else None
    changes = _changes(spark, newer)
    base = _base(spark, root, number, _changed_parts(changes, parts), initial_store)
    # The list of parts comes last: a base counts once it has that. An attempt that
    # failed before left other folders under this number, so the next is taken.
    tried = versions.complete_versions(spark, _included_root(root), after=number)
    number = max([number, *tried]) + 1
    included = included | {source: max(sets) for source, sets in newer.items()}
    spark.createDataFrame(sorted(included.items()), _INCLUDED_SCHEMA).write.parquet(
        versions.new_attempt(_included_root(root), number)
    )
    folder = versions.new_attempt(_bases_root(root), number)
    # Rows of one part meet in few tasks, so a part has few files.
    merged = _with_range(merge_into_store(base, _latest(changes))).hint("rebalance", "topic", "range")
    merged.write.partitionBy("topic", "range").parquet(folder)
    for topic in versions.subfolders(spark, folder):
        for name in versions.subfolders(spark, f"{folder}/{topic}"):
            part = tuple(unquote(n.partition("=")[2]) for n in (topic, name))
            parts[part] = f"{folder}/{topic}/{name}"
    spark.createDataFrame([(*part, path) for part, path in sorted(parts.items())], _PARTS_SCHEMA).write.parquet(
        versions.new_attempt(_parts_root(root), number)
    )
    return folder


def compacted_change_sets(spark: SparkSession, root: str) -> list[str]:
    """Change-set folders already included in the latest compacted base.

    Reads no longer need them, so an operator may archive or remove them; the
    library itself never deletes anything.
    """
    _, _, included = _last_base(spark, root)
    return [
        path.rsplit("/", 1)[0]
        for source, last in sorted(included.items())
        for number, path in sorted(versions.complete_versions(spark, _changes_root(root, source)).items())
        if number <= last
    ]
