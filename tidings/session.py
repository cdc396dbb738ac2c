"""Session settings and shared folders for jobs.

Jobs that keep progress (stream checkpoints) or cut lineage write under the
folder the cluster names in ``spark.checkpoint.dir``. It is read from the
session; a job never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings for large runs. Adaptive execution re-plans joins and coalesces or
# splits shuffle partitions from runtime sizes (including skewed join keys);
# the RocksDB state store keeps streaming deduplication state off the JVM heap,
# with changelog checkpoints so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def sized_conf(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Shuffle and scan sizes for an input of ``input_bytes`` on ``cores`` cores.

    Scans read splits of ``target_partition_bytes``; shuffles start with enough
    partitions for that size (at least two per core) and adaptive execution
    coalesces them after measuring. A stateful stream keeps the partition count
    of its first run, so size it for the state it will hold, not one batch.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", app: str = "tidings", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state on disk unless the session names a state store itself."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(provider, None) is None:
        spark.conf.set(provider, RECOMMENDED_CONF[provider])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs keep checkpoints and outputs there, "
            "so set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidings/{job}-{uuid.uuid4().hex}"
