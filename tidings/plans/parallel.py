"""Spreading CPU-heavy row work over all cores.

Text cleaning costs CPU per row but needs no shuffle. A large input arrives in
many file splits and keeps every core busy as it is; a small one (one Parquet
row group) may arrive as a single split. ``spread`` redistributes only in that
case, so the extra exchange is bounded by a small input and never added to a
large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # No RDD view of the plan (e.g. a remote session): leave it as it is.
        return df
    if splits >= cores:
        return df
    return df.repartition(cores)
