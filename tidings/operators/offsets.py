"""What the offsets of topic records tell: which are new, and which were lost.

Offsets count up by one within a topic and partition. Both jobs work on buckets
of consecutive offsets, so the records of a busy partition are spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.schema import IDENTITY

BUCKET = 1 << 16  # offsets


def _bucket() -> Column:
    return F.floor(F.col("offset") / BUCKET)


def merged_ranges(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted (first, last) ranges that cover ``ranges`` and ``offsets``; neighbours are joined."""
    every = np.vstack([ranges, np.column_stack([offsets, offsets])])
    every = every[np.argsort(every[:, 0], kind="stable")]
    reach = np.maximum.accumulate(every[:, 1])
    starts = np.flatnonzero(np.r_[True, every[1:, 0] > reach[:-1] + 1][: len(every)])
    return np.column_stack([every[starts, 0], reach[np.r_[starts[1:], len(every)] - 1]]) if len(every) else every


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream without those that it delivered before, in this micro-batch or an earlier one.

    The state holds ranges of seen offsets: one entry for each bucket, however
    many records it covers. Only gaps add to it.
    """
    # Whole numbers pass through pandas exactly, also times far from today.
    times = [f.name for f in records.schema if f.dataType.typeName() == "timestamp"]
    plain = records.withColumns({name: F.unix_micros(name) for name in times}).withColumn("_bucket", _bucket())
    columns = [c for c in plain.columns if c != "_bucket"]

    def unseen(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 2)
        for frame in frames:
            offsets = frame["offset"].to_numpy()
            place = np.searchsorted(seen[:, 0], offsets, "right") - 1
            old = (place >= 0) & (offsets <= np.r_[seen[:, 1], -1][place]) if len(seen) else np.zeros(len(frame), bool)
            fresh = ~old & ~frame["offset"].duplicated().to_numpy()
            seen = merged_ranges(seen, offsets[fresh])
            yield frame.loc[fresh, columns]
        state.update((seen.ravel().tolist(),))

    kept = plain.groupBy("topic", "partition", "_bucket").applyInPandasWithState(
        unseen, plain.drop("_bucket").schema, "seen array<long>", "append", "NoTimeout"
    )
    return kept.withColumns({name: F.timestamp_micros(name) for name in times})


def lost_ranges(records: DataFrame) -> DataFrame:
    """Every longest range of offsets that no record has, between the first and last one of its partition.

    (topic, partition, first_offset, last_offset, records, since, until); the last
    two are the times of the records right before and after the range. Repeated
    records count once.
    """
    place = [F.col("offset"), F.col("timestamp")]
    present = records.select(*IDENTITY, "timestamp").dropDuplicates(list(IDENTITY)).withColumn("bucket", _bucket())
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset")
    paired = present.select("*", F.lead(F.struct(*place)).over(inside).alias("next"))

    # The last record of a bucket is followed by the first of the next bucket that has any.
    ends = present.groupBy("topic", "partition", "bucket").agg(
        F.min(F.struct(*place)).alias("first"), F.max(F.struct(*place)).alias("last")
    )
    along = Window.partitionBy("topic", "partition").orderBy("bucket")
    between = ends.select("topic", "partition", F.col("last.*"), F.lead("first").over(along).alias("next"))
    pairs = paired.select("topic", "partition", *place, "next").unionByName(between)
    return pairs.where(F.col("next.offset") > F.col("offset") + 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("first_offset"),
        (F.col("next.offset") - 1).alias("last_offset"),
        (F.col("next.offset") - F.col("offset") - 1).alias("records"),
        F.col("timestamp").alias("since"),
        F.col("next.timestamp").alias("until"),
    )
