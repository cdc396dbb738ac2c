"""New and lost offsets against plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tidings.operators import offsets as O
from tidings.schema import ENVELOPE_SCHEMA, SUBSCRIBED_TOPICS


def test_merged_ranges():
    rng = random.Random(1)
    for _ in range(200):
        seen, ranges = set(), np.zeros((0, 2), np.int64)
        for _ in range(4):
            new = rng.sample(range(40), rng.randrange(12))
            ranges = O.merged_ranges(ranges, np.array(new, np.int64))
            seen |= set(new)
            assert {k for low, high in ranges for k in range(low, high + 1)} == seen
            assert all(b[0] > a[1] + 1 for a, b in zip(ranges, ranges[1:]))


def lost_by_hand(rows):
    found = []
    partitions = defaultdict(dict)
    for topic, partition, offset, time in rows:
        partitions[topic, partition][offset] = time
    for (topic, partition), times in partitions.items():
        known = sorted(times)
        for a, b in zip(known, known[1:]):
            if b > a + 1:
                found.append((topic, partition, a + 1, b - 1, b - a - 1, times[a], times[b]))
    return sorted(found)


@pytest.mark.parametrize("bucket", [O.BUCKET, 3])
def test_lost_ranges(spark, tables, monkeypatch, bucket):
    monkeypatch.setattr(O, "BUCKET", bucket)
    for folder in ("sf0.001", "odd"):
        records = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/{folder}/envelopes.parquet")
        records = records.where(records.topic.isin(list(SUBSCRIBED_TOPICS)))
        want = lost_by_hand(map(tuple, records.select("topic", "partition", "offset", "timestamp").collect()))
        found = O.lost_ranges(records)
        assert sorted(map(tuple, found.collect())) == want and want
    assert O.lost_ranges(records.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [O.BUCKET, 4])
def test_stream_delivers_each_record_once(spark, scratch, monkeypatch, bucket):
    import datetime as dt

    monkeypatch.setattr(O, "BUCKET", bucket)
    rng = random.Random(2)
    want = set()
    for batch in range(3):  # overlapping and repeated offsets, made up for the test
        offsets = rng.choices(range(60), k=50)
        rows = [(None, bytearray(b"x%d" % k), "Trend", k % 2, k, dt.datetime(9000, 1, 1) if k == 5 else dt.datetime(1969, 1, 1), 0) for k in offsets]
        want |= {(r[3], r[4]) for r in rows}
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/in")
        query = O.first_deliveries(stream).writeStream.option("checkpointLocation", f"{scratch}/ck")
        query.trigger(availableNow=True).format("parquet").start(f"{scratch}/out").awaitTermination()
        got = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/out").collect()
        assert sorted((r.partition, r.offset) for r in got) == sorted(want)
        assert all(r.value == b"x%d" % r.offset and r.timestamp.year in (1969, 9000) for r in got)
