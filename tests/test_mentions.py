"""Mentions with profiles against a plain search."""

import re

import pytest

from tidings.operators.records import ingest_records
from tidings.plans.mentions import mentions_with_profiles
from tidings.schema import ENVELOPE_SCHEMA


def by_hand(posts):
    place = lambda r: (r.timestamp, r.topic, r.partition, r.offset)
    records = {}
    for r in sorted(posts, key=place):
        records.setdefault(r.user_screen_name, []).append(r)
    for r in posts:
        for account in set(re.findall(r"(?<!\w)@(\w+)", r.text or "")):
            known = [p for p in records.get(account, []) if p.timestamp <= r.timestamp]
            profile = (known[-1].user_name, known[-1].user_followers_count, known[-1].timestamp) if known else (None, None, None)
            yield (r.topic, r.partition, r.offset, account, r.user_screen_name, r.timestamp, *profile)


@pytest.mark.parametrize("span", [3600, 10**9])
def test_mentions_of_posts(spark, tables, span):
    for folder in ("sf0.001", "odd"):
        posts = ingest_records(spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/{folder}/envelopes.parquet"))
        got, want = mentions_with_profiles(posts, span).collect(), list(by_hand(posts.collect()))
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
        assert any(row.profile_at for row in got)


def test_ties_and_nulls(spark):
    import datetime as dt

    time = [dt.datetime(1969, 12, 31, 23), dt.datetime(1970, 1, 1, 5)]
    rows = [("A", 0, 1, "ann", "old", 1, "@ann @ann @bob", time[0]), ("A", 1, 0, "ann", None, None, None, time[0]),
            ("B", 0, 0, None, "x", 5, "@ann", time[1]), ("B", 0, 1, "bob", "y", 6, "mail@ann", time[1]), ("A", 0, 2, "cy", "z", 7, "@bob", time[1])]
    schema = "topic string, partition int, offset long, user_screen_name string, user_name string, user_followers_count int, text string, timestamp timestamp"
    posts = spark.createDataFrame(rows, schema)
    assert sorted(map(repr, map(tuple, mentions_with_profiles(posts).collect()))) == sorted(map(repr, by_hand(posts.collect())))
