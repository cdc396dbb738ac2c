"""Summaries kept up to date by a stream: any split into batches gives the same table, in any time zone."""

import datetime as dt
import json

import pytest

from tidings import jobs
from tidings.operators.records import ingest_records
from tidings.plans import summaries as M
from tidings.plans.activity import trending_words
from tidings.schema import ENVELOPE_SCHEMA


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture()
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def made_up_records(spark, count=240):
    """Posts of four invented accounts, some minutes apart, out of order."""
    start = dt.datetime(1969, 12, 31, 20, 10, tzinfo=dt.timezone.utc)
    found = []
    for k in range(count):
        post = {"user_screen_name": [None, "ann", "bob", "cy"][k % 4], "user_followers_count": k, "favorite_count": k % 3, "text": f"w{k % 5}"}
        time = start + dt.timedelta(minutes=(k * 97) % 1000, microseconds=k)
        found.append((None, bytearray(json.dumps(post).encode()), ["Trend", "Financial"][k % 2], 0, k, time, 0))
    return spark.createDataFrame(found, ENVELOPE_SCHEMA)


@pytest.mark.parametrize("job, summary", [
    (jobs.hourly_topic_activity, M.HourlyActivity()),
    (jobs.track_user_profiles, M.UserProfiles()),
    (jobs.author_sessions, M.AuthorSessions()),
])
def test_batches_add_up(spark, scratch, monkeypatch, half_hour_zone, job, summary):
    monkeypatch.setattr(M, "_BATCHES_TO_MERGE", 2)
    records = made_up_records(spark)
    for batch in range(3):
        # Half of each file was delivered before.
        low = batch * 60
        records.where(f"offset >= {low} and offset < {low + 120}").write.mode("append").parquet(f"{scratch}/envelopes.parquet")
        found = job(spark, scratch, f"{scratch}/run")
        assert rows(found) == rows(summary.of(ingest_records(records.where(f"offset < {low + 120}"))))
    assert rows(job(spark, scratch, f"{scratch}/run")) == rows(found)


def test_hours_and_days_are_utc(spark, half_hour_zone):
    posts = ingest_records(made_up_records(spark))
    hours = [r.seconds for r in M.HourlyActivity().of(posts).selectExpr("unix_seconds(hour) seconds").collect()]
    assert hours and all(s % 3600 == 0 for s in hours) and min(hours) < 0
    days = {str(r.day) for r in trending_words(posts).select("day").collect()}
    assert days == {"1969-12-31", "1970-01-01"}
