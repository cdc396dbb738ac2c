"""Delays of posts and the times they carry, on made-up records."""

import datetime as dt
from collections import defaultdict

import pytest

from tidings.functions.times import written_millis
from tidings.plans.delays import feed_delay


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_written_times(spark, half_hour_zone):
    times = {
        "Sat Feb 21 19:04:35 +0000 2026": 1771700675000,
        "2026-02-21T19:04:35.123Z": 1771700675123,
        "2026-02-21 19:04:35": 1771700675000,
        "1771700675123": 1771700675123,
        "-5": -5,
        "1969-12-31T23:59:59.999Z": -1,
    }
    odd = ["", " ", "5 ", "5\n", "+5", "1.5", "2026-02-30 00:00:00", "2026-02-21", "2026-02-21 25:00:00", "Sat Xyz 21 19:04:35 +0000 2026",
           "Sat Feb 21 19:04:35 +0530 2026", "2026-02-21T19:04:35Z", "99999999999999999999", "yesterday", None]
    rows = spark.createDataFrame([(t,) for t in [*times, *odd]], "text string").select("text", written_millis("text").alias("ms")).collect()
    assert {r.text: r.ms for r in rows} == times | dict.fromkeys(odd)


@pytest.mark.parametrize("span", [1, 60_000])
def test_percentiles(spark, half_hour_zone, span):
    start = dt.datetime(2026, 2, 1, 20, tzinfo=dt.timezone.utc)
    delays = [-70_001, -1, 0, 0, 0, 5, 59_999, 60_000, 60_001, 10**9]
    rows = [(topic, start, str(int(start.timestamp()) * 1000 - d)) for topic, upto in (("A", 10), ("B", 1), ("C", 7)) for d in delays[:upto]]
    rows += [("A", start, None), ("A", start, "soon"), ("D", start, None), ("A", start, str(-(2**63)))]
    want = defaultdict(list)
    for topic, _, text in rows:
        known = text and text.lstrip("-").isdigit() and int(text) > 0
        want[topic].append(int(start.timestamp()) * 1000 - int(text) if known else None)

    def summary(values):
        known = sorted(v for v in values if v is not None)
        at = lambda share: next((v for k, v in enumerate(known, 1) if 100 * k >= share * len(known)), None)
        return len(values), len(values) - len(known), at(50), at(95)

    posts = spark.createDataFrame(rows, "topic string, timestamp timestamp, created_at string")
    got = {r.topic: tuple(r)[1:] for r in feed_delay(posts, span).collect()}
    assert got == {topic: (start.date(), *summary(values)) for topic, values in want.items()}
