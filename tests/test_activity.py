"""Topic activity against DuckDB over the same tables, and trending words against plain Python."""

from collections import Counter, defaultdict

import duckdb
import pytest

from tidings import jobs
from tidings.plans import activity_sql
from tidings.plans.activity import trending_words


def rows(values):
    return sorted((tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in r) for r in values), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.hourly_topic_activity, activity_sql.HOURLY_ACTIVITY_SQL),
        (jobs.track_user_profiles, activity_sql.USER_PROFILES_SQL),
        (jobs.author_sessions, activity_sql.AUTHOR_SESSIONS_SQL),
        (jobs.find_lost_records, activity_sql.LOST_RECORDS_SQL),
        (jobs.feed_delay, activity_sql.FEED_DELAY_SQL),
        (jobs.related_tickers, activity_sql.RELATED_TICKERS_SQL),
        (jobs.reconcile_posts_store, activity_sql.RECONCILE_STORE_SQL),
    ],
)
def test_job_matches_sql(spark, tables, job, sql, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("envelopes", "stored_posts"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables}/{folder}/{table}.parquet'")
    got, want = job(spark, f"{tables}/{folder}"), con.execute(sql)
    assert got.columns == [c[0] for c in want.description]
    assert rows(got.collect()) == rows(want.fetchall())


def test_trending_words(spark):
    posts = [("Trend", f"2026-02-0{1 + k % 2} 10:00:00", " ".join(f"w{j}" for j in range(k % 14)) + " w0") for k in range(60)]
    posts += [("Trend", "2026-02-01 00:00:00", None), ("Quiet", "2026-02-01 00:00:00", "")]
    table = spark.createDataFrame(posts, "topic string, timestamp string, text string").selectExpr(
        "topic", "cast(timestamp as timestamp) timestamp", "text"
    )
    counts = defaultdict(Counter)
    for topic, time, text in posts:
        counts[topic, time[:10]].update(set((text or "").split()))
    want = [
        (topic, day, rank, word, n)
        for (topic, day), words in counts.items()
        for rank, (word, n) in enumerate(sorted(words.items(), key=lambda w: (-w[1], w[0]))[:10], 1)
    ]
    got = [(r.topic, str(r.day), r.rank, r.word, r.posts) for r in trending_words(table).collect()]
    assert sorted(got) == sorted(want)


def test_no_trending_word_is_a_stop_word(spark, tables):
    folder = f"{tables}/sf0.001"
    found = jobs.trending_words(spark, folder)
    assert found.count() > 0
    stop = spark.read.parquet(f"{folder}/stop_words.parquet")
    assert found.join(stop, "word").count() == 0
