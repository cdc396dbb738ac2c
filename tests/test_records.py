"""Topic records: decoding, permissive parsing, identity, validation, documents."""

import json

from pyspark.sql import functions as F

from tidings.operators import records as R
from tidings.plans.store import dedupe_store, merge_into_store
from tidings.schema import ENVELOPE_SCHEMA, POST_FIELDS, STORE_SCHEMA

# A made-up post for the tests; the account names and text are invented.
BASE = {
    "created_at": "2024-01-01 09:30:00", "user_name": "User 8", "user_screen_name": "u8",
    "user_favourites_count": 24, "user_followers_count": 800, "user_friends_count": 56,
    "user_statuses_count": 88, "favorite_count": 6, "quote_count": 0, "reply_count": 1,
    "retweet_count": 2, "text": "RT @u9: btw the CEO isn’t selling $AAPL :) #stocks",
}


def envelopes(spark, payloads, topic="Trend"):
    import datetime as dt

    ts = dt.datetime(2026, 2, 1, 12, 0, 0)
    rows = [
        (None, None if p is None else bytearray(p if isinstance(p, bytes) else p.encode()), topic, 0, i, ts, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_decode_replaces_invalid_bytes(spark):
    df = envelopes(spark, [b"\xff\xfe{}", b"ok", b"", None])
    got = [r.value for r in R.decode_envelope(df).orderBy("offset").collect()]
    assert got == ["��{}", "ok", "", None]


def test_permissive_parse_cases(spark):
    # Made-up payloads, several deliberately malformed, one per parsing case.
    cases = [
        json.dumps({**BASE, "extra": {"x": 1}}),  # extra keys ignored
        json.dumps({"text": "only text"}),  # missing fields
        json.dumps({**BASE, "quote_count": "7"}),  # count as string
        json.dumps({**BASE, "quote_count": 1.5}),  # count as fraction
        json.dumps({**BASE, "quote_count": 3000000000}),  # beyond 32 bits
        json.dumps({**BASE, "user_name": {"k": 1}}),  # object in a string field
        json.dumps({**BASE, "text": None, "Text": "wrong case"}),
        "{bad", "null", "[{}]", "{}", "", None,
    ]
    rows = R.flatten_posts(R.parse_posts(envelopes(spark, cases))).orderBy("offset").collect()
    assert rows[0].quote_count == 0 and rows[0].text == BASE["text"]
    assert rows[1].text == "only text" and rows[1].user_name is None
    for i in (2, 3, 4):
        assert rows[i].quote_count is None and rows[i].reply_count == 1
    assert rows[5].user_name == '{"k":1}'
    assert rows[6].text is None
    for i in range(7, 13):
        assert all(rows[i][f] is None for f in POST_FIELDS)
    bad = R.quarantine(envelopes(spark, cases)).orderBy("offset").collect()
    assert [r.offset for r in bad] == [2, 3, 4, 7, 8, 9, 11, 12]


def test_ingest_dedupes_identity_and_filters_topics(spark):
    a = envelopes(spark, [json.dumps(BASE), json.dumps(BASE)], topic="Trend")
    dup = envelopes(spark, [json.dumps(BASE)], topic="Trend")
    other = envelopes(spark, [json.dumps(BASE)], topic="tweet.aapl")
    posts = R.ingest_records(a.unionByName(dup).unionByName(other))
    assert sorted((r.topic, r.offset) for r in posts.collect()) == [("Trend", 0), ("Trend", 1)]
    raw = R.ingest_records(envelopes(spark, ["{bad", json.dumps(BASE)]), raw_payload=True).orderBy("offset")
    assert [r.raw_value for r in raw.collect()] == ["{bad", None]


def test_documents_keep_nulls_and_round_trip(spark):
    import datetime as dt

    store = spark.createDataFrame(
        [("d1", "Trend", None, None, None, "n", "s", 1, 2, 3, 4, 5, 6, 7, 8, "t ☃ \"q\"", dt.datetime(2026, 2, 1, 1, 2, 3, 456789))],
        STORE_SCHEMA,
    )
    doc = json.loads(R.store_documents(store).collect()[0].document)
    assert set(doc) == set(STORE_SCHEMA.fieldNames()) - {"doc_id"}
    assert doc["partition"] is None and doc["created_at"] is None and doc["text"] == "t ☃ \"q\""
    assert doc["timestamp"].startswith("2026-02-01T01:02:03.456789")


def test_tag_category(spark):
    df = spark.createDataFrame(
        [("A", (1, "t", "old", 5)), (None, (2, "u", None, 6)), ("B", None), (" c ", (3, "v", "c", 7))],
        "key string, record struct<post_id bigint, text string, category string, score int>",
    )
    got = sorted(tuple(r) for r in R.tag_category(df).collect() if r.post_id is not None)
    assert got == [(1, "t", "A", 5), (2, "u", None, 6), (3, "v", " c ", 7)]
    assert R.tag_category(df).where(F.col("post_id").isNull()).collect()[0].category is None


def _store(spark, rows):
    import datetime as dt

    ts = dt.datetime(2026, 1, 1)
    full = [(d, t, p, o, None, None, None, None, None, None, None, None, None, None, None, x, ts) for d, t, p, o, x in rows]
    return spark.createDataFrame(full, STORE_SCHEMA)


def test_dedupe_store(spark):
    store = _store(spark, [("b", "Trend", 1, 5, "x"), ("a", "Trend", 1, 5, "y"), ("c", "Trend", None, None, "z"),
                           ("d", "Trend", None, None, "z")])
    got = sorted((r.doc_id, r.text) for r in dedupe_store(store).collect())
    assert got == [("a", "y"), ("c", "z"), ("d", "z")]
    assert sorted(tuple(r) for r in dedupe_store(dedupe_store(store)).collect()) == sorted(
        tuple(r) for r in dedupe_store(store).collect())


def test_merge_into_store_is_idempotent(spark):
    store = _store(spark, [("b", "Trend", 0, 5, "old"), ("a", "Trend", 0, 5, "old2"), ("c", "Trend", 0, 6, "keep"),
                           ("e", "Trend", None, None, "legacy")])
    incoming = R.ingest_records(envelopes(spark, [json.dumps(BASE)] * 10)).where(F.col("offset").isin(5, 9))
    once = merge_into_store(store, incoming)
    got = sorted((r.doc_id, r.offset, r.text) for r in once.collect())
    assert got == [("Trend/0/9", 9, BASE["text"]), ("a", 5, BASE["text"]), ("c", 6, "keep"), ("e", None, "legacy")]
    twice = merge_into_store(once, incoming)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_only_one_json_object_is_a_readable_post(spark):
    import datetime as dt

    # Deliberately malformed payloads, and readable ones after them.
    bad = ['{"text":"a"} trailing', '{"text":"a"}{"text":"b"}', "{'text':'s'}", '{"text":"a"}],[{"text":"b"}',
           '{"text":"a"},{"text":"b"}', '[{"text":"a"}]', "null", '"text"', "", '{"favorite_count":NaN}']
    good = ['{"text":"a"}', " {} ", '{"text":"],["}', '{"text":"a","other":[{"x":1}]}\n']
    rows = [(None, bytearray(p.encode()), "Trend", 0, k, dt.datetime(2026, 2, 1), 0) for k, p in enumerate(bad + good)]
    records = spark.createDataFrame(rows + rows[:2], ENVELOPE_SCHEMA)
    found = R.quarantine(records).collect()
    assert sorted(r.offset for r in found) == list(range(len(bad)))
    raw = R.ingest_records(records, raw_payload=True)
    assert {r.offset for r in raw.where("raw_value is not null").collect()} == set(range(len(bad)))
    assert sorted(map(str, raw.drop("raw_value").collect())) == sorted(map(str, R.ingest_records(records).collect()))
