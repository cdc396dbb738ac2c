"""Fields and types of payloads against Python's own JSON reader."""

import datetime as dt
import json
from collections import Counter

from tidings.operators.records import subscribed
from tidings.plans.drift import payload_drift
from tidings.schema import ENVELOPE_SCHEMA, POST_FIELDS


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer" if -(2**31) <= value < 2**31 else "number"
    return {str: "string", float: "number", type(None): "null", dict: "object", list: "array"}[type(value)]


def by_hand(rows):
    counts = Counter()
    for r in {(r.topic, r.partition, r.offset): r for r in rows}.values():
        try:
            post = json.loads((r.value or b"").decode("utf-8", "replace"), parse_constant=lambda name: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if isinstance(post, dict):
            day = r.timestamp.astimezone(dt.timezone.utc).date()
            for name in {*post, *POST_FIELDS}:
                counts[r.topic, day, name, kind(post[name]) if name in post else "missing"] += 1
    text = ("created_at", "user_name", "user_screen_name", "text")
    expected = lambda name, type_: name in POST_FIELDS and type_ == ("string" if name in text else "integer")
    return {(*key, n, expected(*key[2:])) for key, n in counts.items()}


def test_made_up_payloads(spark):
    payloads = ['{"text":1,"text":"x","a":{"z":1,"z":2},"b":[{}],"reply_count":2147483648}', "{}", "[]", None, "", '{"a":tru', "{} {}",
                '{"quote_count":1.0,"text":null,"favorite_count":1e2,"retweet_count":-7,"T":true,"user_name":"\\u00e9"}', "{'a':1}"]
    rows = [(None, None if p is None else bytearray(p.encode()), "Trend", 0, k, dt.datetime(1969, 12, 31, 23), 0) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows + rows[:2], ENVELOPE_SCHEMA)
    assert set(map(tuple, payload_drift(records).collect())) == by_hand(records.collect())


def test_topic_records(spark, tables):
    for folder in ("sf0.01", "odd"):
        records = subscribed(spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/{folder}/envelopes.parquet"))
        got = list(map(tuple, payload_drift(records).collect()))
        assert set(got) == by_hand(records.collect()) and len(got) == len(set(got))
