"""Literal lookups: single-map and bucketed forms agree with a Python dict."""

import random

from pyspark.sql import functions as F

from tidings.functions import lookup as L


def test_bucketed_lookup_matches_dict(spark):
    rng = random.Random(7)
    alphabet = "abcxyzé’'-İ🚀"
    keys = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 6))) for _ in range(1500)}
    mapping = {k: f"<{k}>" for k in keys}
    probes = list(keys)[:300] + ["nope", "", "🚀🚀🚀🚀🚀🚀🚀", None]
    df = spark.createDataFrame([(p,) for p in probes], "w string")
    out = df.select("w", L.lookup(F.col("w"), mapping).alias("v"), L.member(F.col("w"), keys).alias("m")).collect()
    for r in out:
        assert r.v == (mapping.get(r.w, r.w) if r.w is not None else None)
        assert r.m == (r.w in keys)


def test_small_lookup_and_member(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "w string")
    out = df.select(L.lookup(F.col("w"), {"a": "x"}).alias("v"), L.member(F.col("w"), ["b"]).alias("m")).collect()
    assert [(r.v, r.m) for r in out] == [("x", False), ("b", True), (None, False)]


def test_replace_spans_with_marker_character_in_text(spark):
    pattern = "[0-9]+"
    df = spark.createDataFrame([("a1b22c",), ("x￿1y",), (None,), ("",)], "t string")
    out = [r.o for r in df.select(L.replace_spans(F.col("t"), pattern, {"1": "one", "22": "two"}).alias("o")).collect()]
    assert out == ["aonebtwoc", "x￿oney", None, ""]
