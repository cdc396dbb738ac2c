import pytest
from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm import mixing
from tidings.llm.mixing import divide_budget, mix_sources


def shares(children, amount):
    """Brute force: pour a little at a time into every child that isn't full."""
    got = dict.fromkeys(children, 0.0)
    for _ in range(200_000):
        free = {c: w for c, (w, room) in children.items() if got[c] < room - 1e-9 and w > 0}
        if not free or amount < 1e-9:
            break
        step = min([amount / sum(free.values())] + [(children[c][1] - got[c]) / w for c, w in free.items()])
        for c, w in free.items():
            got[c] += step * w
        amount -= step * sum(free.values())
    return got


def test_budget_goes_to_siblings_first(spark):
    tokens = {("a", "x"): 10, ("a", "y"): 500, ("b", "x"): 300, ("b", "y"): 400, ("c", "z"): 5}
    weights = {"top": {"a": 2.0, "b": 1.0, "c": 1.0}, "low": {"x": 3.0}}
    leaves = spark.createDataFrame([(*k, n) for k, n in tokens.items()], "top string, low string, tokens long")
    for budget in (1, 60, 400, 1000, 2400, 9999):
        rows = divide_budget(leaves, ["top", "low"], weights, F.lit(float(budget)), 2).collect()
        room = {t: sum(2 * n for k, n in tokens.items() if k[0] == t) for t in "abc"}
        tops = shares({t: (weights["top"][t], room[t]) for t in room}, budget)
        for t, amount in tops.items():
            want = shares({k[1]: (weights["low"].get(k[1], 1.0), 2 * n) for k, n in tokens.items() if k[0] == t}, amount)
            got = {r.low: r.amount for r in rows if r.top == t}
            assert got == pytest.approx(want, rel=1e-6)


def test_mix_meets_its_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DOCUMENTS_IN_RANGE", 50)
    rows = [(k, "word " * (1 + k % 9), ("en", "en", "en", "de")[k % 4], f"s{k % 3}") for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    levels = {"language": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, {"language": {"en": 0.4, "de": 0.6}}, share=0.5)
    used = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum(F.expr("n_tokens * epochs")).alias("n")).collect()}
    total = sum(len(t.split()) for _, t, _, _ in rows)
    assert used["en"] == pytest.approx(0.2 * total, abs=30) and used["de"] == pytest.approx(0.3 * total, abs=30)
    again = mix_sources(docs.repartition(7), levels, {"language": {"en": 0.4, "de": 0.6}}, share=0.5)
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))
    other = mix_sources(docs, levels, {"language": {"en": 0.4, "de": 0.6}}, share=0.5, seed=1)
    assert other.exceptAll(mixed).count() > 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    levels = {"language": F.col("lang"), "source": F.col("source")}
    mixed = mix_sources(docs, levels, {}, share=1.0, max_epochs=1)
    assert set(mixed.columns) == {*docs.columns, "n_tokens"}
    words = lambda t: len((t or "").split())
    assert sorted(r.n_tokens for r in mixed.collect()) == sorted(words(r.text) for r in docs.collect() if words(r.text))
    assert {r.epochs for r in mixed.collect()} == {1}
    assert mix_sources(docs.limit(0), levels, {}).count() == 0
