import re

from tests.llm.odd_rows import odd_documents
from tidings.llm import decontamination
from tidings.llm.decontamination import cut_passages, drop_contaminated, find_benchmark_passages

ITEMS = [
    ("q1", "The quick brown fox jumps over the lazy dog near the river bank today"),
    ("q2", "jumps over the lazy dog near the river bank today and sleeps"),
    ("q3", "Été; short item"),
    ("q4", ""),
    ("q5", None),
    (None, "nobody owns this sentence about the ten green bottles on a wall"),
    ("q1", "The quick brown fox jumps over the lazy dog near the river bank today"),
]
TEXTS = [
    "Well: the QUICK brown fox, jumps over the lazy dog near the river bank today! Then more.",
    "quick brown fox jumps over the lazy dog",
    "an Été short (item) here; and an été short item",
    "ÉTÉ short item",
    "nobody owns this sentence about the ten green bottles on a wall",
]


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text):
    own, hit, items = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == w[k : k + size]:
                    hit |= set(range(at, at + size))
                    items |= {item} - {None}
    return len(own), len(hit), sorted(items)


def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


def test_equals_brute_force(spark):
    docs = odd_documents(spark, TEXTS)
    rows = find_benchmark_passages(docs, benchmark(spark)).collect()
    assert len(rows) == docs.count()
    assert [(r.n_words, r.n_hit, r.item_ids) for r in rows] == [brute_force(r.text) for r in rows]
    assert any(r.n_hit for r in rows)


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    docs = odd_documents(spark, TEXTS)
    whole = find_benchmark_passages(docs, benchmark(spark)).select("n_words", "n_hit", "item_ids").collect()
    monkeypatch.setattr(decontamination, "WINDOWS_HELD", 3)
    named = docs.withColumnRenamed("verdict", "benchmark_scan")
    parts = find_benchmark_passages(named, benchmark(spark))
    assert "benchmark_scan" in parts.columns
    assert sorted(map(str, parts.select("n_words", "n_hit", "item_ids").collect())) == sorted(map(str, whole))


def test_many_windows_take_one_more_scan(spark, monkeypatch):
    docs = odd_documents(spark, TEXTS)
    other = spark.createDataFrame([(f"x{k}", " ".join(f"w{k}x{j}" for j in range(400))) for k in range(50)], "item_id string, text string")
    monkeypatch.setattr(decontamination, "WINDOWS_HELD", 30)
    held = []
    scan = decontamination._scan
    monkeypatch.setattr(decontamination, "_scan", lambda words, windows: held.append(len(windows)) or scan(words, windows))
    rows = find_benchmark_passages(docs, benchmark(spark).unionByName(other)).collect()
    assert sorted((r.n_words, r.n_hit, r.item_ids) for r in rows) == sorted(brute_force(r.text) for r in docs.collect())
    assert len(held) == 1 and 0 < held[0] <= 30


def test_drop_and_cut(spark):
    docs = odd_documents(spark, TEXTS)
    kept = drop_contaminated(docs, benchmark(spark))
    assert kept.columns == docs.columns
    assert kept.count() == sum(brute_force(r.text)[1] == 0 for r in docs.collect())
    cut = cut_passages(docs, benchmark(spark))
    assert cut.columns == docs.columns and cut.count() == docs.count()
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[7] == "Well: ! Then more." and texts[8] == TEXTS[1]
    assert texts[9] == "an ) here; and an été short item" and texts[0] is None
    assert all(brute_force(t)[1] == 0 for t in texts.values())


def test_empty_tables(spark):
    docs = odd_documents(spark, TEXTS)
    assert find_benchmark_passages(docs, benchmark(spark).limit(0)).where("n_hit > 0").count() == 0
    assert find_benchmark_passages(docs.limit(0), benchmark(spark)).count() == 0
