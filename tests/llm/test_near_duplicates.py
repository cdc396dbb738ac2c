import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm.components import connected_components
from tidings.llm.near_duplicates import _spread, drop_near_duplicates, near_duplicates, neighbour_links, simhash


def plain_simhash(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + size]) for k in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """Brute force: the smallest value reachable from each."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_simhash_equals_plain_version():
    random.seed(1)
    for n in (0, 1, 3, 4, 5, 40):
        text = " \n".join(random.choice(["One", "two", "ÉTÉ", "été", "x y"]) for _ in range(n))
        assert simhash(text) % (1 << 64) == plain_simhash(text)
    assert simhash(None) == simhash(" \n") == 0


def test_links_connect_exactly_the_neighbours(spark):
    random.seed(2)
    values = [random.getrandbits(64) for _ in range(25)]
    for v in list(values):
        for changes in (1, 2, 3, 4, 4, 5, 6):
            flip = sum(1 << b for b in random.sample(range(64), changes))
            values.append(v ^ flip)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    links = neighbour_links(prints)
    got = {r.node: r.component for r in connected_components(links).collect()}
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 4
    assert {v: got.get(v, v) for v in values} == groups(values, near)


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
    assert connected_components(links.limit(0)).count() == 0


def test_documents_and_copies(spark):
    story = " ".join(f"word{k % 83} and{k % 31}" for k in range(400))
    docs = odd_documents(spark, [story, story.replace("word7 ", "Word7  "), story + " end", "another text of its own here"])
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r.component_id for r in rows}
    assert found[7] == found[8] == found[9] == 7 and found[10] == 10
    assert found[0] == found[1] == found[2] == 0
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # The repeated row is one document; the row without an id stays.
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["0", "3", "4", "5", "6", "7", "10", "10", "None"])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_grouped_fingerprints_are_dealt_to_all_tasks(spark):
    prints = spark.range(100).groupBy(F.col("id").alias("fp")).count().select("fp")
    assert _spread(prints).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_fingerprint_with_few_bits_is_no_neighbour_of_itself(spark):
    # Zero gives the same values in every block.
    prints = spark.createDataFrame([(0,), (0b11111 << 20,), (-1,)], "fp long")
    assert neighbour_links(prints).collect() == []
    near = spark.createDataFrame([(0,), (0b1111 << 20,), (-1,)], "fp long")
    assert [{r.a, r.b} for r in neighbour_links(near).collect()] == [{0, 0b1111 << 20}]
