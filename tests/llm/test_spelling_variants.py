import random
from collections import Counter

import pytest

from tidings.llm import spelling_variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def by_hand(occurrences, shortest, least, factor):
    count = {w: n for w, n in Counter(occurrences).items() if w is not None and len(w) >= shortest and n >= least}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best is not None and count[best] >= factor * count[w] else None
    rows = []
    for w in count:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, count[w], len(near[w]), count[form[w]] if form[w] else None))
    return rows


def made_up_words():
    """Words with many near ones: few letters, shared halves, repeated letters, slips of slips."""
    rng = random.Random(3)
    words = {"".join(rng.choices("ab", k=rng.randrange(5, 10))) for _ in range(250)}
    words |= {"".join(rng.choices("abcdeé", k=3)) + "station" for _ in range(60)} | {"station" + "".join(rng.choices("aéÿ", k=3)) for _ in range(25)}
    words |= {"governance", "governence", "governanc", "gouvernance", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 3001, "short"}
    out = [w for w in sorted(words) for _ in range(rng.choice((1, 2, 3, 30, 400)))]
    return out + [None, ""]


@pytest.mark.parametrize("block_words", [V.BLOCK_WORDS, 40])
def test_equals_brute_force(spark, monkeypatch, block_words):
    occurrences = made_up_words()
    table = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    if block_words == 40:
        monkeypatch.setattr(V, "_CELLS", 300)
    found = V.spelling_variants(table, shortest=6, block_words=block_words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(by_hand(occurrences, 6, 2, 10))


def test_no_words(spark):
    empty = spark.createDataFrame([(None,), ("abc",)], "word string")
    assert V.spelling_variants(empty).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("Über-Maß 3x\nÀé×K",), (None,), ("1 2",)], "text string")
    got = [r[0] for r in texts.select(V.letter_runs(texts.text)).collect()]
    assert got == [["Über", "maß", "x", "Àé×k"], [], []]
