"""Defined abbreviations against a plain search."""

import re
from collections import Counter

from tests.test_phrases import split
from tidings.operators.definitions import defined_abbreviations


def in_order(letters, text):
    rest = iter(text)
    return text[:1] == letters[:1] and all(c in rest for c in letters)


def by_hand(texts):
    counts = Counter()
    for text in texts:
        words, found = split(text or ""), set()
        for at, word in enumerate(words):
            short = re.match(r"\(([A-Za-z]{2,10})\)", word)
            if not short or short[1].islower():
                continue
            letters, best = short[1].lower(), None
            for size in range(2, min(2 * len(letters), at) + 1):
                run = " ".join(words[at - size : at]).lower()
                if in_order(letters, run):
                    inner = not in_order(letters, "".join(w[0] for w in run.split(" ")))
                    best = min(best or (inner, size, run), (inner, size, run))
            if best:
                found.add((best[2], short[1]))
        counts.update(found)
    return {(*pair, n) for pair, n in counts.items()}


def test_made_up_notes(spark):
    texts = ["the Capital Expenditure (CAPEX), and the capital\nexpenditure (CAPEX)", "chief executive officer (CEO) (CEO)", "up and up (up)",
             "a b (AB) c", "(AB) x", "value at risk (VaR)", "very old and very red (VaR)", "x of the index of the old order (IO)", None, "", "a(AB) b (A1)"]
    notes = spark.createDataFrame([(t,) for t in texts], "text string")
    got = set(map(tuple, defined_abbreviations(notes).collect()))
    assert got == by_hand(texts)
    assert {("capital expenditure", "CAPEX", 1), ("chief executive officer", "CEO", 1), ("value at risk", "VaR", 1)} <= got


def test_market_notes(spark, tables):
    for folder in ("sf0.1", "odd"):
        notes = spark.read.parquet(f"{tables}/{folder}/market_notes.parquet")
        assert set(map(tuple, defined_abbreviations(notes).collect())) == by_hand(r.text for r in notes.collect())
