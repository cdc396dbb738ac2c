"""Spelling correction against a brute-force version on corpora built here
(made-up text for the test), through both the literal and the join paths."""

import random

import regex

from tests.conftest import texts
from tidings.operators.spelling import corrections, correct_spelling, word_counts

WS = r"\t-\r\x1c-\x20\x85\p{Z}"
WORD = regex.compile(rf"(?<![^{WS}])\p{{L}}+(?![^{WS}])")


def _inner_edit(word, fix):
    """One letter changed, added or left out, but neither the first nor the last."""
    if len(word) == len(fix):
        changed = [k for k, (x, y) in enumerate(zip(word, fix)) if x != y]
        return len(changed) == 1 and 0 < changed[0] < len(word) - 1
    short, long_ = sorted((word, fix), key=len)
    return len(long_) == len(short) + 1 and any(long_[:i] + long_[i + 1:] == short for i in range(1, len(long_) - 1))


def brute_force(values, ratio=50, min_length=5):
    counts = {}
    for v in values:
        for w in WORD.findall(v or ""):
            counts[w] = counts.get(w, 0) + 1
    known = {w: c for w, c in counts.items() if len(w) >= min_length}
    fixes = {}
    for w, c in known.items():
        near = [(-fc, f) for f, fc in known.items() if fc >= ratio * c and w.lower() != f.lower() and _inner_edit(w, f)]
        if near:
            fixes[w] = min(near)[1]
    return [None if v is None else WORD.sub(lambda m: fixes.get(m.group(0), m.group(0)), v) for v in values], fixes


def _corpus(seed):
    rng = random.Random(seed)
    common = ["stock", "market", "rally", "shares", "earnings", "bought", "trader", "stake", "stack"]
    typos = ["stpck", "markt", "ralley", "shars", "earnigs", "bougt", "tradr", "stakc", "stak"]
    values = []
    for _ in range(900):
        words = [rng.choice(common) for _ in range(rng.randint(0, 8))]
        if rng.random() < 0.03:
            words.insert(rng.randint(0, len(words)), rng.choice(typos))
        if rng.random() < 0.2:
            words.append(rng.choice(["$AAPL", "@stpck_1", "#markt", "stpck,", "http://a.example.com/markt"]))
        values.append(rng.choice([" ", "  ", "\t"]).join(words))
    return values + [None, "", "   ", "markt markt markt"]


def test_corrections_match_brute_force(spark):
    for seed in (1, 2):
        values = _corpus(seed)
        want, want_fixes = brute_force(values)
        df = texts(spark, values)
        got_fixes = {r.word: r.fix for r in corrections(word_counts(df)).collect()}
        assert got_fixes == want_fixes
        assert want_fixes  # the corpus does contain corrections
        for options in ({}, {"max_literal_entries": 0}):
            out = correct_spelling(df, "text", **options).collect()
            got = [r.text for r in sorted(out, key=lambda r: int(r.doc_id))]
            assert got == want


def test_typos_are_fixed_and_real_words_stay(spark):
    values = ["stock " * 60, "stack " * 60, "market " * 90, "stake " * 70, "earnings " * 80, "form " * 90]
    values += ["stuck", "markets", "Market", "Stock", "forms", "staked", "markt", "marrket", "marlet", "earnigs", "$stuck", "市場市場市楊"]
    fixes = {r.word: r.fix for r in corrections(word_counts(texts(spark, values))).collect()}
    # "stuck" is one edit from both stock and stack (60 each): the smaller word wins.
    assert fixes == {"stuck": "stack", "markt": "market", "marrket": "market", "marlet": "market", "earnigs": "earnings"}
    tenfold = {r.word: r.fix for r in corrections(word_counts(texts(spark, values * 10))).collect()}
    assert tenfold == fixes
