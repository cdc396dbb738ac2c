"""Phrases against a plain scan."""

import re

from tidings import jobs
from tidings.operators.phrases import expand_phrases, phrase_lexicon

SPACE = r"[\t-\r\x1c-\x20\x85  -     　\xa0]+"


def split(text):
    return [t for t in re.split(SPACE, text) if t]


def by_hand(text, lexicon):
    if text is None:
        return None
    phrases = {}
    for key in sorted(lexicon, reverse=True):
        if split(key):
            phrases[tuple(split(key))] = lexicon[key]
    words, out, at = split(text), [], 0
    while at < len(words):
        fits = [p for p in phrases if tuple(words[at : at + len(p)]) == p]
        best = max(fits, key=len, default=None)
        out.append(phrases[best] if best else words[at])
        at += len(best) if best else 1
    return " ".join(out)


def test_longest_phrase_wins(spark):
    lexicon = {"a b": "1", "a": "2", "a b c": "3 a b", "b c d": "4", "a  b": "not the smallest", "S&P 500": "$0 \\", " ": "x", "c": "", "b c": "5"}
    texts = ["a b c d", "a b d b c", "a b\tc", "a bc", "ab c", "the S&P\n500 and S&P 500,", "", None, " ", "b c d a a b", "a b ￿ a b c", "c c"]
    found = phrase_lexicon(spark.createDataFrame(list(lexicon.items()), "key string, value string"))
    mapping = {r.phrase: r.value for r in found.collect()}
    notes = spark.createDataFrame(list(enumerate(texts)), "note_id int, text string")
    got = {r.note_id: r.text for r in expand_phrases(notes, mapping).collect()}
    assert got == {k: by_hand(t, lexicon) for k, t in enumerate(texts)}


def test_market_notes(spark, tables):
    for folder in ("sf0.01", "odd"):
        lexicon = {r.key: r.value for r in jobs.load_abbreviation_lexicons(spark, f"{tables}/{folder}").collect()}
        notes = spark.read.parquet(f"{tables}/{folder}/market_notes.parquet").collect()
        got = {r.note_id: r.text for r in jobs.expand_phrases(spark, f"{tables}/{folder}").collect()}
        assert got == {r.note_id: by_hand(r.text, lexicon) for r in notes}
        assert any("Standard and Poor's 500" in (t or "") for t in got.values())
