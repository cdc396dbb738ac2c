"""Whole-table checks against independent Python versions: payload decoding and
validation, JSON documents as exact round trips, and the full cleaning chains
rebuilt with Python's own CSV reader, string methods and the ``regex`` module."""

import csv
import json
import string

import pytest
import regex

from tests.test_tables import brute_emoji, brute_faces
from tidings import jobs
from tidings.operators import records as R
from tidings.operators.text import Lexicons
from tidings.plans.clean import DEFAULT_STEPS, LEMMA_STEPS, NAMED_SYMBOL_STEPS, clean
from tidings.schema import POST_SCHEMA, SUBSCRIBED_TOPICS
from tidings.sources.tables import read_envelopes, read_store

FOLDERS = ["sf0.01", "odd"]
INT_FIELDS = [f.name for f in POST_SCHEMA.fields if f.dataType.simpleString() == "int"]
STR_FIELDS = [f.name for f in POST_SCHEMA.fields if f.dataType.simpleString() == "string"]


def _readable(value):
    if value is None:
        return False
    text = bytes(value).decode("utf-8", "replace")
    try:
        post = json.loads(text)
    except ValueError:
        return False
    if not isinstance(post, dict):
        return False
    for name in INT_FIELDS:
        v = post.get(name)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31):
            return False
    return True


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_quarantine_match_python(spark, tables, folder):
    root = f"{tables}/{folder}"
    env = read_envelopes(spark, root)
    rows = env.collect()
    decoded = R.decode_envelope(env).collect()
    want_dec = sorted((r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
                      for r in rows)
    assert sorted((r.topic, r.partition, r.offset, r.value) for r in decoded) == want_dec
    bad = {(r.topic, r.partition, r.offset) for r in rows if r.topic in SUBSCRIBED_TOPICS and not _readable(r.value)}
    got = {(r.topic, r.partition, r.offset) for r in R.quarantine(env).collect()}
    assert got == bad and bad


def test_documents_round_trip(spark, tables):
    root = f"{tables}/sf0.01"
    store = {r.doc_id: r for r in read_store(spark, root).collect()}
    for r in jobs.to_document(spark, root).collect():
        doc = json.loads(r.document)
        row = store[r.doc_id]
        for name in doc:
            if name == "timestamp":
                assert doc[name].startswith(row.timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f"))
            else:
                assert doc[name] == row[name], (r.doc_id, name)


# --- the cleaning chains, rebuilt in Python -------------------------------------

WS = r"\t-\r\x1c-\x20\x85\p{Z}"


class PyCleaner:
    def __init__(self, spark, root):
        def rows(name):
            return spark.read.parquet(f"{root}/{name}.parquet").collect()

        self.stop = {r.word for r in rows("stop_words")}
        originals = {r.phrase: r.expansion for r in rows("contractions")}
        variants = {}
        for phrase in sorted(originals):
            exp = originals[phrase]
            straight = phrase.replace("’", "'")
            up = lambda s: s[:1].upper() + s[1:]
            for p, e in [(straight, exp), (up(phrase), up(exp)), (up(straight), up(exp))]:
                if p not in originals and p not in variants:
                    variants[p] = e
        self.contractions = {**variants, **originals}
        per_file = {}
        for r in sorted(rows("abbreviation_lines"), key=lambda r: (r.lexicon, r.line_no)):
            fields = next(csv.reader([r.line.rstrip("\r")]))
            per_file.setdefault(r.lexicon, {})[fields[0].strip()] = fields[1]
        self.abbreviations = {**per_file.get("Financial", {}), **per_file.get("Common", {})}
        faces = {}
        for r in sorted(rows("emoticons"), key=lambda r: r.line):
            faces[r.face] = (0, r.line, r.label)
        for r in sorted(rows("emoticons"), key=lambda r: r.line):
            for v in (r.face.replace("‑", "-"), r.face.replace("-", "‑")):
                if v not in faces:
                    faces[v] = (1, r.line, r.label)
        self.faces = {f: "_".join(lab.replace(",", "").split()) for f, (_, _, lab) in faces.items()}
        names = {}
        for r in sorted(rows("emoji_names"), key=lambda r: r.line):
            names[r.symbol] = r.name
        self.emoji = {s: "_".join(n.replace(":", "").replace(",", "").split()) for s, n in names.items()}
        best = {}
        for r in rows("lemma_forms"):
            key = (r.rank, r.pos, r.lemma)
            if r.form not in best or key < best[r.form][0]:
                best[r.form] = (key, r.lemma)
        self.lemmas = {f: v[1] for f, v in best.items()}

    @staticmethod
    def tokens(t):
        return regex.findall(f"[^{WS}]+", t)

    def run(self, t, named=False, lemmas=False):
        if t is None:
            return None
        t = regex.sub(r"<[^>\n]*>", " ", t)
        t = regex.sub(r"(?:https?://|www\.)[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\.[^" + WS + "]{2,}", " ", t)
        t = regex.sub(r"@[\p{L}\p{N}_]+", " ", t)
        t = regex.sub(r"#[\p{L}\p{N}_]+", " ", t)
        if named:
            t = brute_emoji(t, {k: f" {v} " for k, v in self.emoji.items()})
            t = brute_faces(t, {k: f" {v} " for k, v in self.faces.items()}, replace_with=True)
        else:
            pic = "\U0001F000-\U0001FAFF\u2600-\u27BF\u2B05-\u2B55\u231A\u231B\u23E9-\u23FA\u24C2"
            t = regex.sub(f"[{pic}][{pic}\ufe0f\u200d]*", " ", t)
            t = brute_faces(t, self.faces)
        t = " ".join(self.contractions.get(w, w) for w in self.tokens(t))
        t = " ".join(self.abbreviations.get(w, w) for w in self.tokens(t))
        t = t.lower()
        drop = string.punctuation.replace("_", "") if named else string.punctuation
        t = t.translate(str.maketrans("", "", drop))
        t = " ".join(w for w in self.tokens(t) if w not in self.stop)
        if lemmas:
            t = " ".join(self.lemmas.get(w, w) for w in self.tokens(t))
        return regex.sub(" {2,}", " ", t)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("steps,named,lemmas", [(DEFAULT_STEPS, False, False), (NAMED_SYMBOL_STEPS, True, False),
                                                 (LEMMA_STEPS, False, True)])
def test_chains_match_python(spark, tables, folder, steps, named, lemmas):
    root = f"{tables}/{folder}"
    py = PyCleaner(spark, root)
    store = read_store(spark, root).select("doc_id", "text")
    got = {r.doc_id: r.text for r in clean(store, Lexicons.from_tables(spark, root), steps).collect()}
    mismatches = []
    for r in store.collect():
        want = py.run(r.text, named, lemmas)
        if got[r.doc_id] != want:
            mismatches.append((r.doc_id, r.text, got[r.doc_id], want))
    assert not mismatches, mismatches[:3]
