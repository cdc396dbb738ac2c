"""Whole-table checks over the test tables: brute-force scans for the
operators with look-around, laws of the cleaning chain and the store jobs."""

import string
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidings.operators import lexicons as X
from tidings.operators import records as R
from tidings.operators import text as T
from tidings.plans.clean import DEFAULT_STEPS, clean
from tidings.plans.store import dedupe_store, merge_into_store
from tidings.sources.tables import read_envelopes, read_store


@pytest.fixture(scope="module")
def sf(tables):
    return f"{tables}/sf0.01"


@pytest.fixture(scope="module")
def lex(spark, sf):
    return T.Lexicons.from_tables(spark, sf)


def _alnum(ch):
    return unicodedata.category(ch)[0] in "LN"


def brute_faces(text, labels, replace_with=None):
    """Left-to-right scan: longest face meeting its boundary rule wins."""
    if text is None:
        return None
    faces = sorted(labels, key=len, reverse=True)
    out, i = [], 0
    while i < len(text):
        for face in faces:
            if not text.startswith(face, i):
                continue
            j = i + len(face)
            if any(_alnum(c) for c in face):
                if (i > 0 and _alnum(text[i - 1])) or (j < len(text) and _alnum(text[j])):
                    continue
            elif j < len(text) and text[j] == "/":
                continue
            out.append(" " if replace_with is None else labels[face])
            i = j
            break
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def test_strip_emoticons_and_labels_match_brute_force(spark, sf, lex):
    labels = {r.face: r.label for r in X.emoticon_variants(spark.read.parquet(f"{sf}/emoticons.parquet")).collect()}
    posts = read_store(spark, sf).select("doc_id", "text")
    stripped = {r.doc_id: r.text for r in T.strip_emoticons(posts, lexicons=lex).collect()}
    named = {r.doc_id: r.text for r in T.emoticons_to_words(posts, lexicons=lex).collect()}
    source = {r.doc_id: r.text for r in posts.collect()}
    changed = 0
    for doc_id, text in source.items():
        assert stripped[doc_id] == brute_faces(text, labels), doc_id
        assert named[doc_id] == brute_faces(text, labels, replace_with=True), doc_id
        changed += text is not None and stripped[doc_id] != text
    assert changed > 0


def _pictograph(cp):
    return (0x1F000 <= cp <= 0x1FAFF or 0x2600 <= cp <= 0x27BF or 0x2B05 <= cp <= 0x2B55
            or cp in (0x231A, 0x231B, 0x24C2) or 0x23E9 <= cp <= 0x23FA)


def brute_emoji(text, labels):
    """Scan emoji sequences by hand and replace those the lexicon names."""
    if text is None:
        return None
    singles = {s for s in labels if len(s) == 1}
    out, i, n = [], 0, len(text)

    def unit(k):
        if k < n and _pictograph(ord(text[k])):
            k += 1
            if k < n and (text[k] == "️" or 0x1F3FB <= ord(text[k]) <= 0x1F3FF):
                k += 1
            return k
        return None

    while i < n:
        c = text[i]
        end = None
        if 0x1F1E6 <= ord(c) <= 0x1F1FF and i + 1 < n and 0x1F1E6 <= ord(text[i + 1]) <= 0x1F1FF:
            end = i + 2
        elif c in "#*0123456789":
            k = i + 1 + (i + 1 < n and text[i + 1] == "️")
            if k < n and text[k] == "⃣":
                end = k + 1
        if end is None:
            k = unit(i)
            if k is not None:
                units = 1
                while units < 7 and k < n and text[k] == "‍" and unit(k + 1) is not None:
                    k = unit(k + 1)
                    units += 1
                end = k
        if end is None and c in singles:
            end = i + 1
        if end is None:
            out.append(c)
            i += 1
        else:
            seq = text[i:end]
            out.append(labels.get(seq, seq))
            i = end
    return "".join(out)


def test_emoji_to_words_matches_brute_force(spark, sf, lex):
    labels = {r.symbol: r.label for r in X.invert_emoji_names(spark.read.parquet(f"{sf}/emoji_names.parquet")).collect()}
    posts = read_store(spark, sf).select("doc_id", "text")
    got = {r.doc_id: r.text for r in T.emoji_to_words(posts, lexicons=lex).collect()}
    changed = 0
    for r in posts.collect():
        assert got[r.doc_id] == brute_emoji(r.text, labels), r.doc_id
        changed += r.text is not None and got[r.doc_id] != r.text
    assert changed > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_corpus_laws(spark, tables, folder):
    sf = f"{tables}/{folder}"
    lex = T.Lexicons.from_tables(spark, sf)
    stop = {r.word for r in spark.read.parquet(f"{sf}/stop_words.parquet").collect()}
    store = read_store(spark, sf)
    cleaned = clean(store, lex, DEFAULT_STEPS)
    assert cleaned.count() == store.count()
    assert cleaned.columns == store.columns
    for r in cleaned.select("text").collect():
        if r.text is None:
            continue
        assert not set(r.text) & set(string.punctuation)
        assert r.text == r.text.strip() and "  " not in r.text
        assert not any(ch != ch.lower() and ch.lower() != ch for ch in r.text if ch.isupper())
        assert not set(r.text.split(" ")) & stop


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_jobs_over_tables(spark, tables, folder):
    sf = f"{tables}/{folder}"
    store = read_store(spark, sf)
    once = dedupe_store(store)
    keyed = once.where("partition IS NOT NULL AND offset IS NOT NULL")
    assert keyed.count() == keyed.select("topic", "partition", "offset").distinct().count()
    assert once.count() < store.count()
    incoming = R.ingest_records(read_envelopes(spark, sf))
    merged = merge_into_store(store, incoming)
    again = merge_into_store(merged, incoming)
    assert merged.select("doc_id").distinct().count() == merged.count()
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))


texts_strategy = st.lists(
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab :)-‑#@<>.,'’\t\n ") + ["🚀", "İ", "Σ"]),
                                 max_size=30)),
    min_size=1, max_size=40,
)


@settings(max_examples=4, deadline=None)
@given(values=texts_strategy)
def test_properties_idempotent_and_null_preserving(spark, lex, values):
    from tests.conftest import texts

    df = texts(spark, values)
    for op, kwargs in [(T.strip_punctuation, {}), (T.squeeze_spaces, {}), (T.drop_stop_words, {"lexicons": lex}),
                       (T.strip_emoji, {}), (T.strip_mentions, {}), (T.strip_urls, {})]:
        once = op(df, "text", **kwargs)
        twice = op(once, "text", **kwargs)
        a = sorted(map(tuple, once.collect()), key=repr)
        assert a == sorted(map(tuple, twice.collect()), key=repr)
        by_id = dict(a)
        assert all((by_id[str(i)] is None) == (v is None) for i, v in enumerate(values))
        repartitioned = op(df.repartition(3), "text", **kwargs)
        assert sorted(map(tuple, repartitioned.collect()), key=repr) == a


def test_batch_backfill_equals_streaming_result(spark, sf, scratch):
    from tidings.jobs import ingest_topics_backfill
    from tidings.plans.backfill import backfill
    from tidings.schema import POST_TABLE_COLUMNS, POST_TABLE_SCHEMA

    out = backfill(read_envelopes(spark, sf), f"{scratch}/posts")
    batch = spark.read.schema(POST_TABLE_SCHEMA).parquet(out).select(*POST_TABLE_COLUMNS)
    streamed = ingest_topics_backfill(spark, sf)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, streamed.collect()))
