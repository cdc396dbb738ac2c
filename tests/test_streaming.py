"""Streams: stream equals batch, restarts lose and repeat nothing, routing,
document upserts under replay and failure, and store merges per batch."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.lexicon_fixtures import lexicons
from tests.test_records import BASE
from tidings.operators import records as R
from tidings.plans.clean import DEFAULT_STEPS, clean
from tidings.schema import ENVELOPE_SCHEMA, POST_TABLE_COLUMNS, POST_TABLE_SCHEMA, STORE_SCHEMA
from tidings.streaming import jobs as S


def _records(spark, start, n, topics=("Trend", "Tweet.AAPL", "tweet.aapl")):
    """Made-up topic records for the tests; every 13th payload is deliberately malformed."""
    import datetime as dt

    rows = []
    for i in range(start, start + n):
        topic = topics[i % len(topics)]
        payload = "{bad" if i % 13 == 0 else json.dumps({**BASE, "text": f"post {i} :) #x https://a.example.com/q"})
        rows.append((None, bytearray(payload.encode()), topic, i % 2, i, dt.datetime(2026, 2, 1), 0))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _drop_file(spark, df, folder, name):
    # Each call adds one Parquet file, as an export would.
    tmp = f"{folder}/_staging_{name}"
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    os.rename(part, f"{folder}/{name}.parquet")


def _stream(spark, folder):
    return spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1").option(
        "pathGlobFilter", "*.parquet").parquet(folder)


def _table(spark, path, schema=POST_TABLE_SCHEMA):
    return spark.read.schema(schema).parquet(path)


def _sorted(df, cols=POST_TABLE_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_restarts(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    first = _records(spark, 0, 40)
    repeat = _records(spark, 30, 20)  # offsets 30..39 arrive twice
    _drop_file(spark, first, src, "a")
    _drop_file(spark, repeat, src, "b")
    out, ckpt = f"{scratch}/posts", f"{scratch}/ckpt"
    S.run_to_end(S.start_ingest(_stream(spark, src), out, ckpt, trigger="available_now"))
    batch = R.ingest_records(first.unionByName(repeat))
    assert _sorted(_table(spark, out)) == _sorted(batch)
    assert sorted(os.listdir(out)) == ["_spark_metadata", "topic=Trend", "topic=Tweet.AAPL"]

    # Restart with nothing new: no rows added.
    S.run_to_end(S.start_ingest(_stream(spark, src), out, ckpt, trigger="available_now"))
    assert _table(spark, out).count() == batch.count()

    # Restart after a new file: only its new identities are added.
    late = _records(spark, 45, 10)
    _drop_file(spark, late, src, "c")
    S.run_to_end(S.start_ingest(_stream(spark, src), out, ckpt, trigger="available_now"))
    assert _sorted(_table(spark, out)) == _sorted(R.ingest_records(first.unionByName(repeat).unionByName(late)))


def test_clean_stream_equals_clean_batch(spark, scratch):
    lex = lexicons(spark)
    src = f"{scratch}/in"
    os.makedirs(src)
    for k in range(3):
        _drop_file(spark, _records(spark, k * 10, 15), src, f"f{k}")
    out = f"{scratch}/clean"
    S.run_to_end(S.start_ingest(_stream(spark, src), out, f"{scratch}/ck", steps=DEFAULT_STEPS, lexicons=lex,
                                trigger="available_now"))
    all_rows = _records(spark, 0, 15).unionByName(_records(spark, 10, 15)).unionByName(_records(spark, 20, 15))
    want = clean(R.ingest_records(all_rows), lex, DEFAULT_STEPS)
    assert _sorted(_table(spark, out)) == _sorted(want)


def test_routing_writes_one_folder_per_topic(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 30), src, "a")
    _drop_file(spark, _records(spark, 20, 20), src, "b")
    out = f"{scratch}/routes"
    S.run_to_end(S.start_routing(_stream(spark, src), out, f"{scratch}/ck", trigger="available_now"))
    assert sorted(d for d in os.listdir(out) if d.startswith("topic=")) == ["topic=Trend", "topic=Tweet.AAPL"]
    routed = spark.read.schema(ENVELOPE_SCHEMA).parquet(out)
    # Offsets 0..39; every third record is on an unsubscribed topic.
    assert routed.count() == routed.select("topic", "partition", "offset").distinct().count() == 27


class FileDocumentClient:
    """A stand-in document store: one JSON file per (collection, id)."""

    def __init__(self, root):
        self.root = root

    def upsert(self, collection, documents):
        os.makedirs(f"{self.root}/{collection}", exist_ok=True)
        for doc_id, doc in documents:
            with open(f"{self.root}/{collection}/{doc_id.replace('/', '_')}.json", "w") as fh:
                fh.write(doc)

    def close(self):
        with open(f"{self.root}/closed.log", "a") as fh:
            fh.write("closed\n")


class _Factory:
    def __init__(self, root, fail=False):
        self.root, self.fail = root, fail

    def __call__(self):
        if self.fail:
            raise ConnectionError("document store unreachable")
        return FileDocumentClient(self.root)


def test_document_sink_upserts_and_fails_loudly(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 20), src, "a")
    store = f"{scratch}/docs"
    os.makedirs(store)
    failing = S.start_documents(_stream(spark, src), f"{scratch}/ck", client_factory=_Factory(store, fail=True),
                                trigger="available_now")
    with pytest.raises(Exception):
        S.run_to_end(failing)
    assert not glob.glob(f"{store}/*/*.json")
    # The retried run (same checkpoint) stores every document once.
    for _ in range(2):
        S.run_to_end(S.start_documents(_stream(spark, src), f"{scratch}/ck2", client_factory=_Factory(store),
                                       trigger="available_now"))
    files = glob.glob(f"{store}/*/*.json")
    assert len(files) == 14  # Trend and Tweet.AAPL records among offsets 0..19
    doc = json.load(open(files[0]))
    assert set(doc) == {*BASE, "timestamp"}
    assert os.path.exists(f"{store}/closed.log")


def test_store_upserts_per_batch(spark, scratch):
    from tidings.plans.upserts import compact_store, current_store

    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 20), src, "a")
    _drop_file(spark, _records(spark, 10, 20), src, "b")
    import datetime as dt

    initial = f"{scratch}/initial"
    spark.createDataFrame(
        [("x1", "Trend", 0, 0, None, None, None, None, None, None, None, None, None, None, None, "old", dt.datetime(2026, 1, 1)),
         ("x0", "Trend", 0, 0, None, None, None, None, None, None, None, None, None, None, None, "old", dt.datetime(2026, 1, 1)),
         ("x2", "Trend", None, None, None, None, None, None, None, None, None, None, None, None, None, "legacy", dt.datetime(2026, 1, 1))],
        STORE_SCHEMA,
    ).write.parquet(initial)
    root = f"{scratch}/store"
    S.run_to_end(S.start_store_upserts(_stream(spark, src), root, f"{scratch}/ck", trigger="available_now"))
    final = current_store(spark, root, initial)
    rows = {(r.topic, r.partition, r.offset): r for r in final.collect() if r.partition is not None}
    assert rows[("Trend", 0, 0)].doc_id == "x0" and rows[("Trend", 0, 0)].text is None  # "{bad" payload
    assert final.where(F.col("doc_id") == "x2").count() == 1
    # One legacy document plus the 20 subscribed identities among offsets 0..29.
    assert final.count() == final.select("doc_id").distinct().count() == 1 + 20
    # The same result as merging everything at once, before and after compaction.
    want = sorted(map(tuple, final.collect()))
    base = compact_store(spark, root, initial)
    assert sorted(d for d in os.listdir(base) if d.startswith("topic=")) == ["topic=Trend", "topic=Tweet.AAPL"]
    from tidings.plans.upserts import compacted_change_sets

    assert [p.rsplit("/", 1)[1] for p in compacted_change_sets(spark, root)] == ["v=0", "v=1"]
    assert sorted(map(tuple, current_store(spark, root, initial).collect())) == want
    # A restart with nothing new records nothing; a new file is applied over the base.
    S.run_to_end(S.start_store_upserts(_stream(spark, src), root, f"{scratch}/ck", trigger="available_now"))
    assert sorted(map(tuple, current_store(spark, root, initial).collect())) == want
    _drop_file(spark, _records(spark, 40, 3), src, "c")
    S.run_to_end(S.start_store_upserts(_stream(spark, src), root, f"{scratch}/ck", trigger="available_now"))
    assert current_store(spark, root, initial).count() == 1 + 20 + 2


def test_command_line_ingest_with_quarantine(spark, scratch):
    from tidings.cli import main

    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 30), src, "a")
    main(["--files", src, "--output", f"{scratch}/posts", "--checkpoint", f"{scratch}/ck",
          "--quarantine", f"{scratch}/bad", "--trigger", "available_now"])
    posts = _table(spark, f"{scratch}/posts")
    bad = spark.read.parquet(f"{scratch}/bad")
    assert posts.count() == 20
    # Offsets 0 and 13 and 26 carry "{bad"; 26 is on an unsubscribed topic.
    assert sorted(r.offset for r in bad.collect()) == [0, 13]
    assert posts.where(F.col("offset").isin(0, 13)).count() == 2


def test_replayed_change_set_writes_nothing_new(spark, scratch):
    from tidings.plans.upserts import current_store, write_change_set
    from tidings.sinks import versions

    root = f"{scratch}/store"
    batch = _records(spark, 0, 12)
    write_change_set(batch, root, 0)
    write_change_set(batch, root, 0)  # the same batch again, as after a failure before the commit
    assert len(glob.glob(f"{root}/changes/*/v=0/*")) == 1
    write_change_set(_records(spark, 10, 6), root, 1)
    merged = current_store(spark, root)
    assert merged.count() == merged.select("topic", "partition", "offset").distinct().count() == 11
    (source,) = versions.subfolders(spark, f"{root}/changes")
    assert sorted(versions.complete_versions(spark, f"{root}/changes/{source}")) == [0, 1]
    assert sorted(versions.complete_versions(spark, f"{root}/changes/{source}", after=0)) == [1]


def test_stateless_ingest_without_dedupe(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 30), src, "a")
    query = S.start_ingest(_stream(spark, src), f"{scratch}/posts", f"{scratch}/ck", trigger="available_now",
                           dedupe=False)
    S.run_to_end(query)
    assert not os.path.exists(f"{scratch}/ck/state")
    assert _table(spark, f"{scratch}/posts").count() == 20


class _FlakyClient(FileDocumentClient):
    """Fails once, in the middle of a bulk write: all but its last document are stored."""

    def upsert(self, collection, documents):
        marker = f"{self.root}/failed.once"
        if not os.path.exists(marker):
            open(marker, "w").close()
            super().upsert(collection, documents[:-1])
            raise ConnectionError("connection reset")
        super().upsert(collection, documents)


def test_document_sink_replay_after_partial_write(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 20), src, "a")
    store = f"{scratch}/docs"
    os.makedirs(store)

    def factory(root=store):
        return _FlakyClient(root)

    with pytest.raises(Exception):
        S.run_to_end(S.start_documents(_stream(spark, src), f"{scratch}/ck", client_factory=factory,
                                       trigger="available_now"))
    assert len(glob.glob(f"{store}/*/*.json")) < 14  # the failed attempt left documents out
    S.run_to_end(S.start_documents(_stream(spark, src), f"{scratch}/ck", client_factory=factory,
                                   trigger="available_now"))
    assert len(glob.glob(f"{store}/*/*.json")) == 14


def test_lemmatize_stream_restarts_without_repeats(spark, scratch):
    from tidings.operators.text import lemmatize

    lex = lexicons(spark)
    import datetime as dt

    def store_rows(start, n):
        rows = [(f"d{i}", "Trend", 0, i, None, None, None, None, None, None, None, None, None, None, None,
                 ["stocks were rising", "saw leaves", None, ""][i % 4], dt.datetime(2026, 1, 1)) for i in range(start, start + n)]
        return spark.createDataFrame(rows, STORE_SCHEMA)

    src = f"{scratch}/store"
    os.makedirs(src)
    _drop_file(spark, store_rows(0, 8), src, "a")

    def stream():
        return spark.readStream.schema(STORE_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(src)

    out, ck = f"{scratch}/lemmas", f"{scratch}/ck"
    S.run_to_end(S.start_lemmatize(stream(), out, ck, lex, trigger="available_now"))
    _drop_file(spark, store_rows(8, 4), src, "b")
    S.run_to_end(S.start_lemmatize(stream(), out, ck, lex, trigger="available_now"))
    S.run_to_end(S.start_lemmatize(stream(), out, ck, lex, trigger="available_now"))
    got = sorted((r.doc_id, r.text) for r in spark.read.schema(STORE_SCHEMA).parquet(out).collect())
    want = sorted((r.doc_id, r.text) for r in lemmatize(store_rows(0, 12), lexicons=lex).collect())
    assert got == want


def test_files_per_topic_bounds_files_per_batch(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _drop_file(spark, _records(spark, 0, 60), src, "a")
    out = f"{scratch}/posts"
    S.run_to_end(S.start_ingest(_stream(spark, src), out, f"{scratch}/ck", trigger="available_now",
                                files_per_topic=2))
    for topic in ("topic=Trend", "topic=Tweet.AAPL"):
        assert 1 <= len([f for f in os.listdir(f"{out}/{topic}") if f.endswith(".parquet")]) <= 2
    assert _sorted(_table(spark, out)) == _sorted(R.ingest_records(_records(spark, 0, 60)))


def test_byte_bounded_batches_equal_batch(spark, scratch):
    from tidings.sources.tables import stream_table

    root = f"{scratch}/tables"
    os.makedirs(f"{root}/envelopes.parquet")
    parts = [_records(spark, k * 10, 15) for k in range(3)]
    for k, part in enumerate(parts):
        _drop_file(spark, part, f"{root}/envelopes.parquet", f"p{k}")
    one_file = os.path.getsize(glob.glob(f"{root}/envelopes.parquet/p0.parquet")[0])
    records = stream_table(spark, root, "envelopes", ENVELOPE_SCHEMA, max_bytes_per_trigger=one_file)
    query = S.start_ingest(records, f"{scratch}/posts", f"{scratch}/ck", trigger="available_now")
    S.run_to_end(query)
    assert len(query.recentProgress) >= 2
    want = R.ingest_records(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert _sorted(_table(spark, f"{scratch}/posts")) == _sorted(want)


def test_two_checkpoints_share_one_store(spark, scratch):
    from tidings.plans.upserts import compact_store, current_store

    root = f"{scratch}/store"
    for k, name in enumerate("ab"):
        os.makedirs(f"{scratch}/{name}")
        _drop_file(spark, _records(spark, 100 * k, 5, topics=("Trend",)), f"{scratch}/{name}", name)
        for _ in range(2):  # the second run finds nothing new
            S.run_to_end(S.start_store_upserts(_stream(spark, f"{scratch}/{name}"), root, f"{scratch}/ck-{name}",
                                               trigger="available_now"))
    assert current_store(spark, root).count() == 10
    # A base remembers what it has of each checkpoint.
    compact_store(spark, root)
    _drop_file(spark, _records(spark, 200, 5, topics=("Trend",)), f"{scratch}/a", "c")
    S.run_to_end(S.start_store_upserts(_stream(spark, f"{scratch}/a"), root, f"{scratch}/ck-a", trigger="available_now"))
    assert current_store(spark, root).count() == 15
    assert compact_store(spark, root) != compact_store(spark, f"{scratch}/none")
    assert current_store(spark, root).count() == 15


def test_new_checkpoint_is_refused_by_a_written_output(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _drop_file(spark, _records(spark, 0, 5, topics=("Trend",)), f"{scratch}/in", "a")
    start = lambda ck: S.start_ingest(_stream(spark, f"{scratch}/in"), f"{scratch}/posts", ck, trigger="available_now")
    S.run_to_end(start(f"{scratch}/ck"))
    S.run_to_end(start(f"{scratch}/ck"))
    with pytest.raises(ValueError, match="another checkpoint"):
        start(f"{scratch}/new")
    assert _table(spark, f"{scratch}/posts").count() == 5


def test_few_files_per_topic_and_a_large_one_is_spread(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _drop_file(spark, _records(spark, 0, 400, topics=("Trend",) * 9 + ("Tweet.AAPL",)), f"{scratch}/in", "a")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        S.run_to_end(S.start_ingest(_stream(spark, f"{scratch}/in"), f"{scratch}/posts", f"{scratch}/ck",
                                    trigger="available_now", files_per_topic=3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    files = {t: len(glob.glob(f"{scratch}/posts/topic={t}/*.parquet")) for t in ("Trend", "Tweet.AAPL")}
    assert 1 < files["Trend"] <= 3 and 1 <= files["Tweet.AAPL"] <= 3


def test_large_lexicon_is_joined_to_each_batch(spark, tables, scratch):
    from tidings.operators.text import Lexicons
    from tidings.sources.tables import stream_store

    folder = f"{tables}/sf0.001"
    read = {}
    for name, limit in (("plan", 200_000), ("join", 1)):
        lex = Lexicons.from_tables(spark, folder, max_literal_entries=limit)
        for _ in range(2):  # a restart adds nothing
            S.run_to_end(S.start_lemmatize(stream_store(spark, folder), f"{scratch}/{name}", f"{scratch}/ck-{name}", lex,
                                           trigger="available_now"))
        read[name] = sorted(map(str, S.lemmatized(spark, f"{scratch}/{name}", STORE_SCHEMA).select("doc_id", "text").collect()))
    assert read["plan"] == read["join"] and len(read["join"]) > 100


def test_second_backfill_adds_only_new_records(spark, scratch):
    from tidings.jobs import ingest_topics_backfill

    os.makedirs(f"{scratch}/envelopes.parquet")
    _drop_file(spark, _records(spark, 0, 12, topics=("Trend",)), f"{scratch}/envelopes.parquet", "a")
    assert ingest_topics_backfill(spark, scratch, f"{scratch}/run").count() == 12
    _drop_file(spark, _records(spark, 8, 12, topics=("Trend",)), f"{scratch}/envelopes.parquet", "b")
    for _ in range(2):
        assert ingest_topics_backfill(spark, scratch, f"{scratch}/run").count() == 20
    assert os.path.isdir(f"{scratch}/run/checkpoint") and not os.path.exists(f"{scratch}/run/checkpoint/state")


def test_backfill_spreads_a_topic_and_keeps_to_its_checkpoint(spark, scratch):
    from tidings.plans.backfill import read_backfill

    os.makedirs(f"{scratch}/in")
    _drop_file(spark, _records(spark, 0, 400, topics=("Trend", "Trend", "Trend", "Tweet.AAPL")), f"{scratch}/in", "a")
    out = f"{scratch}/posts"
    S.run_to_end(S.start_backfill(_stream(spark, f"{scratch}/in"), out, f"{scratch}/ck", files_per_topic=3))
    assert 1 < len(glob.glob(f"{out}/v=0/*/topic=Trend/*.parquet")) <= 3
    assert _sorted(read_backfill(spark, out)) == _sorted(R.ingest_records(spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/in/a.parquet")))
    with pytest.raises(ValueError, match="another checkpoint"):
        S.start_backfill(_stream(spark, f"{scratch}/in"), out, f"{scratch}/other")


def test_compaction_rewrites_only_ranges_with_changes(spark, scratch, monkeypatch):
    from tidings.plans import upserts as U

    monkeypatch.setattr(U, "RANGE", 10)
    root = f"{scratch}/store"
    written = []
    for batch, (start, count) in enumerate(((0, 40), (36, 8), (4, 2))):
        U.write_change_set(_records(spark, start, count), root, batch)
        want = sorted(map(tuple, U.current_store(spark, root).collect()))
        base = U.compact_store(spark, root)
        assert sorted(map(tuple, U.current_store(spark, root).collect())) == want
        written.append({os.path.basename(p) for p in glob.glob(f"{base}/topic=*/range=*")})
    every = {f"range={p}-{k}" for p in (0, 1) for k in range(4)}
    assert written == [every, {f"range={p}-{k}" for p in (0, 1) for k in (3, 4)}, {"range=0-0"}]
    assert U.compact_store(spark, root).endswith(base)


def test_first_compaction_looks_for_no_changed_ranges(spark, scratch, monkeypatch):
    from tidings.plans import upserts as U

    root = f"{scratch}/store"
    looked_at = []
    with_range = U._with_range
    monkeypatch.setattr(U, "_with_range", lambda rows: looked_at.append("_written" in rows.columns) or with_range(rows))
    U.write_change_set(_records(spark, 0, 12), root, 0)
    U.compact_store(spark, root)
    assert looked_at == [False]  # only the merged store is divided into ranges
    U.write_change_set(_records(spark, 6, 12), root, 1)
    U.compact_store(spark, root)
    assert looked_at == [False, True, False]
    assert U.current_store(spark, root).count() == 12


def test_merging_shuffles_incoming_posts_once(spark, scratch, capsys):
    import re

    from tidings.plans import upserts as U

    U.write_change_set(_records(spark, 0, 12), f"{scratch}/old", 0)
    initial = f"{scratch}/initial"
    U.current_store(spark, f"{scratch}/old").write.parquet(initial)
    records = _records(spark, 6, 12)
    U.write_change_set(records.unionByName(records), f"{scratch}/store", 0)  # each record delivered twice
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        store = U.current_store(spark, f"{scratch}/store", initial)
        capsys.readouterr()
        store.explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert store.count() == store.select("topic", "partition", "offset").distinct().count() == 12
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Whole posts (a text, or the newest of an identity so far) cross the network once
    # from the store and once from the changes; the other shuffles hold identities.
    assert len([columns for columns in shuffled if "text#" in columns or "Ordering#" in columns]) == 2, shuffled
