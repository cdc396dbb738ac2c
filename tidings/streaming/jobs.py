"""Streaming jobs over topic records and the post store.

Every job is one query with a checkpoint. Restarting a stopped query resumes
from its checkpoint: the file sink's commit log keeps a replayed batch from
being written twice, and the state store keeps the ranges of offsets seen so
far, so records delivered twice are stored once. Nothing is
dropped for lateness: no watermark is involved, since late and even
pre-epoch record times are valid data here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidings.operators import records as R
from tidings.operators.text import Lexicons, lemmatize
from tidings.plans.backfill import store_new_posts
from tidings.plans.clean import DEFAULT_STEPS, clean
from tidings.plans.summaries import Summary, add_batch
from tidings.plans.upserts import source_name, write_change_set
from tidings.schema import ENVELOPE_COLUMNS, SUBSCRIBED_TOPICS
from tidings.sinks import versions
from tidings.sinks.documents import DocumentWriter
from tidings.sinks.tables import files_per_topic as regroup_files
from tidings.session import use_disk_state
from tidings.sinks.tables import refuse_new_checkpoint, start_files


def _start_batches(
    df: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None], trigger: str | None
) -> StreamingQuery:
    """Hand each micro-batch and its number to ``write``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_ingest(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    steps: Iterable | None = None,
    lexicons: Lexicons | None = None,
    raw_payload: bool = False,
    trigger: str | None = None,
    dedupe: bool = True,
    files_per_topic: int | None = None,
) -> StreamingQuery:
    """Parse the subscribed topics' records into a post table partitioned by topic.

    ``steps`` (e.g. ``DEFAULT_STEPS``) cleans the text before it is stored;
    ``raw_payload`` adds ``raw_value`` for records that are not a readable post.

    ``dedupe`` keeps the ranges of seen offsets in the state store so that records
    delivered twice (replayed exports) are stored once. A Kafka source under one
    checkpoint delivers each offset once and the file sink ignores a replayed
    batch, so ``dedupe=False`` is safe there and keeps the query stateless.

    ``files_per_topic`` bounds the files each micro-batch writes per topic
    (otherwise every task writes one file per topic it holds).
    """
    topics = tuple(topics)
    posts = R.ingest_records(records, topics, raw_payload, dedupe)
    if steps:
        posts = clean(posts, lexicons, steps)
    if files_per_topic:
        posts = regroup_files(posts, files_per_topic, len(topics))
    return start_files(posts, checkpoint, "topic", trigger, output)


def start_backfill(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    raw_payload: bool = False,
    files_per_topic: int = 1,
) -> StreamingQuery:
    """Load all available records into a post table, then stop; another start adds only new ones.

    The rows are those of ``start_ingest``. Identities are looked up in the table
    itself instead of a state store. Read it with ``tidings.plans.backfill.read_backfill``.
    """
    refuse_new_checkpoint(records.sparkSession, f"{output}/v=0", output, checkpoint)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        store_new_posts(batch, output, epoch_id, topics, raw_payload, files_per_topic)

    return _start_batches(records, checkpoint, write_batch, "available_now")


def start_clean_ingest(records, output, checkpoint, lexicons, trigger=None, steps=DEFAULT_STEPS):
    """``start_ingest`` with the default cleaning chain before the sink."""
    return start_ingest(records, output, checkpoint, steps=steps, lexicons=lexicons, trigger=trigger)


def start_capture(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
) -> StreamingQuery:
    """Store the raw records of the subscribed topics as delivered (repeats kept)."""
    raw = R.subscribed(records, topics).select(*ENVELOPE_COLUMNS)
    return start_files(raw, checkpoint, None, trigger, output)


def start_routing(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
    files_per_topic: int | None = None,
) -> StreamingQuery:
    """One query routes each subscribed topic to its own folder, ``topic=<name>``;
    other topics are filtered at the source and get no folder. Each identity is
    written once."""
    topics = tuple(topics)
    raw = R.dedupe_records(R.subscribed(records, topics).select(*ENVELOPE_COLUMNS))
    if files_per_topic:
        raw = regroup_files(raw, files_per_topic, len(topics))
    return start_files(raw, checkpoint, "topic", trigger, output)


def start_quarantine(
    records: DataFrame,
    output: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
    files_per_topic: int | None = None,
) -> StreamingQuery:
    """Set aside records whose payload is not a readable post, in their own table."""
    topics = tuple(topics)
    bad = R.quarantine(records, topics)
    if files_per_topic:
        bad = regroup_files(bad, files_per_topic, len(topics))
    return start_files(bad, checkpoint, "topic", trigger, output)


def document_rows(records: DataFrame, topics: Iterable[str] = SUBSCRIBED_TOPICS) -> DataFrame:
    """(topic, partition, offset, document) for each identity; the document has
    the 12 post fields and the record time, nulls kept."""
    posts = R.ingest_records(records, topics)
    fields = [c for c in posts.columns if c not in ("topic", "partition", "offset")]
    return posts.select("topic", "partition", "offset", R.to_document(posts, fields))


def start_documents(
    records: DataFrame,
    checkpoint: str,
    output: str | None = None,
    client_factory=None,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
    files_per_topic: int | None = None,
) -> StreamingQuery:
    """Store each post as a document in its topic's collection.

    With ``client_factory`` documents are upserted into a document store by
    identity; otherwise each collection is the folder ``topic=<name>`` of a
    table at ``output``.
    """
    topics = tuple(topics)
    docs = document_rows(records, topics)
    if client_factory is None:
        if output is None:
            raise ValueError("give an output folder or a document-store client factory")
        if files_per_topic:
            docs = regroup_files(docs, files_per_topic, len(topics))
        return start_files(docs, checkpoint, "topic", trigger, output)
    return _start_batches(docs, checkpoint, DocumentWriter(client_factory), trigger)


def start_summary(
    records: DataFrame,
    output: str,
    checkpoint: str,
    summary: Summary,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep a summary of the subscribed topics' posts up to date as they arrive.

    Each micro-batch adds its partial results; late and repeated records count
    as in ``start_ingest``. Read it with ``tidings.plans.summaries.read_summary``.
    """
    spark = records.sparkSession
    refuse_new_checkpoint(spark, f"{output}/batches/v=0", output, checkpoint)
    use_disk_state(spark)
    return _start_batches(
        R.ingest_records(records, topics), checkpoint, lambda batch, number: add_batch(batch, output, number, summary), trigger
    )


def start_lemmatize(
    store: DataFrame,
    output: str,
    checkpoint: str,
    lexicons: Lexicons,
    column: str = "text",
    trigger: str | None = None,
) -> StreamingQuery:
    """Lemmatize stored posts as they arrive; read them with ``lemmatized``.

    A lexicon small enough for the plan makes this a projection. A larger one is
    joined to each micro-batch, which is written to a numbered folder once.
    """
    if lexicons.lemma_map() is not None:
        return start_files(lemmatize(store, column, lexicons=lexicons), checkpoint, None, trigger, output)

    batches = f"{output}/{source_name(checkpoint)}"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        if not versions.version_complete(batch.sparkSession, batches, epoch_id):
            lemmatize(batch, column, lexicons=lexicons).write.parquet(versions.new_attempt(batches, epoch_id))

    return _start_batches(store, checkpoint, write_batch, trigger)


def lemmatized(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """What ``start_lemmatize`` has written to ``output``, whichever way it took."""
    if versions.folder_exists(spark, f"{output}/_spark_metadata"):
        return spark.read.schema(schema).parquet(output)
    sources = [s for s in versions.subfolders(spark, output) if s.startswith("source-")]
    paths = [p for s in sources for p in versions.complete_versions(spark, f"{output}/{s}").values()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class StoreUpserts:
    """``foreachBatch`` function recording each micro-batch as a change set of
    the post store (see ``tidings.plans.upserts``)."""

    def __init__(self, store_root: str, topics=SUBSCRIBED_TOPICS, source: str = ""):
        self.store_root = store_root
        self.source = source
        self.topics = tuple(topics)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        write_change_set(batch, self.store_root, epoch_id, self.topics, self.source)


def start_store_upserts(
    records: DataFrame,
    store_root: str,
    checkpoint: str,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    trigger: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of records into the post store kept at ``store_root``.
    Read it with ``tidings.plans.upserts.current_store``; compact it with
    ``compact_store``."""
    return _start_batches(records, checkpoint, StoreUpserts(store_root, topics, source=checkpoint), trigger)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
