"""Runnable jobs over a folder of tables.

Each function takes a session and the folder holding the input tables
(``{root}/{name}.parquet``), runs one job over the whole of its tables and
returns the result as a DataFrame. Jobs that store a table write it under a
fresh folder in the session's checkpoint root (``spark.checkpoint.dir``) and
return what was written, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidings.functions.text import tokens
from tidings.operators import guessed_lemmas as guessed
from tidings.operators import lexicons as X
from tidings.operators import phrases, slips
from tidings.operators import records as R
from tidings.operators import text as T
from tidings.operators.definitions import defined_abbreviations
from tidings.operators.offsets import lost_ranges
from tidings.plans import activity as A
from tidings.plans import clean as C
from tidings.plans import delays, drift, influence, mentions, tickers
from tidings.plans import store as S
from tidings.plans import summaries as M
from tidings.plans import upserts as U
from tidings.plans.backfill import read_backfill
from tidings.plans.parallel import spread
from tidings.schema import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    POST_TABLE_COLUMNS,
    POST_TABLE_SCHEMA,
    STORE_COLUMNS,
    STORE_SCHEMA,
)
from tidings.session import new_run_folder
from tidings.sinks.tables import write_partitioned
from tidings.sources import tables as src
from tidings.streaming import jobs as stream

log = logging.getLogger(__name__)


# Input bytes per micro-batch when a job replays a table as a stream: large
# enough that a 100 TB history takes about 1,600 batches, small enough that
# one batch's exchange and state commit stay routine.
BATCH_BYTES = 64 * 1024**3


# Size of the files that a micro-batch writes, as far as its rows are spread evenly.
FILE_BYTES = 256 * 1024**2


def _files_per_topic(spark: SparkSession, root: str) -> int:
    """Files for a batch that one topic fills; without this every task writes one for each topic."""
    return max(1, -(-min(src.table_bytes(spark, root, "envelopes"), BATCH_BYTES) // FILE_BYTES))


def _lexicons(spark: SparkSession, root: str) -> T.Lexicons:
    return T.Lexicons.from_tables(spark, root)


def _posts_text(spark: SparkSession, root: str) -> DataFrame:
    return spread(src.read_store(spark, root).select("doc_id", "text"))


def _read_back(spark: SparkSession, path: str, schema: StructType, columns) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*columns)


# --- records ----------------------------------------------------------------


def decode_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record's payload as UTF-8 text, next to its identity and record time."""
    return R.decode_envelope(src.read_envelopes(spark, root))


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record (all topics, repeats kept) with its payload parsed into the 12 post columns."""
    return R.flatten_posts(R.parse_posts(src.read_envelopes(spark, root)))


def dedupe_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """The topic records with copies removed: one row per (topic, partition, offset)."""
    return R.dedupe_records(src.read_envelopes(spark, root)).select(*ENVELOPE_COLUMNS)


def to_document(spark: SparkSession, root: str) -> DataFrame:
    """Each stored post as a JSON document that keeps null fields."""
    return R.store_documents(src.read_store(spark, root))


def tag_category(spark: SparkSession, root: str) -> DataFrame:
    """Each (category, record) pair as the record with its category set to the pair's key."""
    return R.tag_category(src.read_table(spark, root, "keyed_records")).select(
        "post_id", "text", "category", "score"
    )


# --- ingest -----------------------------------------------------------------


def _ingest(spark: SparkSession, root: str, job: str, steps=None) -> DataFrame:
    run = new_run_folder(spark, job)
    lexicons = _lexicons(spark, root) if steps else None
    query = stream.start_ingest(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/posts",
        f"{run}/checkpoint",
        steps=steps,
        lexicons=lexicons,
        trigger="available_now",
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(query)
    return _read_back(spark, f"{run}/posts", POST_TABLE_SCHEMA, POST_TABLE_COLUMNS)


def _backfill(spark: SparkSession, root: str, run: str, raw_payload: bool = False) -> DataFrame:
    query = stream.start_backfill(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/posts",
        f"{run}/checkpoint",
        raw_payload=raw_payload,
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(query)
    extra = [StructField("raw_value", StringType())] if raw_payload else []
    return read_backfill(spark, f"{run}/posts", StructType([*POST_TABLE_SCHEMA.fields, *extra]))


def ingest_topics_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic records into the per-topic post table (run until caught up)."""
    return _ingest(spark, root, "ingest-stream")


def ingest_topics_backfill(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Replay every available record once into the post table, then stop.

    ``run`` names the folder of the table and its checkpoint; another call with
    the same one adds only new records. By default each call takes a fresh one.
    """
    return _backfill(spark, root, run or new_run_folder(spark, "ingest-backfill"))


def ingest_with_raw_payload(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The backfill, plus the decoded payload of every record that is not a readable post."""
    return _backfill(spark, root, run or new_run_folder(spark, "ingest-raw"), raw_payload=True)


def clean_stream(spark: SparkSession, root: str) -> DataFrame:
    """The streaming ingest with the default cleaning chain applied before storing."""
    return _ingest(spark, root, "clean-stream", steps=C.DEFAULT_STEPS)


def quarantine_malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Records of the subscribed topics whose payload is not a readable post, in
    their own table; the post table beside it gets every record, these included."""
    run = new_run_folder(spark, "quarantine")
    posts = stream.start_ingest(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/posts",
        f"{run}/posts-checkpoint",
        trigger="available_now",
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(posts)
    query = stream.start_quarantine(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/quarantine",
        f"{run}/checkpoint",
        trigger="available_now",
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(query)
    columns = ["topic", "partition", "offset", "value", "timestamp"]
    schema = StructType([f for f in ENVELOPE_SCHEMA.fields if f.name in columns and f.name != "value"]
                        + [StructField("value", StringType())])
    return _read_back(spark, f"{run}/quarantine", schema, columns)


def topic_source(spark: SparkSession, root: str) -> DataFrame:
    """The raw records of the subscribed topics as a checkpointed stream delivers them."""
    run = new_run_folder(spark, "topic-source")
    query = stream.start_capture(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/records",
        f"{run}/checkpoint",
        trigger="available_now",
    )
    stream.run_to_end(query)
    return _read_back(spark, f"{run}/records", ENVELOPE_SCHEMA, ENVELOPE_COLUMNS)


def topic_routing(spark: SparkSession, root: str) -> DataFrame:
    """One query routing each subscribed topic's records to its own folder, once per identity."""
    run = new_run_folder(spark, "topic-routing")
    query = stream.start_routing(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/topics",
        f"{run}/checkpoint",
        trigger="available_now",
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(query)
    return _read_back(spark, f"{run}/topics", ENVELOPE_SCHEMA, ENVELOPE_COLUMNS)


def document_sink(spark: SparkSession, root: str) -> DataFrame:
    """Each post as a JSON document in its topic's collection, one per identity."""
    run = new_run_folder(spark, "documents")
    query = stream.start_documents(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/checkpoint",
        output=f"{run}/collections",
        trigger="available_now",
        files_per_topic=_files_per_topic(spark, root),
    )
    stream.run_to_end(query)
    schema = StructType(
        [*[f for f in POST_TABLE_SCHEMA.fields if f.name in ("topic", "partition", "offset")],
         StructField("document", StringType())]
    )
    return _read_back(spark, f"{run}/collections", schema, ["topic", "partition", "offset", "document"])


# --- post store -------------------------------------------------------------


def dedupe_posts_store(spark: SparkSession, root: str) -> DataFrame:
    """The post store without retried inserts, written back partitioned by topic."""
    out = f"{new_run_folder(spark, 'dedupe-store')}/store"
    write_partitioned(S.dedupe_store(src.read_store(spark, root)), out)
    return _read_back(spark, out, STORE_SCHEMA, STORE_COLUMNS)


def upsert_posts_store(spark: SparkSession, root: str) -> DataFrame:
    """Stream the topic records into the post store as per-batch change sets,
    then compact them into the store."""
    run = new_run_folder(spark, "upsert-store")
    initial = src.table_path(root, "stored_posts")
    query = stream.start_store_upserts(
        src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/store",
        f"{run}/checkpoint",
        trigger="available_now",
    )
    stream.run_to_end(query)
    U.compact_store(spark, f"{run}/store", initial)
    return U.current_store(spark, f"{run}/store", initial)


# --- activity -----------------------------------------------------------------


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that most posts of each topic and day use."""
    posts = R.ingest_records(src.read_envelopes(spark, root))
    return A.trending_words(C.clean(posts, _lexicons(spark, root), C.DEFAULT_STEPS))


def _summary(spark: SparkSession, root: str, job: str, summary: M.Summary, run: str | None) -> DataFrame:
    """Stream the records into a summary, and write the table it comes to."""
    run = run or new_run_folder(spark, job)
    records = src.stream_envelopes(spark, root, max_bytes_per_trigger=BATCH_BYTES)
    query = stream.start_summary(records, f"{run}/summary", f"{run}/checkpoint", summary, trigger="available_now")
    stream.run_to_end(query)
    found = M.read_summary(spark, f"{run}/summary", summary)
    if found is None:  # no files yet
        found = summary.of(R.ingest_records(spark.createDataFrame([], ENVELOPE_SCHEMA)))
    out = new_run_folder(spark, job)
    found.write.parquet(out)
    return spark.read.parquet(out)


def hourly_topic_activity(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Posts, distinct authors and engagement of each topic, hour by hour.

    ``run`` names the folder of the counts and their checkpoint; another call with
    the same one adds only new records. By default each call takes a fresh one.
    """
    return _summary(spark, root, "hourly-activity", M.HourlyActivity(), run)


def track_user_profiles(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """The current profile of every posting account; ``run`` as for ``hourly_topic_activity``."""
    return _summary(spark, root, "user-profiles", M.UserProfiles(), run)


def author_sessions(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Each account's sessions of continuous posting; ``run`` as for ``hourly_topic_activity``."""
    return _summary(spark, root, "author-sessions", M.AuthorSessions(), run)


def find_lost_records(spark: SparkSession, root: str) -> DataFrame:
    """Every range of offsets that the subscribed topics lack, to fetch those records again."""
    return lost_ranges(R.subscribed(src.read_envelopes(spark, root)))


def payload_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and value types each topic's payloads have, day by day."""
    return drift.payload_drift(R.subscribed(src.read_envelopes(spark, root)))


def reconcile_posts_store(spark: SparkSession, root: str) -> DataFrame:
    """Records that the post store lacks, holds wrongly or twice, and documents without a record."""
    return A.reconcile_store(R.ingest_records(src.read_envelopes(spark, root)), src.read_store(spark, root))


def mentions_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every mention of an account with how that account stood at that moment."""
    return mentions.mentions_with_profiles(R.ingest_records(src.read_envelopes(spark, root)))


def feed_delay(spark: SparkSession, root: str) -> DataFrame:
    """How long posts take to reach their topic: median and 95th percentile of each day."""
    return delays.feed_delay(R.ingest_records(src.read_envelopes(spark, root)))


def related_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Tickers that posts name together, and how much more often than by chance."""
    return tickers.related_tickers(R.ingest_records(src.read_envelopes(spark, root)))


def rank_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Every account's influence, from who mentions whom."""
    return influence.rank_accounts(R.ingest_records(src.read_envelopes(spark, root)))


# --- lexicons ---------------------------------------------------------------


def lexicon_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each abbreviation file as key -> expansion, the last line for a key winning."""
    return X.abbreviation_lexicons(src.read_table(spark, root, "abbreviation_lines"))


def load_abbreviation_lexicons(spark: SparkSession, root: str) -> DataFrame:
    """The single abbreviation lexicon, common list before financial list."""
    return X.merged_abbreviations(src.read_table(spark, root, "abbreviation_lines"))


def lexicon_invert(spark: SparkSession, root: str) -> DataFrame:
    """Emoji symbol -> name and underscored label, the last listed name winning."""
    return X.invert_emoji_names(src.read_table(spark, root, "emoji_names"))


def contraction_variants(spark: SparkSession, root: str) -> DataFrame:
    """Contractions plus straight-apostrophe and sentence-case spellings."""
    return X.contraction_variants(src.read_table(spark, root, "contractions"))


def emoticon_variants(spark: SparkSession, root: str) -> DataFrame:
    """Emoticon faces in both hyphen spellings with underscored labels."""
    return X.emoticon_variants(src.read_table(spark, root, "emoticons"))


def lemma_table_top_pos(spark: SparkSession, root: str) -> DataFrame:
    """One reading (part of speech and lemma) per word form: its top-ranked one."""
    return X.lemma_top_pos(src.read_table(spark, root, "lemma_forms"))


# --- text -------------------------------------------------------------------


def _text_job(op, needs_lexicons=False, **options):
    def job(spark: SparkSession, root: str) -> DataFrame:
        lexicons = {"lexicons": _lexicons(spark, root)} if needs_lexicons else {}
        return op(_posts_text(spark, root), "text", **options, **lexicons)

    job.__name__ = op.__name__
    job.__doc__ = op.__doc__ or f"Each stored post's doc_id and text after the {op.__name__} step."
    return job


lowercase = _text_job(T.lowercase)
strip_punctuation = _text_job(T.strip_punctuation)
strip_urls = _text_job(T.strip_urls)
strip_html = _text_job(T.strip_html)
strip_mentions = _text_job(T.strip_mentions)
strip_hashtags = _text_job(T.strip_hashtags)
squeeze_spaces = _text_job(T.squeeze_spaces)
strip_emoji = _text_job(T.strip_emoji)
strip_emoji_reference_ranges = _text_job(T.strip_emoji, legacy_ranges=True)
strip_emoticons = _text_job(T.strip_emoticons, needs_lexicons=True)
emoji_to_words = _text_job(T.emoji_to_words, needs_lexicons=True)
emoticons_to_words = _text_job(T.emoticons_to_words, needs_lexicons=True)
expand_contractions = _text_job(T.expand_contractions, needs_lexicons=True)
expand_abbreviations = _text_job(T.expand_abbreviations, needs_lexicons=True)
drop_stop_words = _text_job(T.drop_stop_words, needs_lexicons=True)
lemmatize = _text_job(T.lemmatize, needs_lexicons=True)


def lemmatize_in_context(spark: SparkSession, root: str) -> DataFrame:
    """Each stored post's words as the lemmas they have in their sentence; the
    tagger learns from the table of tagged tokens."""
    from tidings.operators import tagging

    weights = tagging.learn_tagger(src.read_table(spark, root, "tagged_tokens"))
    return tagging.lemmatize_in_context(_posts_text(spark, root), weights, src.read_table(spark, root, "lemma_forms"))


def correct_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Correct rare words to frequent words one edit away, learned from the
    whole post store."""
    from tidings.operators.spelling import correct_spelling as correct

    return correct(_posts_text(spark, root), "text")


def correct_spelling_in_context(spark: SparkSession, root: str) -> DataFrame:
    """Correct each stored post's slips as its other words suggest, learned from posts
    that an editor corrected. Words of the lexicons and usual words of the posts are right."""
    posts = _posts_text(spark, root)
    lexicon = slips.usual_words(posts)
    for table, column in (("lemma_forms", "form"), ("stop_words", "word"), ("contractions", "phrase")):
        lexicon = lexicon.unionByName(src.read_table(spark, root, table).select(F.col(column).alias("word")))
    return slips.correct_in_context(posts, slips.learn_corrector(src.read_table(spark, root, "corrected_tokens"), lexicon))


def expand_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Market notes with their abbreviations written out, also those of several words."""
    lexicon = phrases.phrase_lexicon(load_abbreviation_lexicons(spark, root))
    notes = spread(src.read_table(spark, root, "market_notes").select("note_id", "text"))
    return phrases.expand_phrases(notes, {r["phrase"]: r["value"] for r in lexicon.collect()})


def mine_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """Abbreviations that market notes define, with the number of notes that do."""
    return defined_abbreviations(src.read_table(spark, root, "market_notes"))


def guess_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """The words of cleaned posts that the lemma table lacks, with their likely lemma.

    Logs how many listed lemmas are guessed right when they are held out.
    """
    lemmas = lemma_table_top_pos(spark, root)
    log.info("held-out lemmas guessed right: %.1f%%", 100 * guessed.held_out_accuracy(lemmas))
    cleaned = C.clean(_posts_text(spark, root), _lexicons(spark, root), C.DEFAULT_STEPS)
    words = cleaned.select(F.explode(F.array_distinct(tokens("text"))).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
    counted = words.groupBy("word").agg(F.count("*").alias("posts"))
    unlisted = counted.join(lemmas.select(F.col("form").alias("word")), "word", "left_anti")
    return guessed.guess_lemmas(unlisted, guessed.learn_endings(lemmas)).select("word", "posts", "lemma")


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Each stored post's whitespace-separated tokens."""
    return T.tokenize(_posts_text(spark, root), "text", "tokens").select("doc_id", "tokens")


def token_positions(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of each stored post, with its position."""
    return T.token_positions(_posts_text(spark, root), "doc_id", "text")


def lemmatize_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stored posts lemmatized as a checkpointed stream."""
    run = new_run_folder(spark, "lemmatize-stream")
    query = stream.start_lemmatize(
        src.stream_store(spark, root, max_bytes_per_trigger=BATCH_BYTES),
        f"{run}/lemmas",
        f"{run}/checkpoint",
        _lexicons(spark, root),
        trigger="available_now",
    )
    stream.run_to_end(query)
    return stream.lemmatized(spark, f"{run}/lemmas", STORE_SCHEMA).select("doc_id", "text")


# --- cleaning chains ----------------------------------------------------------


def _clean_table(spark: SparkSession, root: str, job: str, steps) -> DataFrame:
    cleaned = C.clean(spread(src.read_store(spark, root)), _lexicons(spark, root), steps)
    out = f"{new_run_folder(spark, job)}/posts"
    write_partitioned(cleaned, out)
    return _read_back(spark, out, STORE_SCHEMA, ["doc_id", "text"])


def clean_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Clean every stored post with the default chain; writes the whole store."""
    return _clean_table(spark, root, "clean-corpus", C.DEFAULT_STEPS)


def clean_corpus_with_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """The default cleaning chain plus lemmas; writes the whole store."""
    return _clean_table(spark, root, "clean-lemmas", C.LEMMA_STEPS)


def clean_corpus_named_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning that turns emoji and emoticons into word labels instead of deleting them."""
    return C.clean(_posts_text(spark, root), _lexicons(spark, root), C.NAMED_SYMBOL_STEPS)



