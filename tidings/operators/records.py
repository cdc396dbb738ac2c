"""Topic records: decode, parse, flatten, deduplicate, validate.

All steps are narrow projections except the identity deduplication, which
shuffles on (topic, partition, offset) with a map-side partial aggregate, so a
replayed export costs one exchange and nothing is held per group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidings.operators.offsets import first_deliveries
from tidings.schema import (
    IDENTITY,
    POST_FIELDS,
    POST_SCHEMA,
    POST_TABLE_COLUMNS,
    SUBSCRIBED_TOPICS,
)

CORRUPT_FIELD = "_unreadable"
_POST_SCHEMA_WITH_CORRUPT = StructType([*POST_SCHEMA.fields, StructField(CORRUPT_FIELD, StringType())])

# Spark's parser also takes single quotes and NaN, which JSON has not.
JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_envelope(records: DataFrame) -> DataFrame:
    """Readable payload text next to the record identity and record time."""
    return records.select(
        "topic", "partition", "offset", payload_text(F.col("value")).alias("value"), "timestamp"
    )


def subscribed(records: DataFrame, topics: Iterable[str] = SUBSCRIBED_TOPICS) -> DataFrame:
    """Keep the listed topics only (exact names). Filtering on the raw column
    lets the predicate reach the Parquet scan, before any payload is parsed."""
    return records.where(F.col("topic").isin(list(topics)))


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset). Copies of an identity are equal
    rows, so any copy may be kept. A stream remembers the ranges of offsets it
    has seen, so what is delivered again adds nothing."""
    if records.isStreaming:
        return first_deliveries(records)
    return records.dropDuplicates(list(IDENTITY))


def parse_post(text: Column, keep_unreadable: bool = False) -> Column:
    """Permissive typed parse of one JSON post.

    Extra keys are ignored; a missing key or a value that cannot be read as its
    type gives null for that field. With ``keep_unreadable`` the struct also has
    ``_unreadable``, which holds the raw text when the payload is not a readable
    post (not one JSON object, or a field of the wrong type).
    """
    if not keep_unreadable:
        return F.from_json(text, POST_SCHEMA, JSON_ONLY)
    return F.from_json(text, _POST_SCHEMA_WITH_CORRUPT, {**JSON_ONLY, "columnNameOfCorruptRecord": CORRUPT_FIELD})


def parse_posts(records: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Add ``post``, the parsed payload, keeping every other column."""
    return records.withColumn("post", parse_post(payload_text(F.col("value")), keep_unreadable))


def one_object(text: Column) -> Column:
    """Whether a text is one JSON object with nothing before or after it.

    The parser stops after the first value. As the first element of an array
    with a second one, the text must leave the array whole.
    """
    length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return text.rlike(r"^\s*\{") & F.coalesce(length == 2, F.lit(False))


def unreadable(post: Column, value: Column) -> Column:
    """True when a record's payload is not a readable post: no payload, an empty
    one, text that is not one JSON object, or a field of the wrong type."""
    return (
        value.isNull()
        | (F.length(value) == 0)
        | post.isNull()
        | post.getField(CORRUPT_FIELD).isNotNull()
        | ~one_object(value)
    )


def flatten_posts(parsed: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """The stored layout: identity, the 12 post fields, record time."""
    fields = [F.col("post").getField(name).alias(name) for name in POST_FIELDS]
    return parsed.select("topic", "partition", "offset", *fields, "timestamp", *extra)


def ingest_records(
    records: DataFrame,
    topics: Iterable[str] = SUBSCRIBED_TOPICS,
    raw_payload: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """Subscribed topics, one row per identity, parsed and flattened.

    Order matters for cost: the topic filter runs on the scan, the
    deduplication shuffles only identity plus payload, and each payload is
    parsed once. With ``raw_payload`` a ``raw_value`` column keeps the decoded
    payload of records that are not a readable post (null otherwise).

    ``dedupe=False`` skips the identity deduplication, for sources that never
    deliver an identity twice (a Kafka source under one checkpoint) and for tables
    whose readers remove copies.
    """
    # Only the columns the post table needs reach the deduplication exchange.
    rows = subscribed(records, topics).select("topic", "partition", "offset", "value", "timestamp")
    if dedupe:
        rows = dedupe_records(rows)
    if not raw_payload:
        return flatten_posts(parse_posts(rows))
    text = payload_text(F.col("value"))
    parsed = rows.withColumn("_text", text).withColumn("post", parse_post(F.col("_text"), True))
    raw = F.when(unreadable(F.col("post"), F.col("_text")), F.col("_text")).alias("raw_value")
    return flatten_posts(parsed.withColumn("raw_value", raw), extra=["raw_value"])


def quarantine(records: DataFrame, topics: Iterable[str] = SUBSCRIBED_TOPICS) -> DataFrame:
    """Records of the subscribed topics whose payload is not a readable post,
    one per identity, with the decoded payload kept for inspection."""
    rows = subscribed(records, topics).select("topic", "partition", "offset", "value", "timestamp")
    text = payload_text(F.col("value"))
    parsed = rows.withColumn("value", text).withColumn("post", parse_post(F.col("value"), True))
    bad = parsed.where(unreadable(F.col("post"), F.col("value")))
    # Only the few bad records are shuffled and remembered to remove copies.
    return dedupe_records(bad.select("topic", "partition", "offset", "value", "timestamp"))


def to_document(rows: DataFrame, columns: Iterable[str], name: str = "document") -> Column:
    """A JSON object of ``columns`` that keeps nulls; timestamps as ISO-8601
    with microseconds and offset."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.to_json(F.struct(*[rows[c] for c in columns]), options).alias(name)


def store_documents(store: DataFrame) -> DataFrame:
    """Each stored post as (doc_id, document) with its other 16 columns."""
    return store.select("doc_id", to_document(store, POST_TABLE_COLUMNS))


def tag_category(pairs: DataFrame, key: str = "key", record: str = "record") -> DataFrame:
    """(category, record) pairs to the record itself with ``category = key``.

    The key overwrites any category the record had, even when it is null; a
    null record gives all-null fields.
    """
    rec = F.col(record)
    tagged = F.when(rec.isNotNull(), rec.withField("category", F.col(key)))
    fields = pairs.schema[record].dataType.fieldNames()
    if "category" not in fields:
        fields = [*fields, "category"]
    return pairs.select(tagged.alias("_r")).select(*[F.col("_r").getField(f).alias(f) for f in fields])
