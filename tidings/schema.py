"""Record layouts shared by the sources, operators and jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The topics the ingest subscribes to, in their documented order. Names match
# exactly: case matters and nothing is trimmed.
SUBSCRIBED_TOPICS = (
    "Financial",
    "Trend",
    "Tweet.AAPL",
    "Tweet.MSFT",
    "Tweet.GOOGL",
    "Tweet.GS",
    "Tweet.WMT",
)

# The 12-field JSON post carried in a record's payload, in payload order.
# Both spellings, "favourites" and "favorite", are part of the wire format.
POST_SCHEMA = StructType(
    [
        StructField("created_at", StringType()),
        StructField("user_name", StringType()),
        StructField("user_screen_name", StringType()),
        StructField("user_favourites_count", IntegerType()),
        StructField("user_followers_count", IntegerType()),
        StructField("user_friends_count", IntegerType()),
        StructField("user_statuses_count", IntegerType()),
        StructField("favorite_count", IntegerType()),
        StructField("quote_count", IntegerType()),
        StructField("reply_count", IntegerType()),
        StructField("retweet_count", IntegerType()),
        StructField("text", StringType()),
    ]
)
POST_FIELDS = tuple(f.name for f in POST_SCHEMA.fields)

# A record's identity: a topic partition and the position inside it.
IDENTITY = ("topic", "partition", "offset")

# Columns a topic source delivers, as a Kafka source or a replayed export has them.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# The per-topic post table: identity, the 12 post fields, record time.
POST_TABLE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        *POST_SCHEMA.fields,
        StructField("timestamp", TimestampType()),
    ]
)
POST_TABLE_COLUMNS = tuple(f.name for f in POST_TABLE_SCHEMA.fields)

# The post store: a document id in front of the post table's columns.
STORE_SCHEMA = StructType([StructField("doc_id", StringType()), *POST_TABLE_SCHEMA.fields])
STORE_COLUMNS = tuple(f.name for f in STORE_SCHEMA.fields)
