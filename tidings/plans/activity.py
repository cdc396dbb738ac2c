"""What happens on the topics: trending words, and whether the post store holds
what the topics delivered.

All take posts as ``tidings.operators.records.ingest_records`` gives them, one
row per record identity. Each is one aggregation that combines rows before they
are shuffled, so a busy topic or account doesn't gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.text import tokens
from tidings.functions.times import utc_date
from tidings.schema import IDENTITY, POST_FIELDS


def trending_words(cleaned: DataFrame, places: int = 10) -> DataFrame:
    """The words that most posts of a topic use on a day: (topic, day, rank, word, posts).

    A post counts once however often it repeats a word; ties go to the smaller word.
    """
    words = cleaned.select("topic", utc_date("timestamp").alias("day"), F.explode(F.array_distinct(tokens("text"))).alias("word"))
    counted = words.groupBy("topic", "day", "word").agg(F.count("*").alias("posts"))
    order = Window.partitionBy("topic", "day").orderBy(F.desc("posts"), "word")
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
    return ranked.select("topic", "day", "rank", "word", "posts")


def reconcile_store(posts: DataFrame, store: DataFrame) -> DataFrame:
    """Identities that the store doesn't hold exactly once with the right content.

    status is ``missing`` (no document), ``unmatched`` (no record), ``differs``
    (a document with other content) or ``repeated`` (several right documents).
    Legacy documents without an identity are left out.
    """
    content = F.struct(*POST_FIELDS, "timestamp").alias("content")
    stored = store.where("partition is not null and offset is not null")
    both = posts.select(*IDENTITY, content, F.lit(0).alias("document")).unionByName(
        stored.select(*IDENTITY, content, F.lit(1).alias("document"))
    )
    met = both.groupBy(*IDENTITY).agg(
        F.sum("document").alias("documents"),
        F.min("document").alias("least"),
        # The smallest and largest content are equal only if all are.
        F.min("content").eqNullSafe(F.max("content")).alias("same"),
    )
    status = (
        F.when(F.col("documents") == 0, "missing")
        .when(F.col("least") == 1, "unmatched")
        .when(~F.col("same"), "differs")
        .when(F.col("documents") > 1, "repeated")
    )
    return met.select(*IDENTITY, "documents", status.alias("status")).where("status is not null")
