"""Tables that sum up posts and grow with each micro-batch, without rereading posts.

A summary has one row of partial results per key for each micro-batch. Partial
results of one key add up to another one, so reading the summary means merging
what the batches left, and from time to time a batch also writes the merged rows
of all before it. Every batch is written once under its number; one that is
replayed after a failure adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.times import utc_hour
from tidings.schema import IDENTITY
from tidings.sinks import versions

ENGAGEMENT = ("favorite_count", "quote_count", "reply_count", "retweet_count")
PROFILE = ("user_name", "user_favourites_count", "user_followers_count", "user_friends_count", "user_statuses_count")
SESSION_GAP_SECONDS = 30 * 60
_BATCHES_TO_MERGE = 32


class Summary:
    """Posts summed up by ``keys``; the partial columns are merged by the aggregates of ``merged``."""

    keys: tuple[str, ...]

    def partial(self, posts: DataFrame) -> DataFrame:
        """One row per post: the keys and what the post alone adds."""
        raise NotImplementedError

    def merged(self) -> list[Column]:
        """Aggregates that merge rows of one key; the results have the columns' own names."""
        raise NotImplementedError

    def finish(self, rows: DataFrame) -> DataFrame:
        """The table that users read, from one row per key."""
        raise NotImplementedError

    def merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self.merged())

    def of(self, posts: DataFrame) -> DataFrame:
        """The summary of a whole table of posts."""
        return self.finish(self.merge(self.partial(posts)))


class HourlyActivity(Summary):
    """Posts, distinct authors and engagement of each topic and UTC hour with a record."""

    # With the author among the keys, authors are counted exactly without collecting them.
    keys = ("topic", "hour", "user_screen_name")

    def partial(self, posts):
        engagement = sum((F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ENGAGEMENT), F.lit(0).cast("long"))
        return posts.select(
            "topic", utc_hour("timestamp").alias("hour"), "user_screen_name",
            F.lit(1).cast("long").alias("posts"), engagement.alias("engagement"),
        )

    def merged(self):
        return [F.sum("posts").alias("posts"), F.sum("engagement").alias("engagement")]

    def finish(self, rows):
        return rows.groupBy("topic", "hour").agg(
            F.sum("posts").alias("posts"), F.count("user_screen_name").alias("authors"), F.sum("engagement").alias("engagement")
        )


class UserProfiles(Summary):
    """One row per account with what its latest record says of it.

    The latest record has the greatest time, then topic, partition and offset.
    """

    keys = ("user_screen_name",)

    def partial(self, posts):
        return posts.where("user_screen_name is not null").select(
            "user_screen_name",
            F.struct(F.struct("timestamp", *IDENTITY).alias("at"), F.struct(*PROFILE).alias("profile")).alias("latest"),
            F.lit(1).cast("long").alias("posts"),
            F.col("timestamp").alias("first_seen"),
            F.col("timestamp").alias("last_seen"),
        )

    def merged(self):
        return [
            F.max_by("latest", "latest.at").alias("latest"),
            F.sum("posts").alias("posts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        ]

    def finish(self, rows):
        return rows.select("user_screen_name", "latest.profile.*", "posts", "first_seen", "last_seen")


@dataclass(frozen=True)
class AuthorSessions(Summary):
    """An account's records in time order, cut where ``gap`` seconds pass without one.

    Records in one span of ``gap`` seconds always belong together, so each such
    span is one partial result, however many records a busy account has in it.
    """

    gap: int = SESSION_GAP_SECONDS
    keys = ("user_screen_name", "span")

    def partial(self, posts):
        span = F.floor(F.unix_micros("timestamp") / F.lit(self.gap * 1_000_000))
        return posts.where("user_screen_name is not null").select(
            "user_screen_name",
            span.alias("span"),
            F.col("timestamp").alias("started"),
            F.col("timestamp").alias("ended"),
            F.lit(1).cast("long").alias("posts"),
            F.array("topic").alias("topics"),
        )

    def merged(self):
        return [
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("posts").alias("posts"),
            # A handful of subscribed topics at most.
            F.array_distinct(F.flatten(F.collect_set("topics"))).alias("topics"),
        ]

    def finish(self, rows):
        along = Window.partitionBy("user_screen_name").orderBy("span")
        pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(along))
        starts = F.when(pause < self.gap * 1_000_000, 0).otherwise(1)
        numbered = rows.withColumn("starts", starts).withColumn("session", F.sum("starts").over(along))
        return numbered.groupBy("user_screen_name", "session").agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("posts").alias("posts"),
            F.size(F.array_distinct(F.flatten(F.collect_set("topics")))).cast("long").alias("topics"),
        ).drop("session")


def _written_rows(spark: SparkSession, output: str, before: int | None) -> DataFrame | None:
    """The latest merged rows and those of all later batches, up to the batch ``before``."""
    wanted = lambda found: {n: path for n, path in found.items() if before is None or n < before}
    merged = wanted(versions.complete_versions(spark, f"{output}/merged"))
    last = max(merged, default=-1)
    batches = wanted(versions.complete_versions(spark, f"{output}/batches", after=last))
    paths = [*([merged[last]] if merged else []), *batches.values()]
    return spark.read.schema(spark.read.parquet(paths[0]).schema).parquet(*paths) if paths else None


def add_batch(posts: DataFrame, output: str, number: int, summary: Summary) -> None:
    """Add the posts of micro-batch ``number`` to the summary kept at ``output``."""
    spark = posts.sparkSession
    if not versions.version_complete(spark, f"{output}/batches", number):
        summary.merge(summary.partial(posts)).write.parquet(versions.new_attempt(f"{output}/batches", number))
    if (number + 1) % _BATCHES_TO_MERGE == 0 and not versions.version_complete(spark, f"{output}/merged", number):
        rows = _written_rows(spark, output, number + 1)
        summary.merge(rows).write.parquet(versions.new_attempt(f"{output}/merged", number))


def read_summary(spark: SparkSession, output: str, summary: Summary) -> DataFrame | None:
    """The summary as it stands; None before the first batch."""
    rows = _written_rows(spark, output, None)
    return None if rows is None else summary.finish(summary.merge(rows))
