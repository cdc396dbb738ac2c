"""Every mention of an account with that account's profile at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.plans.influence import MENTION
from tidings.schema import IDENTITY

# An account's mentions and records are matched in spans of this length, so that
# a busy one is spread over many tasks.
SPAN_SECONDS = 3600


def mentions_with_profiles(posts: DataFrame, span: int = SPAN_SECONDS) -> DataFrame:
    """One row per post and account that its text mentions, with the account's latest profile by then.

    The profile is that of the account's record with the greatest time not after
    the mention's (ties: the greatest topic, partition and offset); without one
    its columns are null. A name repeated in one text counts once.
    """
    place = F.struct("timestamp", *IDENTITY)
    named = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(MENTION), 1)))
    mentions = posts.select(
        named.alias("account"), "timestamp", F.struct(*IDENTITY, F.col("user_screen_name").alias("author")).alias("mention")
    )
    profile = F.struct(place.alias("place"), "user_name", "user_followers_count", F.col("timestamp").alias("profile_at"))
    records = posts.where("user_screen_name is not null").select(
        F.col("user_screen_name").alias("account"), "timestamp", profile.alias("profile")
    )
    met = mentions.unionByName(records, allowMissingColumns=True).withColumn(
        "span", F.floor(F.unix_micros("timestamp") / F.lit(span * 1_000_000))
    )
    # Records come before mentions of the same time, as they already count for them.
    order = ["timestamp", F.col("mention").isNotNull(), "profile.place"]
    until = Window.partitionBy("account", "span").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = met.withColumn("profile", F.last("profile", ignorenulls=True).over(until)).where("mention is not null")

    # What each span begins with: the last profile of those before it.
    ends = met.groupBy("account", "span").agg(F.max_by("profile", "profile.place").alias("last"))
    earlier = Window.partitionBy("account").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("account", "span", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = within.join(before, ["account", "span"]).withColumn("profile", F.coalesce("profile", "before"))
    return found.select(
        *[f"mention.{c}" for c in IDENTITY],
        "account",
        "mention.author",
        "timestamp",
        *[f"profile.{c}" for c in ("user_name", "user_followers_count", "profile_at")],
    )
