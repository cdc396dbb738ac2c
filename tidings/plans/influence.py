"""Influence of accounts: one counts for more when influential accounts mention it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.patterns import WORD
from tidings.session import new_run_folder

# An @ right after a word character belongs to an email address.
MENTION = rf"(?<!{WORD})@({WORD}+)"
DAMPING = 0.85
_STEPS_BETWEEN_WRITES = 8


def mentions(posts: DataFrame) -> DataFrame:
    """(author, account): one row for each account that an author mentions; posts can lack an author."""
    named = F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("account")
    return posts.select(F.col("user_screen_name").alias("author"), named).distinct()


def _written(df: DataFrame, step: str) -> DataFrame:
    path = new_run_folder(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rank_accounts(posts: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """(account, mentioned_by, rank) for every author and every mentioned account.

    Ranks sum to 1. An account passes 85% of its rank on in equal parts to those
    it mentions, and the rest, like all of an account without links, goes to
    all accounts alike. That even part is the same for everyone, so it is taken
    as 1 while ranks settle, and all are divided by their sum at the end. They
    have settled when no rank changes by more than ``tolerance`` of itself.
    """
    named = _written(mentions(posts), "mentions")
    links = named.where("author is not null and author <> account")
    out = links.groupBy("author").agg(F.count("*").alias("links"))
    shares = _written(links.join(out, "author").select("author", "account", (DAMPING / F.col("links")).alias("share")), "shares")
    everyone = posts.select(F.col("user_screen_name").alias("account")).where("account is not null")
    everyone = everyone.unionByName(named.select("account")).distinct()
    mentioned = links.groupBy("account").agg(F.count("*").alias("mentioned_by"))
    accounts = _written(everyone.join(mentioned, "account", "left").na.fill(0, ["mentioned_by"]), "accounts")
    ranks = accounts.select("account", "mentioned_by", F.lit(1.0).alias("rank"))
    while True:
        for _ in range(_STEPS_BETWEEN_WRITES):
            passed = shares.join(ranks.select(F.col("account").alias("author"), "rank"), "author")
            received = passed.groupBy("account").agg(F.sum(F.col("rank") * F.col("share")).alias("received"))
            ranks = ranks.join(received, "account", "left").select(
                "account", "mentioned_by", F.col("rank").alias("before"), (1 + F.coalesce("received", F.lit(0.0))).alias("rank")
            )
        ranks = _written(ranks, "ranks")
        change, total = ranks.agg(F.max(F.abs(F.col("rank") / F.col("before") - 1)), F.sum("rank")).first()
        if not change or change <= tolerance:
            return ranks.select("account", "mentioned_by", (F.col("rank") / F.lit(total or 1.0)).alias("rank"))
