"""Tickers that posts name together more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.patterns import WORD
from tidings.session import new_run_folder

# A dollar sign and letters that stand alone: no price, and no part of a longer word.
CASHTAG = rf"(?<!{WORD}|\$)\$([A-Za-z]+)(?!{WORD})"


def related_tickers(posts: DataFrame) -> DataFrame:
    """(ticker_a, ticker_b, posts, authors, lift) for every two tickers that a post names together.

    ``lift`` is how many times as often they meet as they would if posts chose
    their tickers independently. A post names a ticker once, in any case of letters.
    """
    spark = posts.sparkSession
    named = F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(CASHTAG), 1), F.upper)))
    path = new_run_folder(spark, "tickers")
    posts.select(F.col("user_screen_name").alias("author"), named.alias("tickers")).where(F.size("tickers") > 0).write.parquet(path)
    naming = spark.read.schema("author string, tickers array<string>").parquet(path)
    total = float(naming.count())

    pair = lambda a, b: F.struct(a.alias("ticker_a"), b.alias("ticker_b"))
    later = lambda a, k: F.transform(F.slice("tickers", k + 2, F.size("tickers")), lambda b: pair(a, b))
    pairs = naming.where(F.size("tickers") > 1).select("author", F.inline(F.flatten(F.transform("tickers", later))))
    # An author's posts are counted first, so that authors needn't be told apart in one place.
    by_author = pairs.groupBy("ticker_a", "ticker_b", "author").agg(F.count("*").alias("posts"))
    met = by_author.groupBy("ticker_a", "ticker_b").agg(F.sum("posts").alias("posts"), F.count("author").alias("authors"))

    alone = naming.select(F.explode("tickers").alias("ticker")).groupBy("ticker").agg(F.count("*").cast("double").alias("n"))
    for side in "ab":
        met = met.join(alone.select(F.col("ticker").alias(f"ticker_{side}"), F.col("n").alias(f"n_{side}")), f"ticker_{side}")
    lift = F.col("posts") * F.lit(total) / (F.col("n_a") * F.col("n_b"))
    return met.select("ticker_a", "ticker_b", "posts", "authors", lift.alias("lift"))
