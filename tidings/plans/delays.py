"""How long posts take from being written to reaching their topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.times import utc_date, written_millis

# Delays are ranked in spans of this length, so that a busy day is spread over many tasks.
SPAN_MILLIS = 60_000


def feed_delay(posts: DataFrame, span: int = SPAN_MILLIS) -> DataFrame:
    """(topic, day, posts, undated, median_ms, p95_ms) for each topic and UTC day.

    A delay is the record's time minus ``created_at``, in milliseconds rounded
    down. The median and the 95th percentile are exact: the smallest delay that
    so many dated records don't exceed. Both are null on days without any.
    """
    # Written times can lie beyond what timestamps hold; such a post is undated.
    delay = F.try_subtract(F.unix_millis("timestamp"), written_millis("created_at"))
    day = ["topic", "day"]
    counted = posts.groupBy("topic", utc_date("timestamp").alias("day"), delay.alias("delay")).agg(F.count("*").alias("n"))
    # The undated come last, after every span.
    ranked = counted.withColumn("span", F.coalesce(F.floor(F.col("delay") / span), F.lit(2**63 - 1)))
    dated = F.when(F.col("delay").isNotNull(), F.col("n"))
    spans = ranked.groupBy(*day, "span").agg(F.sum("n").alias("n"), F.sum(dated).alias("dated"))
    earlier = Window.partitionBy(*day).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select(
        *day, "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("dated").over(Window.partitionBy(*day)).alias("dated")
    )
    within = Window.partitionBy(*day, "span").orderBy("delay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = ranked.withColumn("reached", F.sum("n").over(within)).join(before, [*day, "span"])
    share = 100 * (F.col("before") + F.col("reached"))
    return reached.groupBy(*day).agg(
        F.sum("n").alias("posts"),
        F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(0)).alias("undated"),
        F.min(F.when(share >= 50 * F.col("dated"), F.col("delay"))).alias("median_ms"),
        F.min(F.when(share >= 95 * F.col("dated"), F.col("delay"))).alias("p95_ms"),
    )
