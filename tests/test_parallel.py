"""Redistribution only for inputs with fewer splits than cores."""

from tidings.plans.parallel import spread


def _exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_spread_small_input(spark):
    small = spark.range(10).coalesce(1)
    spread_df = spread(small)
    assert spread_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread_df.collect()) == list(range(10))


def test_spread_leaves_wide_input_alone(spark):
    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert _exchanges(spread(wide)) == _exchanges(wide) == 0


def test_rebalanced_partitioned_write(spark, scratch):
    import os

    from pyspark.sql import functions as F

    from tidings.sinks.tables import write_partitioned

    df = spark.range(0, 5000, 1, 16).withColumn("topic", F.when(F.col("id") % 3 == 0, "A").otherwise("B"))
    out = write_partitioned(df, f"{scratch}/t", rebalance=True)
    back = spark.read.parquet(out)
    assert back.count() == 5000
    files = [f for f in os.listdir(f"{out}/topic=A") if f.endswith(".parquet")]
    assert 1 <= len(files) < 16


def test_sized_conf():
    from tidings.session import sized_conf

    conf = sized_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert sized_conf(10, 8)["spark.sql.shuffle.partitions"] == "16"
