"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import written


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(neighbours: DataFrame, keep) -> DataFrame:
    """Link every kept neighbour ``b`` of ``a`` to the smallest of ``a`` and its neighbours."""
    smallest = neighbours.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"))
    return neighbours.where(keep).join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Each round links all larger neighbours of a node, then all smaller ones, to
    the smallest node around it. Components become stars after a number of
    rounds that grows with the logarithm of their size, and no step holds a
    component in one task. Links with a null end and self-links are ignored.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == state or digest[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = digest
        larger = _towards_smallest(_both_ways(links), F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("smallest").alias("b")
        )
        larger = larger.where("a <> b").distinct()
        smaller = _towards_smallest(larger, F.lit(True))
        smaller = smaller.select(F.col("b").alias("a"), F.col("smallest").alias("b")).unionByName(
            smaller.select("a", F.col("smallest").alias("b"))
        )
        links = written(smaller.where("a <> b").distinct(), "links")
