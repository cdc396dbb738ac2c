"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a value between them
that differs from each in at most ``r`` bits. So every fingerprint emits all
values within ``r`` bits of itself; fingerprints that emit the same value are
neighbours, and all fingerprints of one value are neighbours of each other,
which lets a chain through them stand for all their pairs.

Emitting the whole ball (2,081 values for r = 2) for every document would be
wasteful, as few have a neighbour. A first pass finds those that may have one:
of three blocks of bits, the one with the most differences is left out, and the
other two then hold at most two thirds of the differences, so a much smaller
ball over the remaining bits is enough. It never misses a neighbour; the second
pass emits the whole ball for the fingerprints that the first one found.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.components import connected_components
from tidings.llm.tables import written

SEED = 42
BITS = 64
BLOCKS = ((0, 21), (21, 42), (42, 64))
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def simhash(text: str | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of a whole text as a signed integer.

    A-Z are lower-cased, words are split at ASCII white space, and every run of
    ``shingle`` words is hashed, repeats included; a bit is set if over half of
    the hashes have it. A shorter text is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, last)), np.uint64, len(last))
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS_OF_BYTE for k in range(8)])
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """``simhash`` of a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _flips(bits: range | list[int], radius: int) -> list[int]:
    """All masks of at most ``radius`` of the given bits, as signed integers."""
    masks = [sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(bits, k)]
    return [_signed(m) for m in masks]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _literal(values: list[int]) -> str:
    return f"array({','.join('(-9223372036854775807L - 1L)' if v == -(1 << 63) else f'{v}L' for v in values)})"


def _spread(prints: DataFrame) -> DataFrame:
    """Deal fingerprints to all tasks. Each becomes many rows, which their small size now doesn't show.

    They are dealt by a hash: rows that were just grouped by ``fp`` already lie by it,
    so Spark would leave out another dealing by ``fp`` and gather them in a few tasks.
    """
    return prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fp"))


def _may_have_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """The fingerprints that share a value of a small ball with another one.

    Rows aren't marked with their block: one number to sort by is much faster than two.
    Where two blocks give the same value by chance, that only adds a fingerprint without
    neighbours.
    """
    radius = (distance - -(-distance // len(BLOCKS)) + 1) // 2
    values = []
    for low, high in BLOCKS:
        rest = [b for b in range(BITS) if not low <= b < high]
        kept = _signed(sum(1 << b for b in rest))
        values.append(f"transform({_literal(_flips(rest, radius))}, m -> (fp ^ m) & {kept}L)")
    emitted = _spread(prints).select("fp", F.explode(F.expr(f"concat({','.join(values)})")).alias("value"))
    same = Window.partitionBy("value").orderBy("fp")
    return (
        emitted.select("fp", F.lag("fp").over(same).alias("before"), F.lead("fp").over(same).alias("after"))
        .where("before is not null or after is not null")
        .select("fp")
        .distinct()
    )


def neighbour_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``fp`` that connect all pairs within ``distance`` bits.

    Any two fingerprints at most ``distance`` bits apart are joined by a path
    of links, and every link is at most ``distance`` bits long.
    """
    # Only with an even distance are all fingerprints of one value neighbours.
    if distance % 2:
        raise ValueError("distance must be even")
    near = _may_have_neighbours(prints, distance)
    ball = _spread(near).select("fp", F.explode(F.expr(_literal(_flips(range(BITS), distance // 2)))).alias("flip"))
    same = Window.partitionBy("value").orderBy("fp")
    return (
        ball.select("fp", F.expr("fp ^ flip").alias("value"))
        .select(F.lag("fp").over(same).alias("a"), F.col("fp").alias("b"))
        .where("a is not null")
        .where(F.bit_count(F.expr("a ^ b")) <= distance)
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row (key, fp, component_id) per document; fp is the signed fingerprint.

    Documents whose fingerprints differ in at most ``distance`` bits are linked,
    and ``component_id`` is the smallest key that links lead to. Null and empty
    texts have fingerprint zero and link like any other. Repeated rows each
    give a row. A null key never names a component unless all its keys are null.
    """
    signed = written(documents.select(F.col(key).alias("id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    prints = signed.groupBy("fp").agg(F.min("id").alias("first_id"))
    components = connected_components(neighbour_links(prints.select("fp"), distance))
    placed = written(
        prints.join(components.withColumnRenamed("node", "fp"), "fp", "left").select(
            "fp", "first_id", F.coalesce("component", "fp").alias("component")
        ),
        "placed",
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = placed.join(smallest, "component").select("fp", "component_id")
    return signed.join(by_print, "fp").select(F.col("id").alias(key), "fp", "component_id")


def drop_near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest key of each component, all columns unchanged.

    Rows that share a key are one document and stay or go together; rows
    without a key cannot be told apart and stay.
    """
    found = near_duplicates(documents.select(F.col(key), F.col(text)), text, key, shingle, distance)
    copies = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return documents.join(copies, key, "left_anti").select(documents.columns)
