"""Mix sources to target weights.

Sources form a tree, such as domain, language and source. A token budget is
divided from the top: each node's children share its budget by their weights,
and what a child can't use, because all its documents repeated for the allowed
number of epochs hold fewer tokens, goes to its siblings. A node's budget never
exceeds what lies below it, so only what siblings can't take moves further up.
Each leaf then takes whole epochs of its documents, and of the last epoch a
prefix in an order that depends on the seed and the epoch.

The order is by hash. A leaf's cut-off hash is found from sums over ranges of
hashes and one look into the range where the budget ends, so a leaf may hold
any share of all documents, and picking documents compares their hash with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.tables import written

_HASHES = 1 << 40
_DOCUMENTS_IN_RANGE = 5_000


def count_tokens(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), "")).cast("long")


def _weight(level: str, weights: dict[str, float]) -> Column:
    found = F.lit(float(weights.get("*", 1.0)))
    for value, weight in weights.items():
        if value != "*":
            found = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(found)
    return found


def divide_budget(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column, max_epochs: int
) -> DataFrame:
    """``leaves`` (levels, tokens, ...) with the tokens that each may take, as ``amount``.

    Of a node's children, those that use less than their share are filled
    first; the others divide the rest by weight.
    """
    capacity = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    whole = capacity.agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
    total = whole.select(F.least(budget, "capacity").cast("double")).first()[0] or 0.0
    divided = None
    for depth in range(1, len(levels) + 1):
        above, path = levels[: depth - 1], levels[:depth]
        nodes = capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(path[-1], weights.get(path[-1], {})))
        nodes = nodes.join(divided, above) if above else nodes.withColumn("amount", F.lit(total))
        siblings = Window.partitionBy(*above)
        by_need = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), path[-1])
        earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
        rest = (
            nodes.withColumn("used", F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)))
            .withColumn("others", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
            .withColumn("level", F.try_divide(F.col("amount") - F.col("used"), F.col("others")))
        )
        full = F.col("level") * F.col("weight") >= F.col("capacity")
        rest = rest.withColumn("level", F.min(F.when(~full, F.struct("used", "level"))).over(siblings)["level"])
        share = F.when(F.col("level").isNull(), F.col("capacity")).otherwise(
            F.least(F.col("capacity"), F.col("level") * F.col("weight"))
        )
        divided = rest.select(*path, F.when(F.col("weight") > 0, share).otherwise(0.0).alias("amount"))
    return leaves.join(divided, levels)


def _place(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch's order."""
    return F.pmod(F.xxhash64(key, epoch, F.lit(seed)), F.lit(_HASHES))


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    share: float = 0.5,
    max_epochs: int = 3,
    seed: int = 0,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """The chosen documents, all columns kept, with n_tokens and epochs (how often each is used).

    ``levels`` names the tree's levels from the top, each with the column that
    gives a document's place in it; ``weights`` has the weight of each value at
    a level, ``"*"`` for those not listed (1 if absent). The budget is ``share``
    of all tokens. A leaf exceeds its part by less than one document, or by
    documents with equal keys, which are taken together. A null level counts as
    ``unknown``. Documents without words are never chosen. Input columns named
    n_tokens or epochs are replaced.
    """
    names = [f"level_{k}" for k in range(len(levels))]
    placed = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())]
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    counted = written(
        documents.select(*placed, F.col(key).alias("key"), count_tokens(F.col(text)).alias("tokens")).where("tokens > 0"),
        "token-counts",
    )
    leaves = counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents"))
    amounts = divide_budget(leaves, names, by_name, F.col("tokens") * F.lit(share), max_epochs)
    plan = written(
        amounts.withColumn("whole", F.floor(F.col("amount") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.col("amount") - F.col("whole") * F.col("tokens"), F.lit(0.0)))
        .withColumn("ranges", F.ceil(F.col("documents") / _DOCUMENTS_IN_RANGE)),
        "mixing-plan",
    )
    ordered = counted.join(plan.where("rest > 0.5").select(*names, "whole", "rest", "ranges"), names).withColumn(
        "place", _place(F.col("key"), F.col("whole"), seed)
    )
    ordered = ordered.withColumn("range", F.floor(F.col("place") * F.col("ranges") / _HASHES))
    before = Window.partitionBy(*names).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last_range = (
        ordered.groupBy(*names, "range", "rest")
        .agg(F.sum("tokens").alias("sum"))
        .withColumn("before", F.coalesce(F.sum("sum").over(before), F.lit(0)))
        .where("before < rest and before + sum >= rest")
        .select(*names, "range", "before")
    )
    # Each leaf has one such range; naming it keeps the leaf's other rows away from this task.
    earlier = Window.partitionBy(*names, "range").orderBy("place", "key").rowsBetween(Window.unboundedPreceding, -1)
    cut_off = (
        ordered.join(last_range, [*names, "range"])
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .where("before < rest")
        .groupBy(*names)
        .agg(F.max("place").alias("cut_off"))
    )
    chosen = written(plan.select(*names, "whole").join(cut_off, names, "left").where("whole > 0 or cut_off is not null"), "mixing")

    row = documents.select(F.struct("*").alias("row"), *placed, F.col(key).alias("key"), count_tokens(F.col(text)).alias("n"))
    in_last = (_place(F.col("key"), F.col("whole"), seed) <= F.col("cut_off")).cast("int")
    kept = row.where("n > 0").join(chosen, names).withColumn("times", F.col("whole") + F.coalesce(in_last, F.lit(0)))
    columns = [F.col(f"row.`{c}`") for c in documents.columns if c.lower() not in ("n_tokens", "epochs")]
    return kept.where("times > 0").select(*columns, F.col("n").alias("n_tokens"), F.col("times").alias("epochs"))
