"""Likely lemmas of words that no lemma table lists.

Listed forms show how endings change: ``trading`` to ``trade`` says that a word
in ``-ding`` may change ``ing`` to ``e``. Every form votes for its change under
each of its endings, up to two letters longer than what changes. A word takes
the change that most forms with its longest known ending have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS_AROUND = 2
_WHITE_SPACE = r"[\s\p{Z}]"


def learn_endings(lemmas: DataFrame, *groups: str) -> DataFrame:
    """(ending, cut, added) from (form, lemma): letters to cut from the end and what to add.

    With ``groups``, columns of ``lemmas``, each group learns alone.
    """
    pairs = lemmas.where(F.col("form").isNotNull() & (F.length("lemma") > 0) & ~F.col("lemma").rlike(_WHITE_SPACE))
    places = F.sequence(F.lit(0), F.least(F.length("form"), F.length("lemma")))
    shared = F.array_max(F.filter(places, lambda k: F.left("form", k) == F.left("lemma", k)))
    size = F.length("form")
    changes = pairs.withColumn("shared", shared).select(
        *groups,
        "form",
        (size - F.col("shared")).alias("cut"),
        F.substring("lemma", F.col("shared") + 1, F.length("lemma")).alias("added"),
    )
    lengths = F.sequence("cut", F.least(size, F.col("cut") + _LETTERS_AROUND))
    votes = changes.withColumn("length", F.explode(lengths)).withColumn("ending", F.right("form", F.col("length")))
    counted = votes.groupBy(*groups, "ending", "cut", "added").agg(F.count("*").alias("forms"))
    change = F.struct("cut", "added")
    best = F.min_by(change, F.struct(-F.col("forms"), "cut", "added"))
    return counted.groupBy(*groups, "ending").agg(best.alias("best")).select(*groups, "ending", "best.*")


def guess_lemmas(words: DataFrame, endings: DataFrame, *groups: str) -> DataFrame:
    """``words`` with their ``lemma``; a word without a known ending is its own."""
    longest = endings.agg(F.max(F.length("ending"))).first()[0] or 0
    distinct = words.select(*groups, "word").distinct()
    lengths = F.sequence(F.lit(0), F.least(F.length("word"), F.lit(longest)))
    ended = distinct.withColumn("length", F.explode(lengths)).withColumn("ending", F.right("word", F.col("length")))
    lemma = F.concat(F.left("word", F.length("word") - F.col("cut")), F.col("added"))
    guessed = (
        ended.join(endings, [*groups, "ending"])
        .where(F.col("cut") < F.length("word"))
        .select(*groups, "word", "length", lemma.alias("lemma"))
        .groupBy(*groups, "word")
        .agg(F.max_by("lemma", "length").alias("lemma"))
    )
    return words.join(guessed, [*groups, "word"], "left").withColumn("lemma", F.coalesce("lemma", "word"))


def held_out_accuracy(lemmas: DataFrame, parts: int = 10, seed: int = 1) -> float:
    """The share of forms whose lemma is guessed right after learning from the other parts only."""
    split = lemmas.select("form", "lemma", F.pmod(F.xxhash64("form", F.lit(seed)), F.lit(parts)).cast("long").alias("part"))
    held = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("held")
    endings = learn_endings(split.select("*", held).where("held <> part"), "held")
    asked = split.select(F.col("part").alias("held"), F.col("form").alias("word"), F.col("lemma").alias("listed"))
    right = guess_lemmas(asked, endings, "held").agg(F.avg((F.col("lemma") == F.col("listed")).cast("int")))
    return right.first()[0] or 0.0
