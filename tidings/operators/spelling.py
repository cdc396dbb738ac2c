"""Spelling correction learned from the corpus itself.

A word is a whole token made only of letters, so handles, hashtags, links,
tickers and numbers are never touched. It is taken for a misspelling of a word
one edit away (one letter substituted, inserted or deleted) that the corpus
uses at least ``ratio`` times as often; the most frequent such word is the
correction, ties going to the smaller word. Only how often words are used
relative to each other counts, so a corpus and its copies give the same
corrections.

Edits of the first and last letter are not corrections: they are how words
differ by case, number and tense (Market, markets, staked). Short words are
left alone, as one edit too often gives another real word, and so is text in
scripts that don't separate words by spaces.

Candidates come from deletion keys, without comparing word pairs:

* substitution at position i: both words minus letter i are equal;
* a frequent word one letter longer: the rare word equals one of its deletions;
* a frequent word one letter shorter: it equals one of the rare word's deletions.

The frequent side of each key is first reduced to its single best word, so
every join is many-to-one and no key gathers a group of pairs. Word counts are
a partial aggregate, so a word that makes up a large share of all text is
combined before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.patterns import WS_CLASS
from tidings.functions.text import tokens

# A token of letters only: a letter run with whitespace or an end on each side.
WORD_RUN = rf"(?<![^{WS_CLASS}])\p{{L}}+(?![^{WS_CLASS}])"


# Scripts written without spaces, where a token can be a whole sentence.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    """(word, count) over every letters-only token of ``column``."""
    words = texts.select(F.explode(tokens(column)).alias("word")).where(F.col("word").rlike(r"^\p{L}+$"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _deletions(words: DataFrame) -> DataFrame:
    """Each word with every deletion of an inner letter: (word, count, pos, key)."""
    inner = F.sequence(F.lit(2), F.length("word") - 1)
    with_pos = words.select("word", "count", F.explode(inner).alias("pos"))
    key = F.concat(F.expr("substr(word, 1, pos - 1)"), F.expr("substr(word, pos + 1)"))
    return with_pos.select("word", "count", "pos", key.alias("key"))


def _best(df: DataFrame, keys) -> DataFrame:
    """Per key, the word with the highest count, then the smaller word."""
    order = F.struct((-F.col("count")).alias("c"), F.col("word").alias("w"))
    best = F.min_by(F.struct(F.col("word").alias("fix"), F.col("count").alias("fix_count")), order)
    return df.groupBy(*keys).agg(best.alias("b")).select(*keys, "b.fix", "b.fix_count")


def corrections(counts: DataFrame, ratio: int = 50, min_length: int = 5, max_length: int = 40) -> DataFrame:
    """(word, fix) for each word that has a neighbour ``ratio`` times as frequent.

    Words of fewer than ``min_length`` or more than ``max_length`` letters are
    left as they are.
    """
    words = counts.where(F.length("word").between(min_length, max_length) & ~F.col("word").rlike(UNSPACED))
    deleted_from = _deletions(words)
    # Nothing is seen less than once, so only these can be corrections.
    frequent = words.where(F.col("count") >= ratio)
    shortened = _deletions(frequent)

    substituted = deleted_from.join(_best(shortened, ["key", "pos"]), ["key", "pos"])
    inserted = words.join(_best(shortened, ["key"]).withColumnRenamed("key", "word"), "word")
    deleted = deleted_from.join(
        frequent.select(F.col("word").alias("key"), F.col("word").alias("fix"), F.col("count").alias("fix_count")), "key"
    )
    substituted, inserted, deleted = (d.select("word", "count", "fix", "fix_count") for d in (substituted, inserted, deleted))

    candidates = substituted.unionByName(inserted).unionByName(deleted).where(
        (F.lower("fix") != F.lower("word")) & (F.col("fix_count") >= ratio * F.col("count"))
    )
    order = F.struct((-F.col("fix_count")).alias("c"), F.col("fix").alias("f"))
    return candidates.groupBy("word").agg(F.min_by("fix", order).alias("fix"))


def correct_spelling(
    df: DataFrame,
    column: str = "text",
    output: str | None = None,
    fixes: DataFrame | None = None,
    max_literal_entries: int = 200_000,
    max_literal_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Apply ``fixes`` (word, fix) to every letters-only token of ``column``.

    Without ``fixes`` they are learned from ``column`` itself and written once
    to a table under the session's checkpoint folder, so the corpus is scanned
    for them once however they are used. A correction table within the
    measured bounds is folded into the plan as a literal; a larger one is
    joined per distinct text. Null text stays null.
    """
    output = output or column
    if fixes is None:
        if df.isStreaming:
            raise ValueError("corrections are learned from a table; pass fixes to correct a stream")
        from tidings.session import new_run_folder

        path = new_run_folder(df.sparkSession, "spelling")
        corrections(word_counts(df, column)).write.parquet(path)
        fixes = df.sparkSession.read.parquet(path)
    size = F.octet_length("word") + F.octet_length("fix")
    measured = fixes.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).collect()[0]
    if measured["n"] <= max_literal_entries and (measured["b"] or 0) <= max_literal_bytes:
        mapping = {r["word"]: r["fix"] for r in fixes.collect()}
        return df.withColumn(output, correct_words(F.col(column), mapping))
    if df.isStreaming:
        raise ValueError("this correction table is above the literal bounds; apply it per micro-batch")
    from tidings.operators.lookup_join import replace_spans_by_join

    return replace_spans_by_join(df, column, output, WORD_RUN, fixes, "word", "fix")


def correct_words(c: Column, mapping) -> Column:
    """Replace each letters-only token that is a key of ``mapping``; other text stays."""
    from tidings.functions.lookup import replace_spans

    return replace_spans(c, WORD_RUN, mapping)
