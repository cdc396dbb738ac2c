"""Abbreviations that texts define themselves, as in "chief executive officer (CEO)"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import join_tokens, tokens

_SHORT_FORM = r"^\(([A-Za-z]{2,10})\)"


def _long_form(words: Column, at: Column) -> Column:
    """The words before the bracket at place ``at`` that it abbreviates; null if none do."""
    short = F.regexp_extract(words[at], _SHORT_FORM, 1)
    # Its letters in order, with anything between them.
    letters = F.concat(F.lit("(?is)^"), F.array_join(F.split(short, "(?<=.)(?=.)"), ".*"))

    def run(size: Column) -> Column:
        taken = F.slice(words, at - size + 1, size)
        initials = F.array_join(F.transform(taken, lambda w: F.left(w, F.lit(1))), "")
        text = join_tokens(taken)
        # Runs whose first letters say it all come first, then short ones.
        return F.when(F.regexp(text, letters), F.struct((~F.regexp(initials, letters)).alias("inner"), size.alias("size"), text.alias("text")))

    sizes = F.when(at >= 2, F.sequence(F.lit(2), F.least(2 * F.length(short), at)))
    return F.array_min(F.transform(sizes, run))["text"]


def defined_abbreviations(notes: DataFrame, text: str = "text") -> DataFrame:
    """(long_form, short_form, notes) for each definition, with the number of rows that have it.

    A short form is 2 to 10 ASCII letters, not all lower-case, alone in round
    brackets. Its long form is a run of at least two and at most twice as many
    words right before it, which starts with its first letter and has all its
    letters in order. Long forms are in lower case. Null text defines nothing.
    """
    words = notes.select(tokens(text).alias("words")).where("words is not null")
    is_short = lambda w: w.rlike(_SHORT_FORM) & ~w.rlike(r"^\([a-z]*\)")
    # Places of brackets, counted from 0.
    at = F.filter(F.transform("words", lambda w, k: F.when(is_short(w), k)), lambda k: k.isNotNull())
    found = F.transform(
        at,
        lambda k: F.struct(
            F.lower(_long_form(F.col("words"), k)).alias("long_form"),
            F.regexp_extract(F.col("words")[k], _SHORT_FORM, 1).alias("short_form"),
        ),
    )
    defined = words.select(F.inline(F.array_distinct(found))).where("long_form is not null")
    return defined.groupBy("long_form", "short_form").agg(F.count("*").alias("notes"))
