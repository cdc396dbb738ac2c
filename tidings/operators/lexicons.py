"""Preparing lexicon tables for the lookup operators.

Lexicons are small, fixed tables (tens to thousands of rows). Each function
here is a Spark job over the lexicon table: tie-breaking is an aggregate with
``min_by``/``max_by`` on an explicit ordering, never the order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.patterns import HYPHEN, NON_BREAKING_HYPHEN, WS_CLASS

CURLY_APOSTROPHE = "’"
STRAIGHT_APOSTROPHE = "'"

# Field boundary of a CSV line whose first field is complete, i.e. the line has
# a second field: a quoted first field (doubled quotes inside) or an unquoted
# one, then a comma.
_HAS_SECOND_FIELD = r'^(?:"(?:[^"]|"")*"|(?!")[^,]*),'


def strip_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, f"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def underscore_label(c: Column, drop: str = ",") -> Column:
    """Remove the characters in ``drop``, trim, and join inner whitespace runs with "_"."""
    cleaned = F.regexp_replace(c, "[" + "".join("\\" + ch for ch in drop) + "]", "")
    return F.regexp_replace(strip_whitespace(cleaned), f"[{WS_CLASS}]+", "_")


def parse_csv_lines(lines: DataFrame, check: bool = True) -> DataFrame:
    """Two-column headerless CSV lines to (lexicon, line_no, key, value).

    Quoted fields may hold commas; a doubled quote inside stands for one quote.
    A carriage return ending a line is not content. The key is trimmed; the
    value is kept as is. With ``check``, a line with fewer than two fields
    fails the load and the error names it.
    """
    line = F.regexp_replace(F.col("line"), "\r$", "")
    fields = F.from_csv(line, "key STRING, value STRING", {"escape": '"', "nullValue": "\u0000"})
    parsed = lines.select(
        "lexicon",
        "line_no",
        line.alias("line"),
        fields.alias("f"),
        line.rlike(_HAS_SECOND_FIELD).alias("has_second"),
    )
    short = F.col("f.value").isNull() & ~F.col("has_second")
    if check:
        bad = parsed.where(short).select("lexicon", "line_no", "line").limit(5).collect()
        if bad:
            where = "; ".join(f"{r.lexicon} line {r.line_no}: {r.line!r}" for r in bad)
            raise ValueError(f"abbreviation line with fewer than two fields: {where}")
    return parsed.where(~short).select(
        "lexicon",
        "line_no",
        strip_whitespace(F.col("f.key")).alias("key"),
        F.coalesce(F.col("f.value"), F.lit("")).alias("value"),
    )


def abbreviation_lexicons(lines: DataFrame, check: bool = True) -> DataFrame:
    """One (lexicon, key, value) per key of each file; the last line for a key wins."""
    parsed = parse_csv_lines(lines, check)
    return parsed.groupBy("lexicon", "key").agg(F.max_by("value", "line_no").alias("value"))


def merged_abbreviations(
    lines: DataFrame, priority: Sequence[str] = ("Common", "Financial"), check: bool = True
) -> DataFrame:
    """The single lexicon used for expansion: one row per key with its value and
    the lexicon it came from; earlier lexicons in ``priority`` win."""
    per_file = abbreviation_lexicons(lines, check)
    rank = F.lit(len(priority))
    for i, name in reversed(list(enumerate(priority))):
        rank = F.when(F.col("lexicon") == name, F.lit(i)).otherwise(rank)
    ranked = per_file.withColumn("_rank", rank)
    best = F.min_by(F.struct("value", "lexicon"), F.struct("_rank", "lexicon"))
    return ranked.groupBy("key").agg(best.alias("b")).select("key", "b.value", "b.lexicon")


def _upper_first(c: Column) -> Column:
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def contraction_variants(contractions: DataFrame, phrase: str = "phrase", expansion: str = "expansion") -> DataFrame:
    """The contraction lexicon plus straight-apostrophe and sentence-case spellings.

    Listed phrases always win; between variants of different phrases, the one
    from the smallest listed phrase (code-point order) wins. Where two variants
    of one phrase are spelled alike (it starts with an apostrophe), the one
    that keeps the expansion's case wins.
    """
    p, e = F.col(phrase), F.col(expansion)
    straight = F.translate(p, CURLY_APOSTROPHE, STRAIGHT_APOSTROPHE)
    options = F.array(
        F.struct(p.alias("phrase"), e.alias("expansion"), F.lit(0).alias("kind")),
        F.struct(straight.alias("phrase"), e.alias("expansion"), F.lit(1).alias("kind")),
        F.struct(_upper_first(p).alias("phrase"), _upper_first(e).alias("expansion"), F.lit(1).alias("kind")),
        F.struct(_upper_first(straight).alias("phrase"), _upper_first(e).alias("expansion"), F.lit(1).alias("kind")),
    )
    spelled = contractions.select(p.alias("origin"), F.posexplode(options).alias("place", "v")).select(
        "origin", "place", "v.phrase", "v.expansion", "v.kind"
    )
    best = F.min_by("expansion", F.struct("kind", "origin", "place"))
    return spelled.groupBy("phrase").agg(best.alias("expansion"))


def emoticon_variants(emoticons: DataFrame) -> DataFrame:
    """Every listed face plus both hyphen spellings, each with its underscored label.

    A listed face wins over a variant that equals it; between coinciding
    variants, the one from the lowest line wins.
    """
    face = F.col("face")
    ascii_hyphen = F.translate(face, NON_BREAKING_HYPHEN, HYPHEN)
    nb_hyphen = F.translate(face, HYPHEN, NON_BREAKING_HYPHEN)
    options = F.array(
        F.struct(face.alias("face"), F.lit(0).alias("kind")),
        F.struct(ascii_hyphen.alias("face"), F.lit(1).alias("kind")),
        F.struct(nb_hyphen.alias("face"), F.lit(1).alias("kind")),
    )
    spelled = emoticons.select("label", "line", F.explode(options).alias("v")).select(
        "v.face", "v.kind", "label", "line"
    )
    best = F.min_by(F.struct("label", "line"), F.struct("kind", "line"))
    return spelled.groupBy("face").agg(best.alias("b")).select(
        "face", underscore_label(F.col("b.label")).alias("label"), F.col("b.line").alias("line")
    )


def invert_emoji_names(emoji_names: DataFrame) -> DataFrame:
    """Symbol to name and label; for a shared symbol the last listed name wins."""
    inverted = emoji_names.groupBy("symbol").agg(F.max_by("name", "line").alias("name"))
    return inverted.select("symbol", "name", underscore_label(F.col("name"), ":,").alias("label"))


def lemma_top_pos(lemma_forms: DataFrame) -> DataFrame:
    """One reading per form: lowest rank, then smaller pos, then smaller lemma."""
    order = F.struct("rank", "pos", "lemma")
    best = F.min_by(F.struct("pos", "lemma"), order)
    return lemma_forms.groupBy("form").agg(best.alias("b")).select("form", "b.pos", "b.lemma")


def distinct_words(stop_words: DataFrame, column: str = "word") -> DataFrame:
    return stop_words.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
