"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two random line ends into prefix, middle and suffix, which are
put in another order behind markers. One regular expression with the wanted
numbers of lines as repeat counts takes all three in a single match. The counts
are possessive, so a match never backtracks, whatever the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.spans import bound

# A line with its line feed, or a last one without.
LINE = r"(?:[^\n]*+\n|[^\n]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"


def fill_in_middle(
    documents: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``documents`` with the text rearranged, and n_lines, form, prefix_chars and middle_chars.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for an unchanged text: one that is empty or holds a marker, and all
    but ``percent`` of the others. Cuts and forms follow from ``seed`` and the
    key alone; rows with equal keys, or without one, are drawn alike. Null counts
    as empty. The lengths are code points, null for a plain text. Input columns
    with the names of the new ones are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    read = documents.select(
        F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("digest")
    )
    counted = read.select(
        "row",
        "text",
        F.regexp_count("text", F.lit(LINE)).cast("long").alias("n"),
        *[F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)],
    )
    ends = [F.col(f"draw{k}") % (F.col("n") + 1) for k in range(2)]
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKER) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    drawn = counted.select("row", "text", "n", F.least(*ends).alias("low"), F.greatest(*ends).alias("high"), form.alias("form"))

    lines = [F.col("low").cast("string"), (F.col("high") - F.col("low")).cast("string")]
    pattern = F.concat(F.lit(f"^({LINE}{{"), lines[0], F.lit(f"}}+)({LINE}{{"), lines[1], F.lit(r"}+)([\s\S]*+)$"))
    order = F.when(F.col("form") == "spm", f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2").otherwise(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    # A lone part for a plain text, else an empty one, the two outer ones and the middle.
    sizes = F.transform(F.split("text", _MARKER, -1), lambda part: F.length(part).cast("long"))
    moved = drawn.select("row", "n", "form", output.alias("text")).withColumn("sizes", F.when(F.col("form") != "plain", sizes))
    prefix = F.when(F.col("form") == "spm", F.col("sizes")[2]).otherwise(F.col("sizes")[1])
    added = {
        "n_lines": F.col("n"),
        "form": F.col("form"),
        "prefix_chars": prefix,
        "middle_chars": F.col("sizes")[3],
    }
    kept = [F.col("text" if c == text else f"row.`{c}`").alias(c) for c in documents.columns if c not in added]
    return moved.select(*kept, *[column.alias(name) for name, column in added.items()])


def original_text(rearranged: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    # No part holds a marker, so there are exactly three.
    order = lambda part: F.when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(F.concat(part[1], part[3], part[2]))
    return F.when(form == "plain", rearranged).otherwise(bound(F.split(rearranged, _MARKER, -1), order))
