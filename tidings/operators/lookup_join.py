"""Token lookups for lexicons too large to fold into the plan as literals.

The work is done once per distinct text: distinct texts are exploded to
(text, position, token), joined to the lexicon on the token and regrouped by
text; the rewritten texts are then joined back to the rows. Keying by the text
itself needs no generated row ids, so a recomputed task after a lost executor
produces exactly the same rows, and repeated texts (a bot posting the same
message) are processed once.

A lexicon whose measured size (UTF-8 bytes of keys and values) is under a
checked bound is broadcast; above it the join shuffles and adaptive execution splits hot keys: a few tokens such as
"the" are a large share of all tokens, and a repeated text can be a large share
of all rows. The distinct step aggregates map-side first, and a regroup holds
one text's tokens, so no task gathers an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import join_tokens, tokens

# Lexicons up to this many bytes (keys plus values, UTF-8) are broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024


def _fits_broadcast(lexicon: DataFrame, limit: int) -> bool:
    size = F.coalesce(F.octet_length("_key"), F.lit(0))
    if "_rep" in lexicon.columns:
        size = size + F.coalesce(F.octet_length("_rep"), F.lit(0))
    total = lexicon.agg(F.sum(size).alias("b")).collect()[0]["b"] or 0
    return total <= limit


def _token_join(df: DataFrame, column: str, output: str, lexicon: DataFrame, drop: bool,
                broadcast_bytes: int) -> DataFrame:
    distinct_texts = df.select(F.col(column).alias("_src")).where(F.col("_src").isNotNull()).distinct()
    exploded = distinct_texts.select("_src", F.posexplode(tokens(F.col("_src"))).alias("_pos", "_tok"))
    lex = F.broadcast(lexicon) if _fits_broadcast(lexicon, broadcast_bytes) else lexicon
    joined = exploded.join(lex, exploded["_tok"] == lex["_key"], "left")
    if drop:
        joined = joined.where(F.col("_key").isNull()).select("_src", "_pos", F.col("_tok").alias("_out"))
    else:
        joined = joined.select("_src", "_pos", F.coalesce(F.col("_rep"), F.col("_tok")).alias("_out"))
    regrouped = joined.groupBy("_src").agg(F.sort_array(F.collect_list(F.struct("_pos", "_out"))).alias("_parts"))
    rewritten = regrouped.select("_src", join_tokens(F.transform("_parts", lambda p: p["_out"])).alias("_text"))
    out = df.join(rewritten, df[column] == rewritten["_src"], "left")
    # Texts with no tokens (empty or blank) have no regrouped row and become "".
    text = F.when(F.col(column).isNotNull(), F.coalesce(F.col("_text"), F.lit("")))
    return out.withColumn(output, text).drop("_src", "_text")


def replace_tokens_by_join(
    df: DataFrame,
    column: str,
    output: str,
    lexicon: DataFrame,
    key: str = "key",
    value: str = "value",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each token equal to a lexicon key by its value (one pass).
    ``lexicon`` must have one row per key."""
    lex = lexicon.select(F.col(key).alias("_key"), F.col(value).alias("_rep"))
    return _token_join(df, column, output, lex, False, broadcast_bytes)


def drop_tokens_by_join(
    df: DataFrame,
    column: str,
    output: str,
    words: DataFrame,
    word: str = "word",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop tokens found in ``words``, keeping the order and repeats of the rest."""
    lex = words.select(F.col(word).alias("_key")).distinct()
    return _token_join(df, column, output, lex, True, broadcast_bytes)


def replace_spans_by_join(
    df: DataFrame,
    column: str,
    output: str,
    pattern: str,
    lexicon: DataFrame,
    key: str = "key",
    value: str = "value",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each match of ``pattern`` that is a lexicon key by its value,
    leaving the text between matches unchanged (one pass, per distinct text)."""
    lex = lexicon.select(F.col(key).alias("_key"), F.col(value).alias("_rep"))
    distinct_texts = df.select(F.col(column).alias("_src")).where(F.col("_src").isNotNull()).distinct()
    found = distinct_texts.select(
        "_src", F.posexplode(F.regexp_extract_all(F.col("_src"), F.lit(pattern), 0)).alias("_pos", "_tok")
    )
    lex = F.broadcast(lex) if _fits_broadcast(lex, broadcast_bytes) else lex
    joined = found.join(lex, found["_tok"] == lex["_key"], "left").select(
        "_src", "_pos", F.coalesce(F.col("_rep"), F.col("_tok")).alias("_out")
    )
    regrouped = joined.groupBy("_src").agg(F.sort_array(F.collect_list(F.struct("_pos", "_out"))).alias("_parts"))
    between = F.split(F.col("_src"), pattern, -1)
    matches = F.transform("_parts", lambda p: p["_out"])
    rebuilt = F.array_join(
        F.zip_with(between, matches, lambda piece, m: F.concat(piece, F.coalesce(m, F.lit("")))), ""
    )
    rewritten = regrouped.select("_src", rebuilt.alias("_text"))
    out = df.join(rewritten, df[column] == rewritten["_src"], "left")
    # Texts without any match have no regrouped row and stay as they were.
    return out.withColumn(output, F.coalesce(F.col("_text"), F.col(column))).drop("_src", "_text")
