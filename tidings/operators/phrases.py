"""Abbreviations of several words, such as "S&P 500", written out."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.lookup import replace_spans
from tidings.functions.patterns import literal
from tidings.functions.text import join_tokens, tokens

_END = r"(?![^\x20])"  # of a token


def phrase_pattern(phrases: Iterable[str]) -> str:
    """A pattern that matches the longest phrase at each token, or that token alone.

    Phrases are tokens joined by single spaces. Their common first tokens are
    written once, so a token is compared with few of them.
    """
    tree: dict = {}
    for phrase in phrases:
        node = tree
        for token in phrase.split(" "):
            node = node.setdefault(token, {})
        node[""] = {}  # a phrase ends here

    def below(node: dict) -> str:
        longer = [rf"\x20{literal(t)}{_END}{below(n)}" for t, n in sorted(node.items()) if t]
        if not longer:
            return ""
        return f"(?:{'|'.join(longer)}){'?' if '' in node else ''}"

    starts = [f"{literal(t)}{_END}{below(n)}" for t, n in sorted(tree.items()) if any(n)]
    return "|".join([*starts, r"[^\x20]+"])


def phrase_lexicon(lexicon: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """(phrase, value): keys as tokens joined by single spaces.

    Of keys with the same tokens the smallest counts; a key without tokens is left out.
    """
    phrases = lexicon.select(join_tokens(tokens(key)).alias("phrase"), F.col(key).alias("key"), F.col(value).alias("value"))
    return phrases.where("phrase <> ''").groupBy("phrase").agg(F.min_by("value", "key").alias("value"))


def expand_phrases(df: DataFrame, mapping: Mapping[str, str], column: str = "text", output: str | None = None) -> DataFrame:
    """Replace phrases by their values, from left to right, the longest at each token.

    ``mapping`` has the rows of ``phrase_lexicon``. Tokens are compared exactly,
    inserted values are not looked up again, and the result joins all with
    single spaces. Null stays null.
    """
    joined = df.withColumn(output or column, join_tokens(tokens(column)))
    return joined.withColumn(output or column, _expanded(F.col(output or column), mapping))


def _expanded(text: Column, mapping: Mapping[str, str]) -> Column:
    return replace_spans(text, phrase_pattern(p for p in mapping if " " in p), mapping)
