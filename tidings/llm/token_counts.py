"""Token counts of documents, without tokenizing any document.

A byte-level BPE tokenizer cuts a text into pre-tokens (words with the space
before them, numbers, runs of signs or white space) and splits each on its own.
So the pieces of a pre-token are counted once for the whole corpus, and a
document's tokens are the sum over its pre-tokens, each times its frequency.

Frequent pre-tokens are few and make up nearly all text: tasks hold their counts
in a table of bounded size. The many rare ones are joined through a shuffle. None
of them is frequent, so no key of that join is hot.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import written

# Bounds of the table of frequent pre-tokens that every task holds.
MOST_HELD = 250_000
MOST_HELD_CHARACTERS = 8_000_000
# Distinct pre-tokens that a task gathers before it passes their counts on.
_GATHERED = 500_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(1)
def character_kinds() -> tuple[np.ndarray, np.ndarray]:
    """(first code point, kind) of each run of code points of one kind.

    The tokenizer library says itself which characters are letters, numbers and
    white space, because Python may know another version of Unicode.
    """
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    points = np.r_[0:0xD800, 0xE000:0x110000]  # all but surrogates
    every = "".join(map(chr, points.tolist()))
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, name, one in ((_SPACE, r"\s", " "), (_LETTER, r"\p{L}", "a"), (_NUMBER, r"\p{N}", "1")):
        marked = Replace(Regex(name), one).normalize_str(every)
        kinds[points[np.frombuffer(marked.encode("utf-32-le"), np.uint32) == ord(one)]] = kind
    starts = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]])
    return starts, kinds[starts]


def pre_tokens(text: str, kinds: np.ndarray) -> list[str]:
    """The pre-tokens of a text in order; joined, they are the text.

    ``kinds`` has the kind of every code point. A pre-token is a run of one kind
    with one space before it, an English ending such as ``'s`` or ``'ll`` after
    another pre-token, or white space up to the character before the next run.
    """
    if not text:
        return []
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind, size = kinds[codes], len(codes)
    cut = np.ones(size + 1, bool)  # whether a pre-token starts at a character
    inner = cut[1:size]
    np.not_equal(kind[1:], kind[:-1], out=inner)
    after_space = inner & (kind[:-1] == _SPACE)
    inner &= ~(after_space & (codes[:-1] == 32))
    cut[: size - 1] |= after_space
    for at in np.flatnonzero(cut[:size] & (codes == 39)).tolist():
        letters = text[at + 1 : at + 3]
        length = 3 if letters in ("re", "ve", "ll") else 2 if letters[:1] in ("s", "t", "m", "d") else 0
        if length and letters:
            cut[at + 1 : at + length] = False
            cut[at + length] = True
    starts = np.flatnonzero(cut).tolist()
    return [text[i:j] for i, j in zip(starts, starts[1:])]


def _splitter(runs: tuple[np.ndarray, np.ndarray], special: list[str]) -> Callable[[str | None], list[str]]:
    """A function that splits texts; a special string in a text stays whole."""
    starts, kinds = runs
    table = np.repeat(kinds, np.diff(np.r_[starts, 0x110000]))
    # Where several fit, the longest counts.
    listed = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def split(text: str | None) -> list[str]:
        if not text or not listed or not listed.search(text):
            return pre_tokens(text or "", table)
        parts = listed.split(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else pre_tokens(part, table))]

    return split


def _special_strings(tokenizer: str) -> list[str]:
    """Strings that the tokenizer takes as one token; raises unless it is a plain byte-level BPE."""
    parts = json.loads(tokenizer)
    before = parts["pre_tokenizer"] or {}
    plain = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    added = parts["added_tokens"]
    if not plain or parts["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("tokens can be counted by pre-token only for a byte-level BPE without a normalizer")
    return [t["content"] for t in added]


def _byte_letters(tokenizer) -> dict[int, str]:
    """The letter that stands for each byte of a text in the tokenizer's vocabulary."""
    # Together these characters have every byte that UTF-8 uses.
    points = [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]
    return {
        byte: letter
        for c in map(chr, points)
        for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)
        for byte, letter in zip(c.encode(), part)
    }


def _held(pieces: DataFrame) -> dict[str, int]:
    """Tokens of the most frequent pre-tokens, within the bounds above."""
    short = pieces.where(F.length("piece") <= 1000).withColumn("level", F.floor(F.log2("n") * 8))
    levels = short.groupBy("level").agg(F.count("*").alias("pieces"), F.sum(F.length("piece")).alias("size")).collect()
    number = characters = 0
    least = None
    for row in sorted(levels, key=lambda r: -r["level"]):  # a few hundred at most
        number, characters = number + row["pieces"], characters + row["size"]
        if number > MOST_HELD or characters > MOST_HELD_CHARACTERS:
            break
        least = row["level"]
    if least is None:
        return {}
    return {r["piece"]: r["tokens"] for r in short.where(F.col("level") >= least).select("piece", "tokens").collect()}


def count_tokens(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) for each row of ``documents``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. Tokens are
    those of the whole text without added begin or end tokens; special strings
    inside a text count as one token. Null counts as empty, which has none.
    Repeated rows each give a row and a null key stays null.
    """
    runs, special = character_kinds(), _special_strings(tokenizer)

    def counts(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"piece": pd.Series(list(seen), dtype=object), "n": list(seen.values())})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, seen = _splitter(runs, special), Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(split(value))
                if len(seen) > _GATHERED:
                    yield counts(seen)
                    seen.clear()
        yield counts(seen)

    @F.pandas_udf("int")
    def tokens_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        whole = Tokenizer.from_str(tokenizer)
        model, letters = whole.model, _byte_letters(whole)
        for batch in batches:
            # The model takes a text's bytes as letters of its own.
            yield pd.Series(
                [1 if p in special else len(model.tokenize(p.encode().decode("latin-1").translate(letters))) for p in batch],
                dtype="int32",
            )

    texts = documents.select(F.col(text).alias("text"))
    seen = texts.mapInPandas(gather, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = written(seen.withColumn("tokens", tokens_of("piece")), "pre-tokens")
    held = _held(pieces)

    @F.pandas_udf("known long, rest array<struct<piece:string,n:int>>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        split = _splitter(runs, special)

        def sums(value: str | None) -> tuple[int, list[dict]]:
            known, rest = 0, []
            for piece, n in Counter(split(value)).items():
                tokens = held.get(piece)
                if tokens is None:
                    rest.append({"piece": piece, "n": n})
                else:
                    known += n * tokens
            return known, rest

        for batch in batches:
            yield pd.DataFrame([sums(t) for t in batch], columns=["known", "rest"])

    counted = written(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long").alias("n_bytes"),
            look_up(F.col(text)).alias("found"),
        ),
        "token-counts",
    )
    rare = (
        counted.select("row", F.inline("found.rest"))
        .join(pieces.select("piece", "tokens"), "piece")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("tokens")).alias("rare"))
    )
    n_tokens = F.col("found.known") + F.coalesce("rare", F.lit(0))
    return counted.join(rare, "row", "left").select(F.col("key").alias(key), "n_bytes", n_tokens.alias("n_tokens"))
