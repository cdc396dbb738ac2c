"""Spelling correction that takes the sentence into account.

It learns from posts that an editor corrected: which slips people make, and which
words follow each other. A typed word can then stand for any learned word that is
one slip away, or that was typed so before; the words that make the likeliest post
are taken. That also finds slips that are words themselves (``then`` for ``than``).

Texts use many more words than the editor saw. So words of a lexicon are changed
only where the editor changed them too, and other words only to learned ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import tokens
from tidings.session import new_run_folder

# A word with the brackets, quotes and stops around it. Handles, tags, links and numbers are none.
_WORD = re.compile(r"""(["'(]*)([^\W\d_]+(?:['’][^\W\d_]+)*)([.,;:!?)"']*)""")
_JAVA_WORD = r"""^["'(]*(\p{L}+(?:['’]\p{L}+)*)[.,;:!?)"']*\z"""
_SPACE = re.compile(r"(\s+)")
_KEYS = {letter: (row, place) for row, keys in enumerate(("qwertyuiop", "asdfghjkl", "zxcvbnm")) for place, letter in enumerate(keys)}
# In how many ways a word of one letter can suffer each kind of slip.
_WAYS = {"left out": 1, "doubled": 1, "swapped": 1, "next key": 6, "other key": 25, "added": 25}
_SHORTEST = 3  # letters; one slip turns shorter words into too many others
# A word that was never learned counts as this many sightings.
_UNSEEN = 0.02
# How much likelier another reading must be where the typed word is itself a word.
_CAUTION = 10
_EDGE = ""  # stands before and after a post


def kind_of_slip(typed: str, meant: str) -> str | None:
    """How one slip turns ``meant`` into ``typed``; None if it takes more, or none."""
    start = 0
    while start < min(len(typed), len(meant)) and typed[start] == meant[start]:
        start += 1
    got, want = typed[start:], meant[start:]
    if got == want:
        return None
    if got == want[1:]:
        return "left out"
    if got[1:] == want:
        return "doubled" if start and got[0] == typed[start - 1] else "added"
    if got[:2] == want[1::-1] and got[2:] == want[2:]:
        return "swapped"
    if got[1:] != want[1:]:
        return None
    (row, place), (other_row, other_place) = _KEYS.get(got[0], (9, 9)), _KEYS.get(want[0], (-9, -9))
    return "next key" if abs(row - other_row) <= 1 and abs(place - other_place) <= 1 else "other key"


def _shortened(word: str) -> set[str]:
    return {word, *(word[:k] + word[k + 1 :] for k in range(len(word)))}


@dataclass
class Corrector:
    """What was learned; ``correct`` applies it to a text."""

    words: Counter = field(default_factory=Counter)
    pairs: Counter = field(default_factory=Counter)
    typed_as: dict[str, Counter] = field(default_factory=lambda: defaultdict(Counter))
    kinds: Counter = field(default_factory=lambda: Counter(dict.fromkeys([None, *_WAYS], 1)))
    near: dict[str, set[str]] = field(default_factory=lambda: defaultdict(set))
    right: frozenset[str] = frozenset()
    size: int = 1  # words learned, repeats included
    known: dict[str, list[tuple[str, float]]] = field(default_factory=dict)  # readings of words met so far

    def learn(self, post: Sequence[tuple[str, str]]) -> None:
        """Count the words of one post, given as (typed, meant)."""
        last = _EDGE
        self.words[last] += 1
        self.size += 1 + len(post)
        for typed, meant in post:
            got, want = _WORD.fullmatch(typed), _WORD.fullmatch(meant.replace(" ", ""))
            core = meant.strip("\"'(.,;:!?)").lower() if got and want else meant
            if got and want:
                self.typed_as[got[2].lower()][core] += 1
                self.kinds[kind_of_slip(got[2].lower(), core)] += 1
                for key in _shortened(core) if len(core) >= _SHORTEST else ():
                    self.near[key].add(core)
            self.words[core] += 1
            self.pairs[last, core] += 1
            last = core
        self.pairs[last, _EDGE] += 1

    def is_near(self, word: str) -> bool:
        """Whether the word could be taken for a slip of a learned one."""
        return word not in self.words and any(kind_of_slip(word, w) for key in _shortened(word) for w in self.near.get(key, ()))

    def _readings(self, typed: str) -> list[tuple[str, float]]:
        """Words that ``typed`` can stand for, with the log of how likely each is typed so."""
        seen = self.typed_as.get(typed, {})
        meant = {typed, *seen}
        if len(typed) >= _SHORTEST and typed not in self.right:
            meant |= {w for key in _shortened(typed) for w in self.near.get(key, ())}
        found, total = [], self.kinds.total()
        for word in sorted(meant):
            kind = kind_of_slip(typed, word)
            if word == typed:
                chance = self.kinds[None] / total
            elif kind:
                chance = self.kinds[kind] / total / (_WAYS[kind] * len(word))
            else:
                chance = 0.0
            # What was seen of this word counts as much as the general rule does for ten.
            chance = (seen.get(word, 0) + 10 * chance) / (self.words[word] + 10)
            if word != typed and (typed in self.words or typed in self.right):
                chance /= _CAUTION
            if chance:
                found.append((word, math.log(chance)))
        return found

    def _follows(self, last: str, word: str) -> float:
        alone = (self.words[word] or _UNSEEN) / self.size
        return math.log((self.pairs[last, word] + 5 * alone) / (self.words[last] + 5))

    def meant(self, typed: Sequence[str]) -> list[str]:
        """The likeliest words behind the typed ones, all in lower case."""
        best: dict[str, tuple[float, tuple | None]] = {_EDGE: (0.0, None)}
        for word in typed:
            reached = {}
            for reading, chance in self._cached(word):
                score, last = max((score + self._follows(last, reading), last) for last, (score, _) in best.items())
                reached[reading] = (score + chance, (last, best[last][1]))
            best = reached
        score, last = max((score + self._follows(last, _EDGE), last) for last, (score, _) in best.items())
        path, found = (last, best[last][1]), []
        while path[1] is not None:
            found.append(path[0])
            path = path[1]
        return found[::-1]

    def _cached(self, word: str) -> list[tuple[str, float]]:
        if word not in self.known:
            if len(self.known) >= 100_000:
                self.known.clear()
            self.known[word] = self._readings(word) if _WORD.fullmatch(word) else [(word, 0.0)]
        return self.known[word]

    def correct(self, text: str) -> str:
        """The text with its slips corrected; spaces, punctuation and first capitals stay."""
        parts = _SPACE.split(text)
        places = [k for k in range(0, len(parts), 2) if parts[k]]
        split = [_WORD.fullmatch(parts[k]) for k in places]
        typed = [found[2].lower() if found else parts[k] for k, found in zip(places, split)]
        for k, found, before, after in zip(places, split, typed, self.meant(typed)):
            if found and before != after:
                parts[k] = found[1] + (after[0].upper() + after[1:] if found[2][0].isupper() else after) + found[3]
        return "".join(parts)


def usual_words(texts: DataFrame, column: str = "text", share: float = 1e-4, least: int = 5) -> DataFrame:
    """(word) that make up at least ``share`` of all words in lower case; slips of one word are rarer.

    There are at most ``1 / share`` of them. In short tables a word also needs ``least`` uses.
    """
    words = F.transform(tokens(column), lambda token: F.regexp_extract(F.lower(token), _JAVA_WORD, 1))
    counted = texts.select(F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    path = new_run_folder(texts.sparkSession, "usual-words")  # so that the texts are read once
    counted.write.parquet(path)
    counted = texts.sparkSession.read.schema("word string, n long").parquet(path)
    total = counted.agg(F.sum("n")).first()[0] or 0
    return counted.where(F.col("n") >= max(least, share * total)).select("word")


def learn_corrector(corrected: DataFrame, lexicon: DataFrame, max_posts: int = 20_000) -> Corrector:
    """Learn from (post_id, position, token, intended), from ``max_posts`` posts at most.

    ``lexicon`` (word) lists words that are right as they are. Only those that look
    like a slip of a learned word are held, so their number doesn't grow with the lexicon.
    """
    words = F.sort_array(F.collect_list(F.struct("position", "token", "intended"))).alias("words")
    posts = corrected.where("length(token) > 0 and length(intended) > 0").groupBy("post_id").agg(words)
    corrector = Corrector()
    for row in posts.orderBy(F.xxhash64("post_id"), "post_id").limit(max_posts).collect():
        corrector.learn([(w["token"], w["intended"]) for w in row["words"]])

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[corrector.is_near(word) for word in batch["word"]]]

    listed = lexicon.select(F.lower("word").alias("word")).where("word is not null").distinct()
    corrector.right = frozenset(r["word"] for r in listed.mapInPandas(near, "word string").collect())
    return corrector


def correct_in_context(df: DataFrame, corrector: Corrector, column: str = "text", output: str | None = None) -> DataFrame:
    """Correct the slips in ``column``. Null stays null."""

    @F.pandas_udf("string")
    def corrected(texts: pd.Series) -> pd.Series:
        return texts.map(corrector.correct, na_action="ignore")

    return df.withColumn(output or column, corrected(F.col(column)))
