"""License notices in documents, found by matching marked-up templates.

A template is wording with markup: ``<<optional>>...<<end>>`` may be left out,
``<<any 3>>`` stands for up to three words of any kind, ``<<one of a b>>`` for one
of the listed words, and ``<<not a b>>`` says that none of them comes next. It is compiled into an automaton over words; a
notice is accepted where all its mandatory wording stands exactly, in order.
Case, punctuation and line breaks don't matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.llm.license_templates import SHORT, long_texts

# Short phrases that name a license family.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Own wording of common notices, and short license texts and headers.
TEMPLATES = {
    "gpl-notice": "<<optional>>this <<any 3>> is<<end>> licensed under the gnu general public license"
    " <<optional>>version <<any 1>><<end>> <<optional>>or any later version<<end>>",
    "lgpl-notice": "licensed under the gnu <<one of lesser library>> general public license",
    "apache-2.0-notice": "licensed under the apache license version 2 0 <<optional>>the license<<end>>",
    "mit-notice": "<<optional>>this <<any 3>> is<<end>> <<one of released licensed distributed>> under the <<optional>>terms of the<<end>> mit license",
    **{
        f"cc-by{kind}-notice": f"licensed under <<optional>>a<<end>> <<optional>>creative commons<<end>> cc by{kind.replace('-', ' ')} <<not nc nd sa>>"
        for kind in ("", "-sa", "-nd", "-nc", "-nc-sa", "-nc-nd")
    },
    **SHORT,
}

_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

# Punctuation beyond ASCII, which words_of keeps in words.
_TYPOGRAPHIC = re.compile("[\u00a0\u00ab\u00bb\u2010-\u2027]")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Automaton:
    """States are numbered; ``steps[s]`` lists (word or None for any word, next state), ``free[s]`` states
    reached without a word, ``barred[s]`` words that must not follow there. ``anchor`` is the longest run of mandatory words; ``before`` the most words that
    can stand ahead of it."""

    steps: tuple[tuple[tuple[bytes | None, int], ...], ...]
    free: tuple[tuple[int, ...], ...]
    barred: dict[int, frozenset[bytes]]
    final: int
    anchor: bytes
    before: int


def compile_template(template: str) -> Automaton:
    steps: list[list[tuple[bytes | None, int]]] = [[]]
    free: list[list[int]] = [[]]
    barred: dict[int, frozenset[bytes]] = {}
    opened: list[int] = []
    runs: list[tuple[list[bytes], int]] = [([], 0)]
    longest = 0

    def grow() -> int:
        steps.append([])
        free.append([])
        return len(steps) - 1

    for markup, plain in re.findall(r"<<([^>]*)>>|([^<]+)", template):
        if markup == "optional":
            opened.append(len(steps) - 1)
            runs.append(([], longest))
        elif markup == "end":
            start, here = opened.pop(), len(steps) - 1
            free[start].append(here)
            runs.append(([], longest))
        elif markup.startswith("any "):
            most = int(markup[4:])
            first = len(steps) - 1
            for _ in range(most):
                steps[-1].append((None, len(steps)))
                grow()
            for state in range(first, len(steps) - 1):
                free[state].append(len(steps) - 1)
            longest += most
            runs.append(([], longest))
        elif markup.startswith("not "):
            free[-1].append(len(steps))
            barred[grow()] = frozenset(words_of(markup[4:]))
        elif markup.startswith("one of "):
            steps[-1] += [(word, len(steps)) for word in words_of(markup[7:])]
            grow()
            longest += 1
            runs.append(([], longest))
        for word in words_of(plain):
            steps[-1].append((word, len(steps)))
            grow()
            longest += 1
            if not opened:
                runs[-1][0].append(word)
    anchor, before = max(runs, key=lambda r: len(b" ".join(r[0])))
    return Automaton(tuple(map(tuple, steps)), tuple(map(tuple, free)), barred, len(steps) - 1, b" ".join(anchor), before)


def _reached(automaton: Automaton, states: set[int], following: bytes | None) -> set[int]:
    """``states`` and all that they lead to without a word, where ``following`` comes next."""
    waiting = list(states)
    while waiting:
        for state in automaton.free[waiting.pop()]:
            if state not in states and following not in automaton.barred.get(state, ()):
                states.add(state)
                waiting.append(state)
    return states


def accepts_at(automaton: Automaton, words: list[bytes], start: int) -> bool:
    """Whether some words from ``start`` on are accepted."""
    word_at = lambda k: words[k] if k < len(words) else None
    states = _reached(automaton, {0}, word_at(start))
    for at in range(start, len(words) + 1):
        if automaton.final in states:
            return True
        if at == len(words):
            return False
        after = {t for s in states for word, t in automaton.steps[s] if word is None or word == words[at]}
        states = _reached(automaton, after, word_at(at + 1))
        if not states:
            return False
    return False


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions where ``phrase`` starts; ``joined`` has a space before and after every word."""
    places, at, word, counted = [], joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        places.append(word)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return places


def scan_text(text: str | None, automata: dict[str, Automaton], phrases: dict[str, str]) -> dict:
    words = words_of(text)
    n_words = len(words)
    joined = b" " + b" ".join(words) + b" "
    places = {phrase: phrase_places(joined, phrase.encode()) for phrase in phrases}
    starts = [p for found in places.values() for p in found]
    base = {phrases[phrase] for phrase, found in places.items() if found}
    plain, changed = _TYPOGRAPHIC.subn(" ", text or "")
    if changed:
        words = words_of(plain)
        joined = b" " + b" ".join(words) + b" "
    notices = {
        label
        for label, automaton in automata.items()
        if any(
            accepts_at(automaton, words, start)
            for place in phrase_places(joined, automaton.anchor)
            for start in range(max(0, place - automaton.before), place + 1)
        )
    }
    return {
        "n_words": n_words,
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | notices)),
        "score": 1.0 if notices else 0.5 if base else 0.0,
    }


def scan_licenses(text: Column, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None) -> Column:
    """Struct of what a whole text says about its license.

    n_words, n_base (places of phrases), first_word and last_word (their first
    and last place in words from 0, else null), base_labels, labels (those of
    accepted templates too) and score: 1 if a template is accepted, 0.5 for a
    phrase alone, else 0. Null counts as empty.
    """
    known_templates = TEMPLATES | long_texts() if templates is None else templates
    automata = {label: compile_template(t) for label, t in known_templates.items()}
    known = PHRASES if phrases is None else phrases
    schema = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )

    @F.pandas_udf(schema)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan_text(t, automata, known) for t in texts], columns=[c.split()[0] for c in schema.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)
