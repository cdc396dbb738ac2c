"""Secrets in texts, with weak candidates linked to the other parts of a credential.

Some secrets can be told by their form. Others look like any random word; they
are reported only where the parts of a credential complement each other: an
access identifier and a secret, with or without an endpoint, within the same
scope. Identifiers, secrets and endpoints are joined by the distance between
their places in the text, along sorted lists, so no pairs are listed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Parts that mean nothing alone.
_IDENTIFIER = re.compile(
    r"""(?ia:\b(?:user(?:name)?|login|client_?id|account|access_?key(?:_?id)?)\b)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,64}"""
)
_SCHEMES = r"(?ia:\b(?:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|rediss?|amqps?)://)"
_ENDPOINT = re.compile(
    _SCHEMES + r"(?:[^\s/@]*@)?([A-Za-z0-9.:_-]+)"
    r"""|(?ia:\b(?:host|server|endpoint)\b["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,})"""
)
# A URL with the name and password of an account has all parts at once.
_ACCOUNT = re.compile(_SCHEMES + r"([^\s:/@]*):([^\s/@]+)@")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")
# What a word, a number or an ending written together with others is made of.
_PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
SCOPE = 300  # characters between the parts of a credential


def _entropy(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def _random(value: str) -> bool:
    """Whether a run of characters looks like a key.

    Words, dates and paths consist of short parts, or of words and numbers of some
    length. A key has a long part that changes between letters, digits and cases
    every few characters.
    """
    part = max(re.split("[-_/+=]", value), key=len)
    pieces = _PIECE.findall(part)
    mixed = len(part) >= 12 and len(part) <= 3 * len(pieces)
    return mixed and not value.isalpha() and _entropy(value) >= 3.5


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of secrets that their form gives away, sorted."""
    found = []
    lowered = text.lower()
    if any(k in lowered for k in _KEYWORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _near(starts: list[int], start: int, end: int, scope: int) -> bool:
    """Whether one of the sorted starts lies within ``scope`` of a span."""
    k = bisect_left(starts, start - scope)
    return k < len(starts) and starts[k] <= end + scope


def linked_spans(text: str, taken: list[tuple[int, int, str]], scope: int = SCOPE) -> list[tuple[int, int, str]]:
    """Weak secrets with an identifier in their scope, and those identifiers and endpoints.

    An access key of ``taken`` counts as an identifier too. Spans that overlap
    ``taken`` are left out.
    """
    identifiers = [m.span() for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    accounts = list(_ACCOUNT.finditer(text)) if "://" in text else []
    identifiers += [m.span(1) for m in accounts if m[1]]
    access = [s[:2] for s in taken if s[2] == "access"]
    if not identifiers and not access and not accounts:
        return []
    known = sorted(s for s, _ in [*identifiers, *access])
    secrets = [m.span(2) for m in accounts]
    secrets += [m.span() for m in _RUN.finditer(text) if _near(known, *m.span(), scope) and _random(m[0])]
    strong = sorted([s for s, _ in secrets] + [s[0] for s in taken if s[2] != "access"])
    parts = [(*s, "secret") for s in secrets]
    parts += [(*s, "identifier") for s in identifiers if _near(strong, *s, scope)]
    if parts:
        places = (m.span(1) if m[1] else m.span() for m in _ENDPOINT.finditer(text))
        parts += [(*place, "endpoint") for place in places if _near(strong, *place, scope)]
    # A secret wins over any other part that it meets.
    secret = _apart([p for p in parts if p[2] == "secret"], taken)
    return sorted(secret + _apart([p for p in parts if p[2] != "secret"], taken + secret))


def _apart(parts: list[tuple[int, int, str]], taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The first of ``parts`` at each place that overlap neither ``taken`` nor each other."""
    chosen, reach, k = [], -1, 0
    blocked = []
    for start, end, _ in sorted(taken):  # joined where they overlap
        if blocked and start < blocked[-1][1]:
            blocked[-1][1] = max(end, blocked[-1][1])
        else:
            blocked.append([start, end])
    for start, end, kind in sorted(parts):
        while k < len(blocked) and blocked[k][1] <= start:
            k += 1
        if start >= reach and not (k < len(blocked) and blocked[k][0] < end):
            chosen.append((start, end, kind))
            reach = end
    return chosen


def find_secrets(text: Column, scope: int = SCOPE) -> Column:
    """Array of (start, end, kind, base) for a whole text, by start; places are code points.

    ``base`` spans are told by their form. The others are parts of linked
    credentials: secret, identifier and endpoint. Null counts as empty.
    """

    @F.pandas_udf("array<struct<start:int,end:int,kind:string,base:boolean>>")
    def found(texts: pd.Series) -> pd.Series:
        def spans(text: str | None) -> list[dict]:
            base = base_spans(text or "")
            every = [(*s, True) for s in base] + [(*s, False) for s in linked_spans(text or "", base, scope)]
            every.sort(key=lambda s: (s[0], not s[3]))
            return [dict(zip(("start", "end", "kind", "base"), s)) for s in every]

        return pd.Series([spans(t) for t in texts], dtype=object)

    return found(text)


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """All rows, with each secret in the text replaced by ``mark``; other columns stay. Null stays null.

    Identifiers and endpoints stay, as they open nothing without the secret.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            base = base_spans(text)
            kept, reach = [], 0
            for start, end, _ in sorted([*base, *(s for s in linked_spans(text, base, scope) if s[2] == "secret")]):
                if start >= reach:
                    kept += [text[reach:start], mark]
                reach = max(reach, end)
            return "".join([*kept, text[reach:]])

        return pd.Series([clean(t) for t in texts], dtype=object)

    return documents.withColumn(text, redacted(F.col(text)))
