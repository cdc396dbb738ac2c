"""Lexicon lookups as column expressions.

A lexicon small enough to be held as a literal is folded into the plan. It is
shipped as one JSON string parsed by ``from_json``, which the optimizer folds
into a map literal, so building the plan costs one call however many entries
there are. Spark looks a key up in a map by scanning its keys, so a large
lexicon is split into buckets of about ``BUCKET_KEYS`` entries by the CRC-32 of
the key: a lookup computes the token's bucket and scans only that bucket, for
hits and misses alike. Small lexicons use one map behind an ``IN`` test (a hash
set after optimization), so misses never touch the map. Lexicons too large for
literals go through a join instead; see ``tidings.operators.lookup_join``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.text import join_tokens, tokens

# Lexicons up to this size use a single map behind an IN test.
SINGLE_MAP_KEYS = 64
# Up to this size an IN test (a hash set after optimization) screens out
# misses before the bucketed map is consulted; it is built key by key, so
# larger lexicons rely on the buckets alone.
GUARD_KEYS = 5_000
# Target number of keys per bucket for larger lexicons.
BUCKET_KEYS = 16


def _json_literal(value, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def literal_map(mapping: Mapping[str, str]) -> Column:
    return _json_literal(dict(mapping), "map<string,string>")


def _bucket_count(size: int) -> int:
    count = 1
    while count * BUCKET_KEYS < size:
        count *= 2
    return count


def bucket_of(key: str, buckets: int) -> int:
    """The bucket a key falls in; ``bucket_index`` computes the same in Spark."""
    return zlib.crc32(key.encode("utf-8")) % buckets


def bucket_index(value: Column, buckets: int) -> Column:
    return (F.pmod(F.crc32(value.cast("binary")), F.lit(buckets)) + 1).cast("int")


def _bucketed(mapping: Mapping[str, str]):
    count = _bucket_count(len(mapping))
    parts: list[dict[str, str]] = [{} for _ in range(count)]
    for key, val in mapping.items():
        parts[bucket_of(key, count)][key] = val
    return _json_literal(parts, "array<map<string,string>>"), count


def lookup(value: Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """``mapping[value]`` when ``value`` is a key, else ``default`` (``value`` itself)."""
    fallback = value if default is None else default
    if not mapping:
        return fallback
    if len(mapping) <= SINGLE_MAP_KEYS:
        return F.when(value.isin(list(mapping)), F.try_element_at(literal_map(mapping), value)).otherwise(fallback)
    maps, count = _bucketed(mapping)
    found = F.try_element_at(F.element_at(maps, bucket_index(value, count)), value)
    if len(mapping) <= GUARD_KEYS:
        return F.when(value.isin(list(mapping)), found).otherwise(fallback)
    return F.when(found.isNotNull(), found).otherwise(fallback)


def member(value: Column, words: Iterable[str]) -> Column:
    """True when ``value`` is one of ``words`` (false for null)."""
    words = sorted(set(words))
    if len(words) <= GUARD_KEYS:
        return F.coalesce(value.isin(words), F.lit(False))
    marker = lookup(value, {w: "" for w in words}, F.lit(None).cast("string"))
    return marker.isNotNull()


def replace_tokens(c, mapping: Mapping[str, str]) -> Column:
    """Split into tokens, replace each token that is a key, rejoin with single spaces."""
    return join_tokens(F.transform(tokens(c), lambda w: lookup(w, mapping)))


def drop_tokens(c, words) -> Column:
    """Split into tokens, drop those in ``words``, rejoin with single spaces."""
    words = sorted(set(words))
    arr = tokens(c)
    if words:
        arr = F.filter(arr, lambda w: ~member(w, words))
    return join_tokens(arr)


# A noncharacter used to mark match boundaries; text that already contains it
# takes the slower path below, so no input is altered.
_MARK = "￿"


def replace_spans(c, pattern: str, mapping: Mapping[str, str], pad: bool = False) -> Column:
    """Replace each match of ``pattern`` that is a key of ``mapping`` by its value.

    Matches are wrapped in a marker character by one ``regexp_replace`` (whose
    pattern is compiled once per task), and the text is split on that single
    character, which needs no regex: the odd pieces are the matches. Matches
    that are not keys stay unchanged; with ``pad`` each inserted value gets one
    space on either side. Text that already contains the marker is cut with
    ``split`` on the pattern and listed with ``regexp_extract_all`` instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    if pad:
        mapping = {k: f" {v} " for k, v in mapping.items()}

    def render(match: Column) -> Column:
        return lookup(match, mapping)

    marked = F.regexp_replace(c, pattern, _MARK + "$0" + _MARK)
    pieces = F.split(marked, _MARK, -1)
    fast = F.array_join(F.transform(pieces, lambda p, i: F.when(i % 2 == 1, render(p)).otherwise(p)), "")

    between = F.split(c, pattern, -1)
    found = F.regexp_extract_all(c, F.lit(pattern), 0)
    slow = F.array_join(
        F.zip_with(between, found, lambda piece, m: F.concat(piece, F.coalesce(render(m), F.lit("")))), ""
    )
    return F.when(F.instr(c, _MARK) > 0, slow).otherwise(fast)
