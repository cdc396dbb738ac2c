"""Text rewrites as Spark column expressions.

Each function takes a string column and returns the rewritten column. Null in
gives null out. None of them leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions import patterns as P


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c) -> Column:
    """Full Unicode lower case (U+0130 becomes i + U+0307; word-final sigma is ς)."""
    return F.lower(_col(c))


def strip_punctuation(c, keep_underscore: bool = False) -> Column:
    """Delete the 32 ASCII punctuation characters, inserting nothing."""
    pattern = P.PUNCTUATION_KEEP_UNDERSCORE if keep_underscore else P.PUNCTUATION
    return F.regexp_replace(_col(c), pattern, "")


def strip_urls(c) -> Column:
    return F.regexp_replace(_col(c), P.URL, " ")


def strip_html(c) -> Column:
    return F.regexp_replace(_col(c), P.HTML_TAG, " ")


def strip_mentions(c) -> Column:
    return F.regexp_replace(_col(c), P.MENTION, " ")


def strip_hashtags(c) -> Column:
    return F.regexp_replace(_col(c), P.HASHTAG, " ")


def squeeze_spaces(c) -> Column:
    """Collapse runs of U+0020 only; tabs, line breaks and other spaces stay."""
    return F.regexp_replace(_col(c), P.SPACE_RUN, " ")


def strip_emoji(c) -> Column:
    """Replace each run of pictographs (with joiners and U+FE0F) by one space."""
    return F.regexp_replace(_col(c), P.EMOJI_RUN, " ")


def strip_emoji_legacy_ranges(c) -> Column:
    """The older six-range emoji class, which also removes CJK text."""
    return F.regexp_replace(_col(c), P.LEGACY_EMOJI_RANGES, " ")


def strip_pattern(c, pattern: str) -> Column:
    return F.regexp_replace(_col(c), pattern, " ")


def tokens(c) -> Column:
    """Maximal runs of non-whitespace characters, in order (null stays null)."""
    # Splitting takes linear time; listing matches copies the rest of the text for each.
    return F.array_remove(F.split(_col(c), f"[{P.WS_CLASS}]+", -1), "")


def join_tokens(arr) -> Column:
    # array_join keeps null for a null array, where concat_ws would give "".
    return F.array_join(arr, " ")
