"""Java regular expressions used by the text operators.

They are written for Spark's regex engine (java.util.regex). Where a pattern
also serves as an RE2 pattern for a SQL cross-check, it avoids lookaround.
"""

from __future__ import annotations

import unicodedata

# What Python's str.split() treats as whitespace: U+0009-U+000D, U+001C-U+0020,
# U+0085 and every Unicode space, line or paragraph separator (U+00A0 included).
WS_CLASS = r"\t-\r\x1c-\x20\x{85}\p{Z}"
WHITESPACE = f"[{WS_CLASS}]"
TOKEN = f"[^{WS_CLASS}]+"

# Word characters: Unicode letters, Unicode numbers and underscore.
WORD = r"[\p{L}\p{N}_]"
MENTION = "@" + WORD + "+"
HASHTAG = "#" + WORD + "+"

# An HTML tag: "<", anything but ">" or a line feed, then ">".
HTML_TAG = r"<[^>\n]*>"

# A web address: lower-case scheme or "www.", one host label with inner
# hyphens only, a dot, then two or more non-whitespace characters.
URL = (
    r"(?:https?://|www\.)[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?\."
    f"[^{WS_CLASS}]{{2,}}"
)

# The 32 ASCII punctuation characters, with and without the underscore.
PUNCTUATION = r"[!-/:-@\[-`{-~]"
PUNCTUATION_KEEP_UNDERSCORE = r"[!-/:-@\[-^`{-~]"

SPACE_RUN = " {2,}"

# Emoji pictographs: the supplementary symbol blocks, miscellaneous symbols and
# dingbats, arrows and stars, and a few single watch/media symbols.
PICTOGRAPH_CLASS = (
    r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B05}-\x{2B55}"
    r"\x{231A}\x{231B}\x{23E9}-\x{23FA}\x{24C2}"
)
PICTOGRAPH = f"[{PICTOGRAPH_CLASS}]"
EMOJI_RUN = f"{PICTOGRAPH}[{PICTOGRAPH_CLASS}\\x{{FE0F}}\\x{{200D}}]*"

# An older six-range emoji class, kept for compatibility. The last range spans
# U+24C2-U+1F251 and therefore also covers CJK and Hangul text.
LEGACY_EMOJI_RANGES = (
    r"[\x{1F600}-\x{1F64F}\x{1F300}-\x{1F5FF}\x{1F680}-\x{1F6FF}"
    r"\x{1F1E0}-\x{1F1FF}\x{2702}-\x{27B0}\x{24C2}-\x{1F251}]+"
)

# One emoji sequence: a pair of regional indicators (a flag), a keycap, or up to
# seven pictograph units joined by U+200D, where a unit may carry U+FE0F or a
# skin-tone modifier.
_UNIT = f"{PICTOGRAPH}[\\x{{FE0F}}\\x{{1F3FB}}-\\x{{1F3FF}}]?"
EMOJI_SEQUENCE = (
    r"[\x{1F1E6}-\x{1F1FF}]{2}"
    r"|[#*0-9]\x{FE0F}?\x{20E3}"
    f"|{_UNIT}(?:\\x{{200D}}{_UNIT}){{0,6}}"
)

# Two hyphen spellings of emoticon faces: ASCII and the non-breaking hyphen.
HYPHEN = "-"
NON_BREAKING_HYPHEN = "‑"

_ALNUM_CATEGORIES = ("L", "N")


def literal(text: str) -> str:
    """Quote ``text`` as a Java regex literal, one character at a time."""
    out = []
    for ch in text:
        if ch.isascii() and ch.isalnum():
            out.append(ch)
        elif ch.isascii() and ch.isprintable() and ch != " ":
            out.append("\\" + ch)
        else:
            out.append(f"\\x{{{ord(ch):X}}}")
    return "".join(out)


def has_letter_or_digit(text: str) -> bool:
    return any(unicodedata.category(ch)[0] in _ALNUM_CATEGORIES for ch in text)


def face_pattern(faces) -> str:
    """One left-to-right pattern for emoticon faces.

    At each position the longest face that matches and meets its boundary rule
    wins: a face with a letter or digit must not touch a letter or digit on
    either side; any other face must not be followed by "/" (so "://" in a link
    is not a face). A look-ahead on the faces' first characters keeps the scan
    cheap on ordinary text.
    """
    faces = sorted(set(faces), key=lambda f: (-len(f), f))
    if not faces:
        return r"(?!)"
    alternatives = []
    for face in faces:
        body = literal(face)
        if has_letter_or_digit(face):
            alternatives.append(rf"(?<![\p{{L}}\p{{N}}]){body}(?![\p{{L}}\p{{N}}])")
        else:
            alternatives.append(f"{body}(?!/)")
    first = "".join(sorted({literal(f[0]) for f in faces}))
    return f"(?=[{first}])(?:{'|'.join(alternatives)})"


def emoji_sequence_pattern(extra_symbols=()) -> str:
    """EMOJI_SEQUENCE, plus single characters that a lexicon lists as symbols."""
    singles = sorted({s for s in extra_symbols if len(s) == 1})
    if not singles:
        return EMOJI_SEQUENCE
    return EMOJI_SEQUENCE + "|[" + "".join(literal(s) for s in singles) + "]"
