"""Cleaning chains: text operators applied in order across a table or stream.

A chain is a list of step names, each optionally with options, e.g.
``["strip_html", ("strip_punctuation", {"keep_underscore": True})]``. Every
step is a projection, so a chain stays one narrow stage: no shuffle of post
data unless a lexicon is too large for a literal (then that step joins).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tidings.operators import text as T

# Steps that need lexicons.
_LEXICON_STEPS = {
    "strip_emoticons": T.strip_emoticons,
    "emoji_to_words": T.emoji_to_words,
    "emoticons_to_words": T.emoticons_to_words,
    "expand_contractions": T.expand_contractions,
    "expand_abbreviations": T.expand_abbreviations,
    "drop_stop_words": T.drop_stop_words,
    "lemmatize": T.lemmatize,
}
_PLAIN_STEPS = {
    "strip_html": T.strip_html,
    "strip_urls": T.strip_urls,
    "strip_mentions": T.strip_mentions,
    "strip_hashtags": T.strip_hashtags,
    "strip_emoji": T.strip_emoji,
    "lowercase": T.lowercase,
    "strip_punctuation": T.strip_punctuation,
    "squeeze_spaces": T.squeeze_spaces,
}
STEPS = {**_PLAIN_STEPS, **_LEXICON_STEPS}
# The lexicon each step reads, so a chain can fetch them together.
_LEXICONS_OF = {
    "strip_emoticons": "emoticons",
    "emoji_to_words": "emoji",
    "emoticons_to_words": "emoticons",
    "expand_contractions": "contractions",
    "expand_abbreviations": "abbreviations",
    "drop_stop_words": "stop_words",
    "lemmatize": "lemmas",
}

# Markup before links (a link inside a tag would swallow its ">"); case-exact
# lexicons before lowercasing; punctuation after every step that needs "@",
# "#", ":", "<" or "."; stop words on the final tokens; spaces last.
DEFAULT_STEPS = (
    "strip_html",
    "strip_urls",
    "strip_mentions",
    "strip_hashtags",
    "strip_emoji",
    "strip_emoticons",
    "expand_contractions",
    "expand_abbreviations",
    "lowercase",
    "strip_punctuation",
    "drop_stop_words",
    "squeeze_spaces",
)

# The default chain with a lemma step after stop words.
LEMMA_STEPS = (*DEFAULT_STEPS[:-1], "lemmatize", "squeeze_spaces")

# Emoji and emoticons become padded word labels instead of being deleted, and
# underscores (which join label words) survive punctuation removal.
NAMED_SYMBOL_STEPS = (
    "strip_html",
    "strip_urls",
    "strip_mentions",
    "strip_hashtags",
    ("emoji_to_words", {"pad": True}),
    ("emoticons_to_words", {"pad": True}),
    "expand_contractions",
    "expand_abbreviations",
    "lowercase",
    ("strip_punctuation", {"keep_underscore": True}),
    "drop_stop_words",
    "squeeze_spaces",
)


def clean(
    df: DataFrame,
    lexicons: T.Lexicons | None = None,
    steps: Iterable = DEFAULT_STEPS,
    column: str = "text",
    output: str | None = None,
) -> DataFrame:
    """Apply ``steps`` in order to ``column``; the result goes to ``output``
    (default: ``column``). Other columns and the row count are kept."""
    current = column
    target = output or column
    steps = list(steps)
    if lexicons is not None:
        lexicons.prefetch(_LEXICONS_OF.get(s if isinstance(s, str) else s[0], "") for s in steps)
    for step in steps:
        name, options = (step, {}) if isinstance(step, str) else step
        if name not in STEPS:
            raise ValueError(f"unknown cleaning step {name!r}")
        options = dict(options)
        if name in _LEXICON_STEPS:
            options["lexicons"] = lexicons
        df = STEPS[name](df, column=current, output=target, **options)
        current = target
    return df
