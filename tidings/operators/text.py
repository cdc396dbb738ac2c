"""Text operators over a string column of any DataFrame or stream.

Every operator has the form ``op(df, column="text", output=None, ...)`` and
returns ``df`` with ``output`` (default: ``column`` itself) rewritten. Row count
and all other columns are kept; null text stays null. The lexicon operators
take a :class:`Lexicons` bundle. A lexicon is folded into the plan as a literal
only after a Spark job has measured it against ``max_literal_entries`` and
``max_literal_bytes``; beyond that the token operators switch to a broadcast
or shuffle join (streams need the literal form).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions import lookup as L
from tidings.functions import patterns as P
from tidings.functions import text as T
from tidings.operators import lexicons as X
from tidings.operators.lookup_join import drop_tokens_by_join, replace_tokens_by_join

# Lexicons within both bounds become literals in the plan (shipped once per
# stage); larger ones are joined instead. Bytes are UTF-8 key plus value.
MAX_LITERAL_ENTRIES = 200_000
MAX_LITERAL_BYTES = 32 * 1024 * 1024


def _apply(df: DataFrame, column: str, output: str | None, expr) -> DataFrame:
    return df.withColumn(output or column, expr(F.col(column)))


@dataclass
class Lexicons:
    """The lexicon tables the cleaning steps read, prepared on first use.

    Each field is a DataFrame in the layout of the corresponding table:
    ``abbreviation_lines (lexicon, line_no, line)``, ``contractions (phrase,
    expansion)``, ``emoticons (face, label, line)``, ``emoji_names (name,
    symbol, line)``, ``stop_words (word)``, ``lemma_forms (form, pos, lemma,
    rank)``. Unused ones may be None.
    """

    abbreviation_lines: DataFrame | None = None
    contractions: DataFrame | None = None
    emoticons: DataFrame | None = None
    emoji_names: DataFrame | None = None
    stop_words: DataFrame | None = None
    lemma_forms: DataFrame | None = None
    max_literal_entries: int = MAX_LITERAL_ENTRIES
    max_literal_bytes: int = MAX_LITERAL_BYTES
    read: Callable[[str], DataFrame] | None = field(default=None, repr=False)
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, **options) -> "Lexicons":
        """Lexicon tables stored as ``{root}/{name}.parquet``; each is opened when a step needs it."""
        return cls(read=lambda name: spark.read.parquet(f"{root}/{name}.parquet"), **options)

    def _table(self, name: str) -> DataFrame | None:
        if getattr(self, name) is None and self.read is not None:
            setattr(self, name, self.read(name))
        return getattr(self, name)

    def _need(self, name: str) -> DataFrame:
        table = self._table(name)
        if table is None:
            raise ValueError(f"this step needs the {name} lexicon")
        return table

    # Prepared tables (Spark jobs over the raw lexicons).
    def abbreviations(self) -> DataFrame:
        return X.merged_abbreviations(self._need("abbreviation_lines"))

    def contraction_table(self) -> DataFrame:
        return X.contraction_variants(self._need("contractions"))

    def emoticon_table(self) -> DataFrame:
        return X.emoticon_variants(self._need("emoticons"))

    def emoji_table(self) -> DataFrame:
        return X.invert_emoji_names(self._need("emoji_names"))

    def lemma_table(self) -> DataFrame:
        return X.lemma_top_pos(self._need("lemma_forms"))

    def stop_word_table(self) -> DataFrame:
        if self._table("stop_words") is None:
            # Without a table, Spark ML's English list is the default.
            from pyspark.ml.feature import StopWordsRemover

            spark = SparkSession.getActiveSession()
            words = StopWordsRemover.loadDefaultStopWords("english")
            return spark.createDataFrame([(w,) for w in words], "word string")
        return X.distinct_words(self.stop_words)

    # Literal forms, when the checked size allows; None means "use a join".
    def _specs(self):
        return {
            "abbreviations": (self.abbreviations, "key", "value"),
            "contractions": (self.contraction_table, "phrase", "expansion"),
            "lemmas": (self.lemma_table, "form", "lemma"),
            "emoticons": (self.emoticon_table, "face", "label"),
            "emoji": (self.emoji_table, "symbol", "label"),
            "stop_words": (self.stop_word_table, "word", None),
        }

    def prefetch(self, names) -> None:
        """Collect several lexicons with two small Spark jobs: one measures each
        lexicon (rows and UTF-8 bytes), the other collects those within
        ``max_literal_entries`` and ``max_literal_bytes``. Larger lexicons are
        marked for the join path and never reach the driver."""
        specs = self._specs()
        wanted = [n for n in dict.fromkeys(names) if n in specs and n not in self._cache]
        if not wanted:
            return
        frames = {}
        for name in wanted:
            table, key, value = specs[name]
            val = F.col(value) if value else F.lit(None)
            frames[name] = table().select(
                F.lit(name).alias("_kind"), F.col(key).alias("_k"), val.cast("string").alias("_v")
            )
        size = F.coalesce(F.octet_length("_k"), F.lit(0)) + F.coalesce(F.octet_length("_v"), F.lit(0))
        measured = {
            r["_kind"]: (r["rows"], r["bytes"] or 0)
            for r in _union(list(frames.values()))
            .groupBy("_kind")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(size).alias("bytes"))
            .collect()
        }
        # A lexicon with no rows does not appear in the measurement and fits.
        fits = [
            n for n in wanted
            if n not in measured
            or (measured[n][0] <= self.max_literal_entries and measured[n][1] <= self.max_literal_bytes)
        ]
        grouped: dict[str, list] = {name: [] for name in fits}
        present = [n for n in fits if n in measured]
        if present:
            for row in _union([frames[n] for n in present]).collect():
                grouped[row["_kind"]].append((row["_k"], row["_v"]))
        for name in wanted:
            if name not in grouped:
                self._cache[name] = None
            elif name == "stop_words":
                self._cache[name] = sorted({k for k, _ in grouped[name]})
            else:
                self._cache[name] = dict(grouped[name])

    def _mapping(self, name: str, table, key: str, value: str):
        if name not in self._cache:
            self.prefetch([name])
        return self._cache[name]

    def abbreviation_map(self):
        return self._mapping("abbreviations", self.abbreviations, "key", "value")

    def contraction_map(self):
        return self._mapping("contractions", self.contraction_table, "phrase", "expansion")

    def lemma_map(self):
        return self._mapping("lemmas", self.lemma_table, "form", "lemma")

    def emoticon_map(self):
        return self._required_literal("emoticons", self.emoticon_table, "face", "label")

    def emoji_map(self):
        return self._required_literal("emoji", self.emoji_table, "symbol", "label")

    def stop_word_list(self):
        if "stop_words" not in self._cache:
            self.prefetch(["stop_words"])
        return self._cache["stop_words"]

    def _required_literal(self, name, table, key, value):
        mapping = self._mapping(name, table, key, value)
        if mapping is None:
            raise ValueError(
                f"the {name} lexicon has more than {self.max_literal_entries} entries; "
                "span matching compiles it into one pattern and needs it smaller"
            )
        return mapping


def _union(frames):
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# --- pattern operators -------------------------------------------------------


def lowercase(df, column="text", output=None):
    return _apply(df, column, output, T.lowercase)


def strip_punctuation(df, column="text", output=None, keep_underscore=False):
    return _apply(df, column, output, lambda c: T.strip_punctuation(c, keep_underscore))


def strip_urls(df, column="text", output=None):
    return _apply(df, column, output, T.strip_urls)


def strip_html(df, column="text", output=None):
    return _apply(df, column, output, T.strip_html)


def strip_mentions(df, column="text", output=None):
    return _apply(df, column, output, T.strip_mentions)


def strip_hashtags(df, column="text", output=None):
    return _apply(df, column, output, T.strip_hashtags)


def squeeze_spaces(df, column="text", output=None):
    return _apply(df, column, output, T.squeeze_spaces)


def strip_emoji(df, column="text", output=None, legacy_ranges=False):
    """Replace pictograph runs by one space. ``legacy_ranges`` uses the older
    six-range class, which also deletes CJK and Hangul text."""
    fn = T.strip_emoji_legacy_ranges if legacy_ranges else T.strip_emoji
    return _apply(df, column, output, fn)


def strip_emoticons(df, column="text", output=None, lexicons: Lexicons | None = None):
    faces = list(_lex(lexicons).emoticon_map())
    pattern = P.face_pattern(faces)
    return _apply(df, column, output, lambda c: T.strip_pattern(c, pattern))


# --- lexicon operators -------------------------------------------------------


def _lex(lexicons):
    if lexicons is None:
        raise ValueError("this step needs lexicons")
    return lexicons


def emoji_to_words(df, column="text", output=None, lexicons: Lexicons | None = None, pad=False):
    """Replace each known emoji sequence by its underscored name; unknown stay."""
    mapping = _lex(lexicons).emoji_map()
    pattern = P.emoji_sequence_pattern(mapping)
    return _apply(df, column, output, lambda c: L.replace_spans(c, pattern, mapping, pad))


def emoticons_to_words(df, column="text", output=None, lexicons: Lexicons | None = None, pad=False):
    """Replace each emoticon face by its underscored label, in one pass."""
    mapping = _lex(lexicons).emoticon_map()
    pattern = P.face_pattern(mapping)
    return _apply(df, column, output, lambda c: L.replace_spans(c, pattern, mapping, pad))


def _too_large_for_stream(df):
    if df.isStreaming:
        raise ValueError(
            "this lexicon is above max_literal_entries; on a stream, run the step per micro-batch "
            "(foreachBatch) so it can join"
        )


def _replace_tokens(df, column, output, mapping, table, key, value):
    if mapping is not None:
        return _apply(df, column, output, lambda c: L.replace_tokens(c, mapping))
    _too_large_for_stream(df)
    return replace_tokens_by_join(df, column, output or column, table(), key, value)


def expand_contractions(df, column="text", output=None, lexicons: Lexicons | None = None):
    lx = _lex(lexicons)
    return _replace_tokens(
        df, column, output, lx.contraction_map(), lx.contraction_table, "phrase", "expansion"
    )


def expand_abbreviations(df, column="text", output=None, lexicons: Lexicons | None = None):
    lx = _lex(lexicons)
    return _replace_tokens(df, column, output, lx.abbreviation_map(), lx.abbreviations, "key", "value")


def lemmatize(df, column="text", output=None, lexicons: Lexicons | None = None):
    """Replace each token that is a known word form by the lemma of its
    top-ranked reading (one pass: lemmas are not looked up again)."""
    lx = _lex(lexicons)
    return _replace_tokens(df, column, output, lx.lemma_map(), lx.lemma_table, "form", "lemma")


def drop_stop_words(df, column="text", output=None, lexicons: Lexicons | None = None):
    lx = _lex(lexicons)
    words = lx.stop_word_list()
    if words is not None:
        return _apply(df, column, output, lambda c: L.drop_tokens(c, words))
    _too_large_for_stream(df)
    return drop_tokens_by_join(df, column, output or column, lx.stop_word_table(), "word")


def tokenize(df, column="text", output="tokens"):
    return _apply(df, column, output, T.tokens)


def token_positions(df, key="doc_id", column="text"):
    """One row per token: key, position from 0, token. Blank text gives no rows."""
    return df.select(key, F.posexplode(T.tokens(F.col(column))).alias("position", "token"))
