"""Quality of documents: fixed rules, and boosted trees over document statistics."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm import boosting
from tidings.llm.tables import written

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("distinct_words", "upper", "digits", "marks", "ends")
# Shares of the text that can only speak against it.
FEATURES = ("length", "word_length", "symbols", "dup_lines", "repeats", "distinct", "upper", "digits", "marks", "ends")
MONOTONIC = {FEATURES.index(f): -1 for f in ("symbols", "dup_lines", "repeats")}
_UPPER, _DIGIT, _MARK = re.compile("[A-Z]+"), re.compile("[0-9]+"), re.compile("[!?|]+")


def repeated_window_words(words: list[str], length: int = 3) -> int:
    """How many words stand in a window of ``length`` words that occurs twice or more."""
    if len(words) <= length:
        return 0
    codes: dict[str, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - length + 1]
    for k in range(1, length):
        # Renumber after each word, so that codes stay below the number of words squared.
        _, windows = np.unique(windows * len(codes) + ids[k : len(ids) - length + 1 + k], return_inverse=True)
    repeated = np.bincount(windows)[windows] > 1
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, np.flatnonzero(repeated), 1)
    np.add.at(inside, np.flatnonzero(repeated) + length, -1)
    return int((inside.cumsum()[:-1] > 0).sum())


def document_statistics(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS and MORE for a whole text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    found = lambda pattern: sum(map(len, pattern.findall(text)))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(set(words)),
        found(_UPPER),
        found(_DIGIT),
        found(_MARK),
        text.count(".") + text.count(","),
    )


def statistics(text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{c} long" for c in (*COUNTS, *MORE)))
    def measured(texts: pd.Series) -> pd.DataFrame:
        rows = np.array([document_statistics(t) for t in texts], np.int64).reshape(-1, len(COUNTS) + len(MORE))
        return pd.DataFrame(rows, columns=[*COUNTS, *MORE])

    return measured(text)


def _features(s: pd.DataFrame) -> np.ndarray:
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.stack(
        [
            np.log1p(s["n_words"]),
            s["word_chars"] / words,
            s["n_symbols"] / chars,
            s["n_dup_lines"] / words,
            s["n_repeat_words"] / words,
            s["distinct_words"] / words,
            s["upper"] / chars,
            s["digits"] / chars,
            s["marks"] / chars,
            s["ends"] / words,
        ],
        axis=1,
    )


def _fails() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def rate_quality(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    max_labelled: int = 20_000,
    threshold: float = 0.35,
) -> DataFrame:
    """(key, counts, base_failed, quality, kept) for every row.

    The trees learn from at most ``max_labelled`` labelled documents, taken by
    a hash of their key, that pass the fixed rules; without labels they say
    nothing against any document. A document is kept if it passes the rules and
    its quality is at least ``threshold``. Null and empty texts have no words
    and fail; rows with a null key are rated like others.
    """
    measured = written(
        documents.select(F.col(key).alias("key"), statistics(F.col(text)).alias("s")).select("key", "s.*"), "statistics"
    )
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    known = known.groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("good"))
    sample = measured.where(~_fails()).join(known, "key")
    share = 0.9 * max_labelled / max(1, sample.count())
    sample = sample.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000).limit(max_labelled).toPandas()
    if len(sample):
        trees = boosting.fit(_features(sample), sample["good"].to_numpy(), MONOTONIC)
    else:
        trees = boosting.fit(np.zeros((0, len(FEATURES))), np.zeros(0))

    @F.pandas_udf("double")
    def quality(s: pd.DataFrame) -> pd.Series:
        return pd.Series(boosting.predict(trees, _features(s)))

    rated = measured.withColumn("base_failed", _fails()).withColumn("quality", quality(F.struct(*COUNTS, *MORE)))
    kept = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return rated.select(F.col("key").alias(key), *COUNTS, "base_failed", "quality", kept.alias("kept"))
