"""Part-of-speech tags from context, and lemmas that depend on them.

A word such as ``saw`` has another lemma as a verb than as a noun. An averaged
perceptron learns from tagged sentences which tag a word has between its
neighbours; it reads a text from left to right, using its own last tags. The
lemma then comes from a lexicon lookup on the word together with its tag.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions import lookup as L
from tidings.functions.text import join_tokens, tokens
from tidings.operators.lookup_join import replace_tokens_by_join
from tidings.operators.text import MAX_LITERAL_ENTRIES

# Stands between a word and its part of speech; a noncharacter, so no word has it.
_MARK = "￾"
PARTS_OF_SPEECH = ("n", "v", "a", "r")
# First letters of tags; all others count as nouns.
_OF_TAG = {"V": "v", "J": "a", "R": "r"}

Weights = dict[str, dict[str, float]]


def _features(words: Sequence[str], k: int, last: str, before_last: str) -> list[str]:
    word = words[k]
    lowered = word.lower().strip(".,;:!?\"'()")
    before = words[k - 1].lower() if k else "^"
    after = words[k + 1].lower() if k + 1 < len(words) else "$"
    shape = "@" if word[0] in "@#$" else "A" if word[0].isupper() else "9" if word[0].isdigit() else "a"
    return [
        "",
        f"w {lowered}",
        f"s {lowered[-3:]}",
        f"e {lowered[-2:]}",
        f"h {shape}",
        f"t {last}",
        f"tt {before_last} {last}",
        f"tw {last} {lowered}",
        f"b {before}",
        f"a {after}",
        f"as {after[-3:]}",
    ]


def _best(weights: Weights, features: list[str]) -> str:
    scores: dict[str, float] = defaultdict(float)
    for feature in features:
        for tag, weight in weights.get(feature, {}).items():
            scores[tag] += weight
    return min(scores, key=lambda tag: (-scores[tag], tag), default="NN")


def tag_words(weights: Weights, words: Sequence[str]) -> list[str]:
    """One tag for each word of a text."""
    found: list[str] = []
    last = before_last = "^"
    for k in range(len(words)):
        before_last, last = last, _best(weights, _features(words, k, last, before_last))
        found.append(last)
    return found


def train_tagger(sentences: list[list[tuple[str, str]]], rounds: int = 6, seed: int = 0) -> Weights:
    """Averaged perceptron weights from sentences of (word, tag)."""
    weights: Weights = defaultdict(lambda: defaultdict(float))
    sums: Weights = defaultdict(lambda: defaultdict(float))
    step, order = 1, random.Random(seed)
    sentences = sorted(sentences)
    for _ in range(rounds):
        order.shuffle(sentences)
        for sentence in sentences:
            words = [word for word, _ in sentence]
            last = before_last = "^"
            for k, (_, tag) in enumerate(sentence):
                features = _features(words, k, last, before_last)
                guess = _best(weights, features)
                if guess != tag:
                    for feature in features:
                        for changed, by in ((tag, 1.0), (guess, -1.0)):
                            weights[feature][changed] += by
                            sums[feature][changed] += step * by
                before_last, last = last, guess
                step += 1
    return {f: {t: w - sums[f][t] / step for t, w in by_tag.items()} for f, by_tag in weights.items()}


def learn_tagger(tagged: DataFrame, max_sentences: int = 20_000) -> Weights:
    """Train on a table of (sentence_id, position, token, tag), on ``max_sentences`` sentences at most."""
    words = F.sort_array(F.collect_list(F.struct("position", "token", "tag"))).alias("words")
    rows = tagged.where("length(token) > 0 and tag is not null").groupBy("sentence_id").agg(words)
    return train_tagger([[(w["token"], w["tag"]) for w in r["words"]] for r in rows.limit(max_sentences).collect()])


def context_lemmas(lemma_forms: DataFrame) -> DataFrame:
    """(key, lemma) for each word form with each part of speech.

    Where a form has no reading with a part of speech, its most usual one is taken.
    """
    lemma = F.min_by("lemma", F.struct("rank", "pos", "lemma")).alias("lemma")
    usual = lemma_forms.groupBy("form").agg(lemma.alias("usual"))
    usual = usual.select("form", "usual", F.explode(F.array(*map(F.lit, PARTS_OF_SPEECH))).alias("pos"))
    read = usual.join(lemma_forms.groupBy("form", "pos").agg(lemma), ["form", "pos"], "left")
    return read.select(F.concat("form", F.lit(_MARK), "pos").alias("key"), F.coalesce("lemma", "usual").alias("lemma"))


def _with_parts_of_speech(text: Column, weights: Weights) -> Column:
    """The text's words, each with its part of speech behind the mark."""

    @F.pandas_udf("array<string>")
    def marked(texts: pd.Series) -> pd.Series:
        def mark(words) -> list[str] | None:
            if words is None:
                return None
            return [f"{w}{_MARK}{_OF_TAG.get(t[0], 'n')}" for w, t in zip(words, tag_words(weights, words))]

        return pd.Series([mark(words) for words in texts], dtype=object)

    return join_tokens(marked(tokens(text)))


def lemmatize_in_context(
    df: DataFrame, weights: Weights, lemma_forms: DataFrame, column: str = "text", output: str | None = None
) -> DataFrame:
    """Replace each known word form by the lemma it has with its tag in the text.

    Words are joined by single spaces; unknown ones stay. Null stays null. A
    lexicon too large for the plan is joined instead.
    """
    output = output or column
    lemmas = context_lemmas(lemma_forms)
    marked = df.withColumn(output, _with_parts_of_speech(F.col(column), weights))
    held = lemmas.limit(MAX_LITERAL_ENTRIES + 1).collect()
    if len(held) <= MAX_LITERAL_ENTRIES:
        found = marked.withColumn(output, L.replace_tokens(F.col(output), {r["key"]: r["lemma"] for r in held}))
    else:
        found = replace_tokens_by_join(marked, output, output, lemmas, "key", "lemma")
    return found.withColumn(output, F.regexp_replace(output, f"{_MARK}[nvar](?= |$)", ""))
