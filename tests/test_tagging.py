"""The tagger on sentences it hasn't seen, and lemmas that depend on the sentence."""

import pytest
from pyspark.sql import functions as F

from tidings.operators import tagging
from tidings.operators.tagging import learn_tagger, lemmatize_in_context, tag_words


@pytest.fixture(scope="module")
def tagged(spark, tables):
    return spark.read.parquet(f"{tables}/sf0.01/tagged_tokens.parquet")


def test_held_out_accuracy(tagged):
    unseen = F.crc32(F.col("sentence_id").cast("string").cast("binary")) % 5 == 0
    weights = learn_tagger(tagged.where(~unseen))
    right = total = 0
    for row in tagged.where(unseen).groupBy("sentence_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "token", "tag"))).alias("w")
    ).collect():
        found = tag_words(weights, [w.token for w in row.w])
        right += sum(a == w.tag for a, w in zip(found, row.w))
        total += len(found)
    assert total > 3000 and right / total > 0.95


@pytest.mark.parametrize("held", [200_000, 0])
def test_lemma_depends_on_the_sentence(spark, tables, tagged, held, monkeypatch):
    monkeypatch.setattr(tagging, "MAX_LITERAL_ENTRIES", held)
    forms = spark.read.parquet(f"{tables}/sf0.01/lemma_forms.parquet")
    texts = ["she saw the report", "the saw  was cheap", "the leaves were cheap", "he leaves the market", None, "", "zzz"]
    posts = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {r.k: r.text for r in lemmatize_in_context(posts, learn_tagger(tagged), forms).collect()}
    assert found[0].split()[1] == "see" and found[1].split()[1] == "saw"
    assert found[2].split()[1] == "leaf" and found[3].split()[1] == "leave"
    assert (found[4], found[5], found[6]) == (None, "", "zzz")
