"""Slips corrected in context, on edited posts that weren't learned and on made-up texts."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import texts
from tidings import jobs
from tidings.operators.slips import correct_in_context, kind_of_slip, learn_corrector, usual_words

UNSEEN = "crc32(cast(cast(post_id AS string) AS binary)) % 5 = 1"


@pytest.fixture(scope="module")
def edited(spark, tables):
    return spark.read.parquet(f"{tables}/sf0.01/corrected_tokens.parquet")


@pytest.fixture(scope="module")
def corrector(spark, tables, edited):
    forms = spark.read.parquet(f"{tables}/sf0.01/lemma_forms.parquet").select(F.col("form").alias("word"))
    return learn_corrector(edited.where(f"NOT {UNSEEN}"), forms)


def test_held_out_posts(edited, corrector):
    words = F.sort_array(F.collect_list(F.struct("position", "token", "intended"))).alias("words")
    posts = edited.where(UNSEEN).groupBy("post_id").agg(words).withColumn("text", F.array_join("words.token", "\n"))
    slips = changed = right = 0
    for row in correct_in_context(posts, corrector).collect():
        for word, found in zip(row.words, row.text.split("\n"), strict=True):
            slips += word.token != word.intended
            changed += word.token != found
            right += word.token != found == word.intended
    assert slips > 800 and right / changed > 0.98 and right / slips > 0.95


def test_what_stays(spark, corrector):
    values = ["we shoudl  buy\tstocks , Becuase the makret is up!", "$shoudl #makret @becuase http://makret.example.com 12 \n", "", "  ", None, "市場 É zzz"]
    found = [r.text for r in correct_in_context(texts(spark, values).coalesce(1), corrector).collect()]
    assert found == ["we should  buy\tstocks , Because the market is up!", *values[1:]]


def test_words_of_the_lexicon_are_right(spark, edited):
    # "marke" is no word; here a made-up lexicon says that it is.
    text = texts(spark, ["the marke is up"])
    for lexicon, want in (["other", None], "the market is up"), (["Marke", "other"], "the marke is up"):
        corrector = learn_corrector(edited, spark.createDataFrame([(w,) for w in lexicon], "word string"))
        assert correct_in_context(text, corrector).first().text == want
        assert corrector.right == {w.lower() for w in lexicon if w == "Marke"}


def test_kinds_of_slips():
    kinds = {"mrket": "left out", "markket": "doubled", "makret": "swapped", "narket": "next key", "parket": "other key", "marxket": "added"}
    assert {typed: kind_of_slip(typed, "market") for typed in kinds} == kinds
    assert [kind_of_slip(typed, "market") for typed in ("market", "mkt", "", "marketing", "tekram")] == [None] * 5


def test_usual_words(spark):
    values = ["The the (the) don’t"] * 5 + ["teh #the $the 5the the,stock", None, ""]
    assert {r.word for r in usual_words(texts(spark, values)).collect()} == {"the", "don’t"}
    assert usual_words(texts(spark, [None])).count() == 0


def test_nothing_to_learn_from(spark, edited):
    corrector = learn_corrector(edited.limit(0), spark.createDataFrame([], "word string"))
    assert correct_in_context(texts(spark, ["teh market"]), corrector).first().text == "teh market"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_posts_keep_their_rows(spark, tables, folder):
    found = jobs.correct_spelling_in_context(spark, f"{tables}/{folder}")
    posts = spark.read.parquet(f"{tables}/{folder}/stored_posts.parquet").select("doc_id", F.col("text").alias("before"))
    met = posts.join(found, "doc_id")
    assert met.count() == posts.count()
    assert met.where("(before is null) <> (text is null)").count() == 0
