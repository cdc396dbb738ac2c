from tidings import jobs
from tidings.operators.guessed_lemmas import guess_lemmas, held_out_accuracy, learn_endings


def test_endings(spark):
    lemmas = [("trading", "trade"), ("riding", "ride"), ("ending", "end"), ("banks", "bank"), ("up", "up"), ("us", "we all"), ("s", "")]
    endings = learn_endings(spark.createDataFrame(lemmas, "form string, lemma string"))
    words = spark.createDataFrame([("guiding",), ("tanks",), ("x",), ("ing",), ("y" * 5000 + "anks",)], "word string")
    got = {r.word: r.lemma for r in guess_lemmas(words, endings).collect()}
    assert got == {"guiding": "guide", "tanks": "tank", "x": "x", "ing": "ing", "y" * 5000 + "anks": "y" * 5000 + "ank"}
    assert {r.lemma for r in guess_lemmas(words, endings.limit(0)).collect()} == {r.word for r in words.collect()}


def test_most_held_out_lemmas_are_right(spark, tables):
    lemmas = jobs.lemma_table_top_pos(spark, f"{tables}/sf0.01")
    assert held_out_accuracy(lemmas) > 0.68


def test_words_of_posts(spark, tables):
    folder = f"{tables}/sf0.001"
    found = jobs.guess_lemmas(spark, folder).collect()
    listed = {r.form for r in spark.read.parquet(f"{folder}/lemma_forms.parquet").collect()}
    assert found and not listed & {r.word for r in found}
    assert all(r.lemma and r.word.isalpha() and r.posts > 0 for r in found)
    assert len(found) == len({r.word for r in found})
