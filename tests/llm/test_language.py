import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm import language
from tidings.llm.language import PAD, LanguageModel, _gradients, learn_languages, position_probabilities, predict_language, train

SYLLABLES = {"xa": ["ko", "tu", "mi", "ra"], "xb": ["schl", "ung", "ein", "ach"], "xc": ["ção", "lhe", "gua", "oso"]}


def text(random, lang, words):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(4)
    rows = [(k, text(r, lang, r.randint(3, 120)), lang) for k in range(150) for lang in SYLLABLES]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(table.where("doc_id < 90"))
    assert model.languages == ("xa", "xb", "xc")
    held_out = table.where("doc_id >= 90").select("lang", predict_language(model, F.col("text")).alias("p"))
    assert held_out.where("lang = p.language").count() > 0.97 * held_out.count()
    docs = odd_documents(spark, ["ko tu mira", "1 2 3", "½ ² ①"])
    found = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(model, F.col("text")).alias("p")).collect()}
    assert all(found[k] == ("und", 0.0) for k in (0, 1, 2, 3, 8, 9)) and found[7].language == "xa"
    assert 0 < found[5].score <= 1
    none = learn_languages(table.limit(0))
    assert docs.select(predict_language(none, F.col("text")).alias("p")).where("p.language <> 'und'").count() == 0


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    rows = [(text(random.Random(k), "xa", 20), "xa") for k in range(40)]
    rows += [(text(random.Random(k), "xb", 20), "xb") for k in range(3)] * 2000
    monkeypatch.setattr(language, "train", lambda excerpts, labels: Counter(labels))
    assert learn_languages(spark.createDataFrame(rows, "text string, lang string"), excerpts=3) == {"xa": 120, "xb": 9}


def test_gradients_equal_differences():
    model = train([b"abcd efgh", b"1234 5678"], ["a", "b"], steps=3)
    windows = np.random.default_rng(0).integers(0, 256, (6, 7))
    windows[0, 4:] = PAD
    labels = np.array([0, 1, 0, 1, 1, 0])

    def loss(weights):
        p = position_probabilities(LanguageModel(model.languages, *weights), windows)
        real = (windows != PAD).T
        return float(-(np.log(p[:, labels, np.arange(6)]) * real).sum() / real.sum())

    weights = [w.astype(np.float64) for w in (model.inputs, model.recurrent, model.output, model.bias)]
    for which, gradient in enumerate(_gradients(LanguageModel(model.languages, *weights), windows, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        shifted = [[w.copy() for w in weights] for _ in range(2)]
        shifted[0][which][at] += 1e-2
        shifted[1][which][at] -= 1e-2
        assert abs((loss(shifted[0]) - loss(shifted[1])) / 2e-2 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4
