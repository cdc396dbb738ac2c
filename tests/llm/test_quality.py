import numpy as np

from tests.llm.odd_rows import odd_documents
from tidings.llm import boosting
from tidings.llm.quality import document_statistics, rate_quality, repeated_window_words


def test_repeated_windows_equal_brute_force():
    random = np.random.default_rng(0)
    for size in (0, 2, 3, 4, 30, 300):
        words = [str(w) for w in random.integers(0, 7, size)]
        windows = [tuple(words[k : k + 3]) for k in range(size - 2)]
        inside = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert repeated_window_words(words) == len(inside)


def test_statistics_of_a_text():
    text = "One two " + "three #1\n\n  \nOne\nOne \nOne\n"
    assert document_statistics(text)[:5] == (7, 22, 1, 1, 0)
    assert document_statistics(None) == document_statistics("") == (0,) * 10


def test_trees_learn_and_keep_their_direction():
    random = np.random.default_rng(1)
    rows = random.normal(size=(1500, 3))
    labels = (rows[:, 0] + np.sin(3 * rows[:, 1]) + random.normal(0, 0.3, 1500) > 0).astype(int)
    trees = boosting.fit(rows[:1000], labels[:1000], {0: 1})
    assert ((boosting.predict(trees, rows[1000:]) > 0.5) == labels[1000:]).mean() > 0.85
    line = np.tile(rows[:50], (40, 1, 1))
    line[:, :, 0] = np.linspace(-3, 3, 40)[:, None]
    scores = boosting.predict(trees, line.reshape(-1, 3)).reshape(40, 50)
    assert (np.diff(scores, axis=0) >= -1e-9).all()


def test_documents_are_rated(spark):
    good = [" ".join(f"w{k * j % 97}x{k}" for k in range(120)) + "." for j in range(1, 40)]
    bad = [" ".join(f"w{k * j % 97}x{k} ###" for k in range(120)) for j in range(1, 40)]
    docs = odd_documents(spark, good + bad)
    labels = [(7 + k, int(k < len(good))) for k in range(0, len(good + bad), 2)] + [(None, 1), (9, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = rate_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None and row.doc_id >= 7:
            assert row.kept == (row.doc_id < 7 + len(good))
        else:
            assert row.base_failed and not row.kept
    assert rate_quality(docs, labels.limit(0)).where("kept").count() >= len(good)
    assert rate_quality(docs.limit(0), labels).count() == 0
