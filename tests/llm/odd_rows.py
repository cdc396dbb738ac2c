"""Documents with odd rows, made up for the tests."""

from pyspark.sql import functions as F

LONG = "sailing past the long pier at noon " * 4000


def odd_documents(spark, texts=()):
    """(doc_id, text, lang, source, n_chars) and columns whose names the operators use themselves."""
    values = [None, "", " \n ", "!!! 123", "Word", LONG, "same words again\nsame words again", *texts]
    rows = [(k, t, "en" if k % 2 else None, f"src{k % 7}" if k % 3 else None, 5) for k, t in enumerate(values)]
    rows += [rows[-1], (None, "a row without an id", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("key", "id", "fp", "row", "n", "tokens", "n_words", "kept", "spans", "epochs", "item_ids", "verdict"):
        docs = docs.withColumn(name, F.lit("own"))
    return docs
