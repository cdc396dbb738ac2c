"""Turn a table of raw documents into a training mix, stage by stage.

Each stage reads all that the one before it kept and is written before the next
one starts, so a lost executor or a failed stage never repeats finished ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.credentials import redact_secrets
from tidings.llm.decontamination import drop_contaminated
from tidings.llm.language import UNDETERMINED, learn_languages, predict_language
from tidings.llm.near_duplicates import drop_near_duplicates
from tidings.llm.queries import mix
from tidings.llm.tables import written
from tidings.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null or empty texts, no letters, or no likely language.

    Repeated rows are judged alike.
    """
    found = docs.select(F.struct("*").alias("row"), predict_language(learn_languages(docs), F.col("text")).alias("language"))
    known = (F.col("language.language") != UNDETERMINED) & (F.col("language.score") >= 0.3)
    return found.where(known).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows that repeat a doc_id, or have none, stay together."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; n_chars follows the new text. A null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose the documents of the training mix and how often each is used."""
    return mix(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
