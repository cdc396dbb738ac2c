"""Each operator applied to its whole table, as functions of (session, table folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.credentials import KINDS as SECRET_KINDS
from tidings.llm.credentials import find_secrets
from tidings.llm.decontamination import find_benchmark_passages
from tidings.llm.fill_in_middle import fill_in_middle, original_text
from tidings.llm.language import learn_languages, predict_language
from tidings.llm.licenses import scan_licenses
from tidings.llm.main_text import extract_main_text
from tidings.llm.mixing import mix_sources
from tidings.llm.near_duplicates import near_duplicates
from tidings.llm.personal_data import KINDS as PERSONAL_KINDS
from tidings.llm.personal_data import find_personal_data
from tidings.llm.quality import COUNTS, rate_quality
from tidings.llm.token_counts import count_tokens
from tidings.llm.url_filter import Rule, filter_urls
from tidings.sources.tables import read_table

# Which hosts and sections of the crawl are wanted.
CRAWL_RULES: list[Rule] = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Tokens of a training sequence; longer documents have to be cut.
CONTEXT_TOKENS = 1024

# Target weights of the training mix; sources and domains count alike.
MIX_WEIGHTS = {"language": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "*": 0.05}}


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """The count of each kind and the hash of all spans that patterns alone give."""
    base = F.filter(spans, lambda s: s["base"])
    counts = [F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *_digest(F.col("spans"), PERSONAL_KINDS))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def crawl_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages of the crawl to keep, by their address."""
    judged = filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), CRAWL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    rated = rate_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rated.select("doc_id", *COUNTS, "base_failed", "kept", "quality")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind and the places of all spans."""
    found = read_table(spark, folder, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    return found.select("doc_id", *_digest(F.col("found"), SECRET_KINDS))


def source_level(source: Column) -> dict[str, Column]:
    """The domain of a source: sources are numbered, five to a domain."""
    number = F.regexp_extract(source, "([0-9]+)$", 1).try_cast("int")
    return {"domain": F.coalesce(F.concat(F.lit("domain"), F.floor(number / 5)), F.lit("other"))}


def mix(documents: DataFrame) -> DataFrame:
    """The training mix of a documents table."""
    levels = {**source_level(F.col("source")), "language": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, levels, MIX_WEIGHTS)


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the training mix and how often each is used."""
    return mix(read_table(spark, folder, "documents")).select("doc_id", "lang", "source", "n_tokens", "epochs")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", scan_licenses(F.col("text")).alias("found")).select("doc_id", "found.*")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether they fit one training sequence.

    ``tokenizer`` is the path of a tokenizer file, by default the one for English
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = count_tokens(read_table(spark, folder, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with hashes of the new and the restored text."""
    moved = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
