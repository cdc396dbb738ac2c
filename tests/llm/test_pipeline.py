import corpus_pipeline
from tests.llm.odd_rows import odd_documents
from tidings.llm import queries


def test_stages_on_odd_rows(spark, scratch):
    docs = odd_documents(spark, ["a plain text about boats and rivers " * 12, "token = abcdefgh12345678 in a text " * 9])
    benchmark = spark.createDataFrame([("q", "sailing past the long pier at noon")], "item_id string, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, scratch)
        if name != "mixing":
            assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), scratch).count() == 0
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    texts = [r.text for r in docs.collect()]
    assert not any("sailing" in t or "12345678" in t for t in texts)


def test_run_over_tables(spark, tables):
    folder = f"{tables}/sf0.001"
    mixed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    chosen = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert chosen and len(set(chosen)) == len(chosen) and set(chosen) <= ids


def test_each_query_keeps_every_row(spark, tables):
    folder = f"{tables}/sf0.001"
    size = {t: spark.read.parquet(f"{folder}/{t}.parquet").count() for t in ("documents", "pages")}
    for query in (queries.crawl_urls, queries.page_text):
        rows = query(spark, folder)
        assert rows.count() == size["pages"] == rows.select("page_id").distinct().count()
    for query in (
        queries.personal_data,
        queries.near_duplicate_documents,
        queries.document_quality,
        queries.document_secrets,
        queries.contaminated_documents,
        queries.document_licenses,
        queries.document_languages,
    ):
        rows = query(spark, folder)
        assert rows.count() == size["documents"] == rows.select("doc_id").distinct().count()
