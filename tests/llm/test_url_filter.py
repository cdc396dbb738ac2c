from tests.llm.odd_rows import odd_documents
from tidings.llm.url_filter import example_urls, filter_urls

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]

CASES = {
    None: ("", "", None),
    "no scheme.com/en/": ("", "", None),
    "http://WWW.Example.com/en/1?x=/es/": ("www.example.com", "/en/1", "www.example.com/en/"),
    "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
    "http://a.com": ("a.com", "", None),
    "http://a.com?u=http://b.net/es/": ("a.com", "", None),
    "https://x.net/es/a#b": ("x.net", "/es/a", "net/es/"),
    "https://x.net/ES/a": ("x.net", "/ES/a", None),
    "http://É.com/\n/x": ("É.com", "/\n/x", "com/"),
}


def test_hosts_paths_and_rules(spark):
    pages = odd_documents(spark, CASES).withColumnRenamed("text", "url").where("doc_id >= 7")
    rows = filter_urls(pages, RULES).collect()
    assert len(rows) == pages.count()
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == CASES
    assert {r.verdict for r in rows if r.rule in ("net/es/", "example.com/en/")} == {"block"}
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_trees_on_urls_they_have_not_seen(spark):
    names = {n for n, _ in example_urls()}
    held_out = [u for u in names if "museum" in u or "hot-deals" in u or "chess" in u or "win-prizes" in u]
    labelled = [(u, b) for u, b in example_urls() if u not in held_out]
    pages = spark.createDataFrame([(u,) for u in held_out], "url string")
    rows = filter_urls(pages, [], labelled=labelled).collect()
    right = [(r.verdict == "block") == dict(example_urls())[r.url] for r in rows]
    assert sum(right) / len(right) > 0.9
    assert {r.verdict for r in filter_urls(pages, [], labelled=[]).collect()} == {"allow"}


def test_words_decide_and_hyphens_do_not(spark):
    allowed = ["stack-overflow", "the-guardian", "my-garden-notes", "wikipedia", "a-b-c", "blog.st-marys-parish", "new-york-times"]
    blocked = ["casino-night", "royalcasino", "viagra-shop", "freespins", "m.cheap-payday-loans", "k3x9q7z1w8v5t2", "xxx"]
    pages = spark.createDataFrame([(f"https://{name}.example.org/en/77", name) for name in allowed + blocked], "url string, name string")
    verdicts = {r.name: r.verdict for r in filter_urls(pages, []).collect()}
    assert verdicts == dict.fromkeys(allowed, "allow") | dict.fromkeys(blocked, "block")
