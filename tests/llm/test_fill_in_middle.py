import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm.fill_in_middle import fill_in_middle, original_text


def by_hand(key, text, seed, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= percent:
        return text, len(lines), "plain", None, None
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if draws[3] % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(lines), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(lines), "psm", len(prefix), len(middle)


def test_equals_brute_force_and_restores_every_text(spark):
    odd = ["\n", "\n\n\n", "one\ntwo\n", "a\r\nb\rc", "has <S> inside\nand more", "ends with <S\nS>starts <", "$1 \\1 {2}\n$3", "🙂\n" * 9]
    odd += [f"line {k}\n" * k + "end" * (k % 2) for k in range(60)] + ["long\n" * 50_000, "x" * 300_000]
    docs = odd_documents(spark, odd).withColumn("form", F.lit("own"))
    for percent, suffix_first in ((100, 50), (60, 0)):
        found = fill_in_middle(docs, 7, percent, suffix_first)
        assert found.columns == [c for c in docs.columns if c != "form"] + ["n_lines", "form", "prefix_chars", "middle_chars"]
        columns = ["doc_id", "text", "n_lines", "form", "prefix_chars", "middle_chars"]
        got = found.withColumn("before", original_text(F.col("text"), F.col("form"))).select(*columns, "before").collect()
        want = [(r.doc_id, *by_hand(r.doc_id, r.text, 7, percent, suffix_first), r.text or "") for r in docs.collect()]
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r.form for r in fill_in_middle(docs).select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
