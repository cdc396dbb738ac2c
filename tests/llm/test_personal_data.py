import re

from pyspark.sql import functions as F

from tests.llm.odd_rows import odd_documents
from tidings.llm.personal_data import candidate_spans, find_personal_data, vote_posteriors


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
]

# Made-up addresses and numbers.
TEXTS = [
    "write to a.b+c@mail.example.com, or x@y.example-d@z.example.org!",
    "é😀 ann@one.example.com+bob@two.example.com at 10.0.0.255.7 and 300.1.1.1 or 001.002.003.004",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112; two 4111111111111111 5500005555555559 in a row",
    "call +1 (555) 555-0100 or +49 30 5550100. Not +1 2 3. Then +1 (555) 555-0100 10.20.30.40",
    "marks ￿￿ before ann@one.example.com ￿",
    "x" * 50_000 + " " + "1" * 50_000 + " " + "a." * 20_000 + "@b",
    " ".join(f"u{k}@h{k}.example.com" for k in range(700)),
]


def test_base_spans_equal_plain_patterns(spark):
    docs = odd_documents(spark, TEXTS)
    got = find_personal_data(docs).collect()
    assert len(got) == docs.count()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.base] for r in got}
    for row in docs.select("doc_id", "text").collect():
        text = (row.text or "")[:-1] if (row.text or "").startswith("xxx") else row.text or ""
        if text.startswith("xxx"):
            assert spans[row.doc_id] == []
            continue
        want = [(k, *m.span()) for k, p, ok in PLAIN for m in re.finditer(p, text) if ok(m[0])]
        assert spans[row.doc_id] == want


def test_method_adds_numbers_that_run_together(spark):
    spans = {r.doc_id: r.spans for r in find_personal_data(odd_documents(spark, TEXTS)).collect()}
    added = {(TEXTS[k - 7][s.start : s.end], s.kind) for k, v in spans.items() if k and k >= 7 for s in v if not s.base}
    assert ("4111111111111111", "card") in added and ("+1 (555) 555-0100", "phone") in added
    assert not any("1112" in text for text, _ in added)


LOOSE = [
    ("email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]+ ?(\(at\)|\[at\]) ?[a-z0-9-]+( ?(\.|\(dot\)|\[dot\]) ?[a-z0-9-]+)+"),
    ("card", r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9])"),
    ("phone", r"(?<![0-9+)(.-])(\+[0-9]{1,3}[ -])?(\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
]

# Made-up addresses and numbers; each text has the signs of some kinds only.
LOOSE_TEXTS = [
    "Ann.B (AT) mail [Dot] example (dot) com",
    "ann[at]mail.example.com, 555-555-0100",
    "(555) 555-0100 +1 555.555.0100, 1(555) 555-0100; 555-555-01000 ((555) 555-0100",
    "4111 1111 1111 1111 14111-1111-1111-1111 41111111111111111111",
    "no sign at all (at ) [a t]",
    "@",
    "",
    None,
]


def test_loose_candidates_equal_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(LOOSE_TEXTS)), "id int, text string")
    for row in docs.select("text", candidate_spans(F.col("text")).alias("spans")).collect():
        got = [(s.kind, s.start, s.end) for s in row.spans if s.loose == "True"]
        assert got == [(k, *m.span()) for k, p in LOOSE for m in re.finditer(p, row.text or "")]


def test_only_texts_with_the_signs_of_a_kind_are_searched_for_it(spark):
    searched = str(candidate_spans(F.col("text")))
    assert all(f"WHEN {sign} THEN text" in searched for sign in ("contains(text, '@')", "rlike(text, '[0-9]')"))


def test_votes_that_agree_are_believed():
    believed = vote_posteriors({("yes", "yes", "yes"): 80, ("yes", "yes", "none"): 50, ("no", "no", "no"): 90, ("no", "yes", "no"): 9})
    assert believed["yes", "yes", "yes"] > 0.9 > 0.1 > believed["no", "no", "no"]


def test_empty_table(spark):
    assert find_personal_data(odd_documents(spark).limit(0)).count() == 0
