"""Lexicon preparation: CSV quirks, priorities and tie-breaks."""

import pytest

from tests.lexicon_fixtures import lexicons
from tidings.operators import lexicons as X


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_lines_last_line_wins_and_quotes(spark):
    lex = lexicons(spark)
    got = {(r.lexicon, r.key): r.value for r in X.abbreviation_lexicons(lex.abbreviation_lines).collect()}
    assert got[("Common", "tia")] == "thank you in advance"
    assert got[("Common", "asap")] == "as soon as possible"
    assert got[("Common", "quote")] == 'he said "buy"'
    assert got[("Common", "w/")] == "with"
    assert got[("Financial", "EBITDA")] == "earnings before interest, taxes"
    assert ("Financial", "VAR") in got and ("Financial", "VaR") in got


def test_csv_short_line_fails_naming_it(spark):
    lines = spark.createDataFrame(
        [("Common", 1, "ok,fine"), ("Common", 2, "lonely")], "lexicon string, line_no int, line string"
    )
    with pytest.raises(ValueError, match="Common line 2"):
        X.abbreviation_lexicons(lines)


def test_csv_empty_second_field_is_a_value(spark):
    lines = spark.createDataFrame([("Common", 1, "k,"), ("Common", 2, 'q,""')], "lexicon string, line_no int, line string")
    assert _rows(X.abbreviation_lexicons(lines)) == [("Common", "k", ""), ("Common", "q", "")]


def test_merged_abbreviations_common_first(spark):
    merged = {r.key: (r.value, r.lexicon) for r in X.merged_abbreviations(lexicons(spark).abbreviation_lines).collect()}
    assert merged["btw"] == ("by the way", "Common")
    assert merged["CEO"] == ("chief executive officer", "Financial")
    assert merged["inc."] == ("including", "Common") and merged["Inc."] == ("Incorporated", "Financial")


def test_contraction_variants(spark):
    got = dict(_rows(X.contraction_variants(lexicons(spark).contractions)))
    assert got["don't"] == "do not" and got["Don’t"] == "Do not" and got["Don't"] == "Do not"
    assert got["I'm"] == "I am" and got["Gonna"] == "Going to"
    # Listed "Can’t" wins over the sentence-case variant of "can’t".
    assert got["Can’t"] == "Can not"
    assert got["Can't"] == "Can not"  # from "Can’t" (smaller phrase in code-point order)


def test_emoticon_variants(spark):
    got = {r.face: (r.label, r.line) for r in X.emoticon_variants(lexicons(spark).emoticons).collect()}
    assert got[":-)"] == ("smiling_face_with_nose", 2)
    assert got[":‑)"] == ("smiling_face_with_nose", 2)
    # ":‑D" is listed (line 5); its ASCII variant ":-D" is new and keeps line 5.
    assert got[":-D"] == ("laughing_big_grin", 5)
    assert got[":D"] == ("laughing_big_grin", 4)


def test_invert_emoji_names(spark):
    got = {r.symbol: (r.name, r.label) for r in X.invert_emoji_names(lexicons(spark).emoji_names).collect()}
    assert got["🔥"] == (":fire:", "fire")
    assert got["🤣"] == (":rolling, laugh:", "rolling_laugh")


def test_lemma_top_pos(spark):
    got = {r.form: (r.pos, r.lemma) for r in X.lemma_top_pos(lexicons(spark).lemma_forms).collect()}
    assert got["saw"] == ("v", "see")
    assert got["leaves"] == ("n", "leaf")
    assert got["rising"] == ("v", "rise")


def test_csv_extra_fields_quotes_and_spaces(spark):
    lines = spark.createDataFrame(
        [("C", 1, "a,b,c"), ("C", 2, '"q,1",v'), ("C", 3, 'k,"x,y",z'), ("C", 4, " sp ,  val "),
         ("C", 5, '"a""b",c')],
        "lexicon string, line_no int, line string",
    )
    assert _rows(X.abbreviation_lexicons(lines)) == [
        ("C", "a", "b"), ("C", 'a"b', "c"), ("C", "k", "x,y"), ("C", "q,1", "v"), ("C", "sp", "  val ")
    ]


def test_csv_files_are_read_as_numbered_lines(spark, scratch):
    from tidings.sources.lexicons import read_csv_lines

    # Made-up lexicon files for the test.
    common = f"{scratch}/Common.csv"
    with open(common, "w", newline="") as fh:
        fh.write('btw,by the way\r\ntia,thanks\r\nasap,"as soon, as possible"\ntia,thank you\n')
    financial = f"{scratch}/Financial.csv"
    with open(financial, "w", newline="") as fh:
        fh.write("CEO,chief executive officer\nbtw,basis trade window")
    lines = read_csv_lines(spark, {"Common": common, "Financial": financial})
    assert sorted((r.lexicon, r.line_no) for r in lines.collect()) == [
        ("Common", 1), ("Common", 2), ("Common", 3), ("Common", 4), ("Financial", 1), ("Financial", 2)]
    merged = {r.key: r.value for r in X.merged_abbreviations(lines).collect()}
    assert merged == {"btw": "by the way", "tia": "thank you", "asap": "as soon, as possible",
                      "CEO": "chief executive officer"}


def test_quote_inside_a_field_and_apostrophe_in_front(spark):
    lines = spark.createDataFrame([("Common", 1, '5"d,'), ("Common", 2, "b,c")], "lexicon string, line_no int, line string")
    assert {r.key: r.value for r in X.abbreviation_lexicons(lines).collect()} == {'5"d': "", "b": "c"}
    phrases = spark.createDataFrame([("\u2019cause", "because")], "phrase string, expansion string")
    found = {r.phrase: r.expansion for r in X.contraction_variants(phrases).collect()}
    assert found == {"\u2019cause": "because", "'cause": "because"}


def test_lexicon_tables_are_opened_when_needed(spark, scratch):
    from tidings.operators.text import Lexicons, expand_contractions

    spark.createDataFrame([("don\u2019t", "do not")], "phrase string, expansion string").write.parquet(
        f"{scratch}/contractions.parquet"
    )
    posts = spark.createDataFrame([("I don't",)], "text string")
    assert expand_contractions(posts, "text", lexicons=Lexicons.from_tables(spark, scratch)).first().text == "I do not"
