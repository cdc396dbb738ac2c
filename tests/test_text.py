"""Golden cases for the text operators, including odd rows (null, empty, blank)."""

import pytest

from tests.conftest import run_text, texts
from tests.lexicon_fixtures import lexicons
from tidings.operators import text as T


@pytest.fixture(scope="module")
def lex(spark):
    return lexicons(spark)


def test_lowercase_full_unicode(spark):
    out = run_text(T.lowercase, spark, ["RT $AAPL É", "İstanbul ΟΔΟΣ Σ", None, ""])
    assert out == ["rt $aapl é", "i\u0307stanbul οδος σ", None, ""]


def test_strip_punctuation(spark):
    out = run_text(T.strip_punctuation, spark, ["$AAPL +3.5% don't don’t", "a_b—c‑d", None])
    assert out == ["AAPL 35 dont don’t", "ab—c‑d", None]
    assert run_text(T.strip_punctuation, spark, ["a_b!"], keep_underscore=True) == ["a_b"]


def test_strip_urls(spark):
    cases = {
        "see https://t.co/ab1, ok": "see   ok",
        "example.com": "example.com",
        "http://localhost/x": "http://localhost/x",
        "HTTP://A.COM": "HTTP://A.COM",
        "http://www2.a.com": " ",
        "(https://sh.example.com/q1)": "( ",
        "https://a.b": "https://a.b",
        "go www.example.org/markets\u00a0now": "go  \u00a0now",
    }
    assert run_text(T.strip_urls, spark, list(cases)) == list(cases.values())


def test_strip_html(spark):
    cases = {"<b>hi</b> &amp;": " hi  &amp;", "1 < 2 and 3 > 2": "1   2", "<a\nb>": "<a\nb>", "<>x": " x"}
    assert run_text(T.strip_html, spark, list(cases)) == list(cases.values())


def test_strip_mentions_and_hashtags(spark):
    assert run_text(T.strip_mentions, spark, ["RT @josé_1: hi", "a@b.com", "@ alone"]) == [
        "RT  : hi", "a .com", "@ alone"]
    assert run_text(T.strip_hashtags, spark, ["#1 #AI $MSFT C#", "#株 #Q1_2026 #"]) == [
        "    $MSFT C#", "    #"]


def test_squeeze_spaces(spark):
    assert run_text(T.squeeze_spaces, spark, ["  a   b\t\tc ", "", None]) == [" a b\t\tc ", "", None]


def test_strip_emoji(spark):
    out = run_text(T.strip_emoji, spark, ["up🚀🚀now", "株価 🤣", "1️⃣ ©", "a👨\u200d💻b"])
    assert out == ["up now", "株価  ", "1️⃣ ©", "a b"]


def test_strip_emoji_legacy_ranges(spark):
    out = run_text(T.strip_emoji, spark, ["株価 🤣", "up🚀now"], legacy_ranges=True)
    assert out == ["  🤣", "up now"]


def test_strip_emoticons(spark, lex):
    cases = {
        "ok:)": "ok ",
        "(see note)": "(see note)",
        "10:30 $QQQ": "10:30 $QQQ",
        "https://t.co/a": "https://t.co/a",
        "news:": "news:",
        ":-D": " ",
        ":-))": " ",
        "(^_^)": " ",
        "xd XD": "xd  ",
        "aXD": "aXD",
        "\\o/ yes": "  yes",
        "": "",
        None: None,
    }
    assert run_text(T.strip_emoticons, spark, list(cases), lexicons=lex) == list(cases.values())


def test_emoticons_to_words(spark, lex):
    # The second "<3" follows a digit, so its boundary rule fails.
    out = run_text(T.emoticons_to_words, spark, ["ok :)", ":-))", "10:30", "https://x", "<3<3"], lexicons=lex)
    assert out == ["ok smiling_face", "very_happy_face", "10:30", "https://x", "heart<3"]
    padded = run_text(T.emoticons_to_words, spark, ["a:)b"], lexicons=lex, pad=True)
    assert padded == ["a smiling_face b"]


def test_emoji_to_words(spark, lex):
    out = run_text(
        T.emoji_to_words, spark,
        ["go🚀🚀", "👍🏽 👍", "👨\u200d💻!", "❤ ❤️", "🔥", "1️⃣*️⃣", "🇺🇸x", "© 2026", "🤣", "🙂", None],
        lexicons=lex,
    )
    assert out == [
        "gorocketrocket", "thumbs_up_medium_tone thumbs_up", "man_at_laptop!", "❤ red_heart", "fire",
        "keycap_1keycap_star", "flag_usx", "copyright 2026", "rolling_laugh", "🙂", None,
    ]
    assert run_text(T.emoji_to_words, spark, ["a🚀b"], lexicons=lex, pad=True) == ["a rocket b"]


def test_expand_contractions(spark, lex):
    out = run_text(
        T.expand_contractions, spark,
        ["I’m sure it’s fine", "don't", "Don’t", "don’t,", " gonna\tgo ", "", "   ", None],
        lexicons=lex,
    )
    assert out == ["I am sure it is fine", "do not", "Do not", "don’t,", "going to go", "", "", None]


def test_expand_abbreviations(spark, lex):
    out = run_text(
        T.expand_abbreviations, spark,
        ["btw CEO ceo CEO,", "my hand", "VAR VaR", "tia quote", "on my way", "Inc. inc."],
        lexicons=lex,
    )
    assert out == [
        "by the way chief executive officer ceo CEO,",
        "my have a nice day",
        "vector autoregression value at risk",
        'thank you in advance he said "buy"',
        "on my way",
        "Incorporated including",
    ]


def test_drop_stop_words(spark, lex):
    out = run_text(
        T.drop_stop_words, spark, ["The stock is not up up big big", " the  ", None, "a\nb\tthe"], lexicons=lex
    )
    assert out == ["The stock big big", "", None, "b"]


def test_lemmatize(spark, lex):
    out = run_text(T.lemmatize, spark, ["stocks were rising", "saw leaves", "Rising", "stock"], lexicons=lex)
    assert out == ["stock be rise", "see leaf", "Rising", "stock"]


def test_tokens_and_positions(spark):
    df = texts(spark, ["a  b\u3000c", "", "  ", None, "x x"])
    toks = {r.doc_id: r.tokens for r in T.tokenize(df, "text", "tokens").collect()}
    assert toks == {"0": ["a", "b", "c"], "1": [], "2": [], "3": None, "4": ["x", "x"]}
    rows = sorted(tuple(r) for r in T.token_positions(df).collect())
    assert rows == [("0", 0, "a"), ("0", 1, "b"), ("0", 2, "c"), ("4", 0, "x"), ("4", 1, "x")]


def test_operators_keep_other_columns_and_rows(spark, lex):
    df = spark.createDataFrame([(1, "A b", "x"), (2, None, "y"), (2, None, "y")], "id int, text string, other string")
    out = T.expand_abbreviations(T.lowercase(df), lexicons=lex, output="clean")
    assert out.columns == ["id", "text", "other", "clean"]
    assert out.count() == 3


def test_default_stop_words_without_a_table(spark):
    out = run_text(T.drop_stop_words, spark, ["the stock is up"], lexicons=T.Lexicons())
    assert out == ["stock"]
