"""Plan shape: no Python evaluation, no shuffle of post data in text steps,
filters reaching the scan, and the join path agreeing with the literal path."""

import pytest

from tests.conftest import texts
from tests.lexicon_fixtures import lexicons
from tidings.operators import records as R
from tidings.operators import text as T
from tidings.plans.clean import DEFAULT_STEPS, LEMMA_STEPS, NAMED_SYMBOL_STEPS, clean
from tidings.sources.tables import read_envelopes


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("steps", [DEFAULT_STEPS, LEMMA_STEPS, NAMED_SYMBOL_STEPS])
def test_chains_stay_in_the_jvm_without_shuffles(spark, steps):
    df = texts(spark, ["a :) b", None])
    plan = _plan(clean(df, lexicons(spark), steps))
    assert "EvalPython" not in plan
    assert "Exchange" not in plan


def test_topic_filter_reaches_the_scan(spark, tables):
    plan = _plan(R.ingest_records(read_envelopes(spark, f"{tables}/sf0.001")))
    assert "PushedFilters: [In(topic," in plan or "PushedFilters: [IsNotNull(topic), In(topic," in plan


@pytest.mark.parametrize(
    "op", [T.expand_contractions, T.expand_abbreviations, T.drop_stop_words, T.lemmatize]
)
def test_join_path_matches_literal_path(spark, op):
    values = ["I’m sure it’s fine don't", "btw CEO ceo", "The stock is not up up", "stocks were rising",
              "", "  ", None, "a\tb  the"]
    small = op(texts(spark, values), "text", lexicons=lexicons(spark))
    large = op(texts(spark, values), "text", lexicons=lexicons(spark, max_literal_entries=0))
    by_bytes = op(texts(spark, values), "text", lexicons=lexicons(spark, max_literal_bytes=10))
    assert sorted(map(tuple, by_bytes.collect())) == sorted(map(tuple, small.collect()))
    assert "Exchange" in _plan(large) or "BroadcastHashJoin" in _plan(large)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_join_path_with_shuffle_and_repeated_texts(spark):
    from tidings.operators.lookup_join import replace_tokens_by_join

    lex = spark.createDataFrame([("a", "x"), ("b", "y")], "key string, value string")
    df = texts(spark, ["a b c a", None, "", "a b c a", " \t "]).repartition(3)
    out = replace_tokens_by_join(df, "text", "out", lex, broadcast_bytes=0)
    assert "Exchange" in _plan(out)
    assert sorted((r.doc_id, r.out) for r in out.collect()) == [
        ("0", "x y c x"), ("1", None), ("2", ""), ("3", "x y c x"), ("4", "")]
