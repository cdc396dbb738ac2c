"""Tickers named together, on made-up posts."""

from tidings.plans.tickers import related_tickers


def test_cashtags_and_lift(spark):
    texts = ["$AAPL and $msft, $Aapl!", "$AAPL $MSFT", "$AAPL", "$5.2B a$TSLA $$TSLA $TSLA1 $ı", "$TSLA/$AAPL", None, ""]
    rows = [(None if k == 1 else "ann", text) for k, text in enumerate(texts)]
    found = related_tickers(spark.createDataFrame(rows, "user_screen_name string, text string"))
    # Four posts name a ticker: AAPL in four of them, MSFT in two, TSLA in one.
    assert sorted(map(tuple, found.collect())) == [("AAPL", "MSFT", 2, 1, 1.0), ("AAPL", "TSLA", 1, 1, 1.0)]
    assert related_tickers(spark.createDataFrame([], "user_screen_name string, text string")).count() == 0
