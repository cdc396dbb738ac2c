"""Account ranks against the linear equations they solve."""

import numpy as np
import pytest
import regex

from tidings.operators.records import ingest_records
from tidings.plans.influence import rank_accounts
from tidings.sources.tables import read_envelopes


def solved(posts):
    links, names = set(), set()
    for author, text in posts:
        mentioned = regex.findall(r"(?<![\p{L}\p{N}_])@([\p{L}\p{N}_]+)", text or "")
        names |= {author, *mentioned} - {None}
        links |= {(author, m) for m in mentioned if author is not None and m != author}
    order = {a: k for k, a in enumerate(sorted(names))}
    passing = np.zeros((len(order), len(order)))
    for author, account in links:
        passing[order[account], order[author]] = 1
    out = passing.sum(axis=0)
    passing = np.where(out > 0, passing / np.maximum(out, 1), 1 / len(order))
    rank = np.linalg.solve(np.eye(len(order)) - 0.85 * passing, np.full(len(order), 0.15 / len(order)))
    return {a: (sum(m == a for _, m in links), rank[k]) for a, k in order.items()}


def check(frame):
    want = solved([(r.user_screen_name, r.text) for r in frame.collect()])
    got = {r.account: (r.mentioned_by, r.rank) for r in rank_accounts(frame).collect()}
    assert got.keys() == want.keys()
    assert all(got[a][0] == want[a][0] and got[a][1] == pytest.approx(want[a][1], rel=1e-3) for a in want)


def test_small_network(spark):
    posts = [("a", "@b and @c, @b"), ("b", "@c x@d @b"), ("c", "@a"), ("e", None), (None, "@a"), ("é", "hi @é_1")]
    check(spark.createDataFrame(posts, "user_screen_name string, text string"))


def test_whole_table(spark, tables):
    check(ingest_records(read_envelopes(spark, f"{tables}/sf0.001")))
