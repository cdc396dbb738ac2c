"""Filter URLs by listed rules, and by boosted trees on how they are written."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm import boosting
from tidings.llm.decontamination import lower_ascii

# What host names say about a page, for training: advertising, gambling and the like, and ordinary topics.
UNWANTED = (
    "casino poker slots spins jackpot bets lottery viagra pills meds porn xxx adult cams escorts loans payday cash prizes"
    " deals replica warez keygen torrents spam ads banners clicks track popups backlinks coupons"
).split()
WANTED = (
    "museum library weather gardening recipes chess history physics railways poetry sailing theatre geology school"
    " university hospital city council news guardian overflow music science travel kitchen archive forum club football"
    " church garden bakery"
).split()
# Names of both kinds are written alike, so that hyphens and the like say nothing.
_NAMES = ("{}", "the-{}", "my{}", "{}-online", "hot-{}", "win-{}", "{}24", "best{}s")
_FRONTS = ("http://", "https://www.", "https://m.", "http://blog.")
_PATHS = ("/en/{}", "/{}.html", "/de/{}/", "/news/{}?page=2", "/fr/{}#top", "/{}?utm_source=mail&ref=a", "/")
_SHORTEST_SUFFIX = 4

# (host, path, verdict); a rule covers subdomains and longer paths.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for a null URL and for one without ``://``; the host is lower-cased."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    before_query = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(before_query, r"^[^/]*", 0)
    return lower_ascii(host), F.substring(before_query, F.length(host) + 1, F.length(url))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as its text and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, says in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _split(url: str) -> tuple[str, str]:
    """``host_and_path`` of a training URL."""
    host, slash, path = re.split("[?#]", url.partition("://")[2])[0].partition("/")
    return host.lower(), slash + path


def _entropy(text: str) -> float:
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) if text else 0.0


def lexical_features(url: str | None, host: str, path: str) -> list[float]:
    """Lengths, depth, digit ratio, entropy and parameter counts of a URL."""
    url = url or ""
    query = url.partition("?")[2].partition("#")[0]
    return [
        len(url),
        len(host),
        host.count("."),
        host.count("-"),
        len([part for part in path.split("/") if part]),
        sum(map(url.count, "0123456789")) / max(1, len(url)),
        _entropy(url),
        _entropy(host),
        len([p for p in query.split("&") if p]),
        float(url.startswith("https:")),
    ]


def example_urls() -> list[tuple[str, bool]]:
    """(url, blocked): the words above in several names, and names of random letters and digits, which are blocked."""
    rng = random.Random(1)
    names = [(form.format(w), bad) for words, bad in ((UNWANTED, True), (WANTED, False)) for w in words for form in _NAMES]
    signs = "abcdefghijklmnopqrstuvwxyz0123456789"
    names += [("".join(rng.choices(signs, k=rng.randrange(12, 20))), True) for _ in range(80)]
    return [
        (f"{rng.choice(_FRONTS)}{name}.example.{ending}{rng.choice(_PATHS).format(rng.randrange(10_000))}", bad)
        for name, bad in names
        for ending in ("com", "org", "net")
    ]


def _parts(host: str) -> list[str]:
    """The runs of three letters or more of a host name, without its last two labels."""
    return re.findall("[a-z]{3,}", host.rsplit(".", 2)[0] if host.count(".") > 1 else host)


def _suffixes(part: str) -> list[str]:
    """The part and its endings, longest first."""
    return [part, *(part[k:] for k in range(1, len(part) - _SHORTEST_SUFFIX + 1))]


def suffix_statistics(hosts: list[str], blocked: list[bool]) -> dict[str, float]:
    """How often each ending of a part of a host name belongs to a blocked one; rare endings say little."""
    seen, bad = Counter(), Counter()
    for host, is_bad in set(zip(hosts, blocked)):
        for ending in {e for part in _parts(host) for e in _suffixes(part)}:
            seen[ending] += 1
            bad[ending] += is_bad
    return {e: bad[e] / (n + 2) for e, n in seen.items()}


def suffix_score(host: str, statistics: dict[str, float]) -> float:
    """The greatest share that a part of the host has by its longest known ending; 0 if none is known."""
    return max((next((statistics[e] for e in _suffixes(p[-40:]) if e in statistics), 0.0) for p in _parts(host)), default=0.0)


def filter_urls(
    pages: DataFrame,
    rules: list[Rule],
    url: str = "url",
    labelled: list[tuple[str, bool]] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """``pages`` with host, path, rule, verdict (allow or block) and block_score.

    A rule that fits decides; the trees decide on all other URLs. They learn
    from ``labelled`` (url, blocked) pairs, by default ``example_urls``, which
    also say how often the endings of words in host names are blocked. Null and
    malformed URLs have an empty host and path and are scored like others.
    Input columns with the names of the new ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    read = pages.withColumn("host", host).withColumn("path", path)
    name, says = fitting_rule(F.col("host"), F.col("path"), rules)
    read = read.withColumn("rule", name).withColumn("verdict", says)

    examples = example_urls() if labelled is None else labelled
    parts = [_split(u) for u, _ in examples]
    blocked = np.array([b for _, b in examples], float)
    statistics = suffix_statistics([h for h, _ in parts], blocked.astype(bool).tolist())

    def features(urls, hosts, paths) -> np.ndarray:
        rows = [[*lexical_features(u, h, p), suffix_score(h, statistics)] for u, h, p in zip(urls, hosts, paths)]
        return np.array(rows, float).reshape(len(rows), 11)

    trees = boosting.fit(features([u for u, _ in examples], *zip(*parts)) if parts else np.zeros((0, 11)), blocked, {10: 1})

    @F.pandas_udf("double")
    def block_score(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(boosting.predict(trees, features(urls, hosts, paths)))

    scored = read.withColumn("block_score", block_score(F.col(url), "host", "path"))
    by_method = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", by_method))
