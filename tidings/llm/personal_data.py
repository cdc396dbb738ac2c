"""Personal data in texts, by weak supervision.

Patterns propose spans. A regex labeler (is the span well formed?), a gazetteer
labeler (does it start or end with a listed prefix?) and a context labeler
(which words stand before it?) vote on each. Expectation-maximisation over the
votes estimates how reliable each labeler is and how likely each span is
personal data; a logistic classifier over the span's features learns from that.

Texts are read once, by column expressions only. The votes and features are few
values, so their distinct combinations are a small table however many spans
there are; the models are fitted to its counts.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.spans import bound, match_spans
from tidings.llm.tables import written

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the checks at the front give the same matches as the
# plain patterns, in time that grows linearly with the length of a run. A match is
# tried at every character, so numbers start with a digit, which most characters
# fail at once, and look back only then.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Looser shapes: a card number inside a longer run of digits, a telephone number
# without its country code, and an address with its signs spelled out.
LOOSE_CARD = r"[0-9](?<![0-9]{2})[0-9]{3}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9])"
LOOSE_PHONE = r"(?=[0-9+(])(?<![0-9+)(.-])(?:\+[0-9]{1,3}[ -])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
LOOSE_EMAIL = (
    r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:\(at\)|\[at\]) ?[a-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]++)++"
)
# What every match of LOOSE_EMAIL contains.
SPELLED_AT = r"(?i)[(\[]at[)\]]"

# First digits of card issuers, and endings of addresses.
CARD_PREFIX = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|4|5))"
ADDRESS_ENDING = r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$"
# Words before a span that speak for or against personal data.
FOR = r"(?i)\b(?:e-?mail|mail|contact|write to|phone|tel|call|mobile|fax|cell|card|visa|credit|account|telefon|tarjeta|carte|karte)\b"
AGAINST = r"(?i)\b(?:order|invoice|isbn|issn|version|serial|part no|ticket|build|sku)\b"

VOTES = ("shape", "listed", "context")
FEATURES = (*VOTES, "kind", "loose", "glued", "separated")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _well_formed(kind: str, value: Column) -> Column:
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "yes").when(no, "no").otherwise("none")


def _candidates(text: Column, kind: str, pattern: str, loose: bool) -> Column:
    """All matches of a pattern with their votes and features."""

    def described(span: Column) -> Column:
        value = span["value"]
        formed = _well_formed(kind, value)
        listed = {"card": value.rlike(CARD_PREFIX), "email": value.rlike(ADDRESS_ENDING)}.get(kind)
        return F.struct(
            F.lit(kind).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (F.lit(not loose) & formed).alias("base"),
            F.when(formed, "yes").otherwise("no").alias("shape"),
            (F.lit("none") if listed is None else F.when(listed, "yes").otherwise("no")).alias("listed"),
            _vote(span["before"].rlike(FOR), span["before"].rlike(AGAINST)).alias("context"),
            F.lit(str(loose)).alias("loose"),
            (span["before"].rlike("[A-Za-z0-9]$") | span["after"].rlike("^[A-Za-z0-9]")).cast("string").alias("glued"),
            value.rlike("[ ()-]").cast("string").alias("separated"),
        )

    return F.transform(match_spans(text, pattern), described)


def candidate_spans(text: Column) -> Column:
    """Every proposed span of a whole text, strict patterns first; empty for null."""
    # Searching a whole text for a pattern is slow. A text without the sign or digit that
    # every match contains becomes null here, and a null text isn't searched.
    addressed = F.when(text.contains("@"), text)
    spelled = F.when(text.rlike(SPELLED_AT), text)
    return bound(
        F.when(text.rlike("[0-9]"), text),
        lambda numbered: F.concat(
            _candidates(addressed, "email", EMAIL, False),
            _candidates(numbered, "ip", IP, False),
            _candidates(numbered, "card", CARD, False),
            _candidates(numbered, "phone", PHONE, False),
            _candidates(spelled, "email", LOOSE_EMAIL, True),
            _candidates(numbered, "card", LOOSE_CARD, True),
            _candidates(numbered, "phone", LOOSE_PHONE, True),
        ),
    )


def vote_posteriors(counts: dict[tuple[str, ...], int], rounds: int = 40) -> dict[tuple[str, ...], float]:
    """Probability that spans with these votes are personal data, by expectation-maximisation.

    Each labeler has its own probability of saying yes, no or nothing, for
    personal data and for anything else; votes are independent given the truth.
    """
    believed = {v: (1 + 2 * v.count("yes")) / (2 + 2 * v.count("yes") + 2 * v.count("no")) for v in counts}
    for _ in range(rounds):
        share = {True: 1.0, False: 1.0}
        said: dict = defaultdict(lambda: 0.5)
        for votes, n in counts.items():
            for truth, p in ((True, believed[votes]), (False, 1 - believed[votes])):
                share[truth] += n * p
                for labeler, vote in enumerate(votes):
                    said[truth, labeler, vote] += n * p
        for votes in counts:
            odds = {
                truth: math.log(share[truth])
                + sum(math.log(said[truth, k, vote] / (share[truth] + 0.5)) for k, vote in enumerate(votes))
                for truth in (True, False)
            }
            believed[votes] = 1 / (1 + math.exp(min(700, odds[False] - odds[True])))
    return believed


def fit_classifier(
    rows: list[tuple[dict[str, str], int, float]], rounds: int = 400, rate: float = 1.0, decay: float = 1e-3
) -> dict[tuple[str, str], float]:
    """Logistic weights of (feature, value) from (features, count, probability) rows."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    total = sum(n for _, n, _ in rows) or 1
    for _ in range(rounds):
        change: dict[tuple[str, str], float] = defaultdict(float)
        for features, n, probability in rows:
            guess = 1 / (1 + math.exp(-max(-50.0, min(50.0, sum(weights[f] for f in features.items())))))
            for f in features.items():
                change[f] += n / total * (probability - guess)
        for f, by in change.items():
            weights[f] += rate * (by - decay * weights[f])
    return dict(weights)


def _score(span: Column, weights: dict[tuple[str, str], float]) -> Column:
    total = F.lit(0.0)
    for name in FEATURES:
        part = F.lit(0.0)
        for (feature, value), weight in sorted(weights.items()):
            if feature == name:
                part = F.when(span[name] == value, F.lit(weight)).otherwise(part)
        total = total + part
    return 1 / (1 + F.exp(-total))


def find_personal_data(documents: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """(key, spans) for every row; spans are (kind, start, end, base, score) in order of kind and start.

    Well-formed matches of the strict patterns are always reported (``base``).
    Loose spans are added where the classifier gives ``threshold`` or more and
    no base span overlaps. Null and empty texts have no spans; repeated rows
    each give a row; a null key stays null.
    """
    found = written(documents.select(F.col(key).alias("key"), candidate_spans(F.col(text)).alias("spans")), "personal-data")
    counted = found.select(F.explode("spans").alias("s")).select("s.*").groupBy(*FEATURES).count().collect()
    votes: dict[tuple[str, ...], int] = defaultdict(int)
    for row in counted:
        votes[tuple(row[v] for v in VOTES)] += row["count"]
    believed = vote_posteriors(votes)
    weights = fit_classifier(
        [({f: r[f] for f in FEATURES}, r["count"], believed[tuple(r[v] for v in VOTES)]) for r in counted]
    )

    def accepted(base: Column) -> Column:
        loose = F.filter("spans", lambda s: (s["loose"] == "True") & (s["shape"] == "yes") & (_score(s, weights) >= threshold))
        return F.concat(
            base, F.filter(loose, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        )

    order = F.create_map(*[F.lit(x) for k, kind in enumerate(KINDS) for x in (kind, k)])
    reported = F.transform(
        F.array_sort(
            F.transform(
                accepted(F.filter("spans", lambda s: s["base"])),
                lambda s: F.struct(order[s["kind"]].alias("rank"), s["start"].alias("start"), s.alias("span")),
            )
        ),
        lambda s: F.struct(
            *[s["span"][c].alias(c) for c in ("kind", "start", "end", "base")], _score(s["span"], weights).alias("score")
        ),
    )
    return found.select(F.col("key").alias(key), reported.alias("spans"))
