"""Places of regex matches in a text column, as column expressions.

Places are code points from 0 with an exclusive end. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two noncharacters: one marks the edges of matches, the other stands in for it
# where a text already holds it, so that places don't shift.
_MARK, _STAND_IN = "￿", "￾"
_RUN = 256


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _sums_before(numbers: Column, start: Column) -> Column:
    """For each number, ``start`` plus the sum of those before it; one more for the total."""
    return F.aggregate(numbers, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))


def running_starts(lengths: Column) -> Column:
    """Where each of consecutive pieces starts, given their lengths.

    Works in runs of 256 pieces, because appending to one growing array would
    take time that grows with the square of the number of pieces.
    """
    zero = F.lit(0)

    def piecewise(numbers: Column) -> Column:
        runs = F.transform(
            F.sequence(zero, F.floor((F.size(numbers) - 1) / _RUN).cast("int")), lambda k: F.slice(numbers, k * _RUN + 1, _RUN)
        )

        def joined(parts: Column) -> Column:
            firsts = _sums_before(F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, n: a + n)), zero)
            return bound(
                firsts,
                lambda first: F.flatten(
                    F.transform(parts, lambda part, k: F.slice(_sums_before(part, first[k]), 1, F.size(part)))
                ),
            )

        return bound(runs, joined)

    return bound(lengths, piecewise)


def match_spans(text: Column, pattern: str, context: int = 40) -> Column:
    """All leftmost non-overlapping matches: array of (start, end, value, before, after).

    ``before`` and ``after`` hold up to ``context`` characters next to the match,
    back to the previous match or on to the next one. Empty for a null text.
    """
    safe = bound(text, lambda t: F.when(t.contains(_MARK), F.translate(t, _MARK, _STAND_IN)).otherwise(t))
    marked = F.regexp_replace(safe, pattern, f"{_MARK}$0{_MARK}")

    def located(pieces: Column) -> Column:
        def spans(starts: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)),
                lambda k: F.struct(
                    starts[k].alias("start"),
                    (starts[k] + F.length(pieces[k])).alias("end"),
                    pieces[k].alias("value"),
                    F.right(pieces[k - 1], F.lit(context)).alias("before"),
                    F.left(pieces[k + 1], F.lit(context)).alias("after"),
                ),
            )

        return bound(running_starts(F.transform(pieces, lambda p: F.length(p))), spans)

    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,value:string,before:string,after:string>>")
    return bound(
        marked, lambda m: F.when(m.contains(_MARK), bound(F.split(m, _MARK, -1), located)).otherwise(none)
    )
