"""Dates and hours in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY, _HOUR = 86_400_000_000, 3_600_000_000  # microseconds
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_CLOCK = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FULL = rf"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{{2}}) ([0-9]{{2}}) ({_CLOCK}) \+0000 ([0-9]{{4}})\z"
_ISO = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:T({_CLOCK}\.[0-9]{{3}})Z| ({_CLOCK}))\z"


def utc_date(timestamp) -> Column:
    """The UTC date of a timestamp, also before 1970."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / _DAY).cast("int"))


def utc_hour(timestamp) -> Column:
    """The start of the UTC hour that holds a timestamp, also before 1970."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR)))


def written_millis(text) -> Column:
    """Milliseconds since 1970 of a UTC time as posts write it; null for any other text.

    The forms are ``Sat Feb 21 19:04:35 +0000 2026``, ``2026-02-21T19:04:35.123Z``,
    ``2026-02-21 19:04:35`` and whole milliseconds (``1771700675123``).
    """
    text = F.col(text) if isinstance(text, str) else text
    part = lambda pattern, k: F.regexp_extract(text, pattern, k)
    # Another word is month 0, which is no time.
    month = F.array_position(F.array(*map(F.lit, _MONTHS)), part(_FULL, 1))
    full = F.format_string("%s-%02d-%s %sZ", part(_FULL, 4), month, part(_FULL, 2), part(_FULL, 3))
    iso = F.concat(part(_ISO, 1), F.lit(" "), part(_ISO, 2), part(_ISO, 3), F.lit("Z"))
    time = F.when(text.rlike(_FULL), full).when(text.rlike(_ISO), iso).try_cast("timestamp")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")).otherwise(F.unix_millis(time))
