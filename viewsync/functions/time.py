"""Parsing remote times and moving between UTC and the server's wall clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted remote time text: date, 'T', time, optional 1-9 digit fraction, final 'Z'.
WATCHED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def parse_watched_at(text) -> Column:
    """UTC instant of a remote time text as ``timestamp_ntz``, rounded to whole seconds.

    Halves round up: only the first fraction digit decides. Text of any other
    shape, impossible calendar values and NULL give NULL.
    """
    t = _col(text)
    shaped = t.rlike(WATCHED_AT_PATTERN)
    second = _int(t, 18, 2)
    base = F.try_make_timestamp_ntz(_int(t, 1, 4), _int(t, 6, 2), _int(t, 9, 2),
                                    _int(t, 12, 2), _int(t, 15, 2), second)
    round_up = (F.substring(t, 20, 1) == ".") & (F.substring(t, 21, 1) >= F.lit("5"))
    rounded = F.when(round_up, F.timestamp_add("SECOND", F.lit(1), base)).otherwise(base)
    return F.when(shaped & (second <= 59), rounded)


def watched_at_is_valid(text) -> Column:
    """True when :func:`parse_watched_at` can read the text."""
    return F.coalesce(parse_watched_at(text).isNotNull(), F.lit(False))


def to_local_time(ts, tz: str) -> Column:
    """Wall-clock reading in ``tz`` of a UTC ``timestamp_ntz``, daylight saving included."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _col(ts))


def wall_seconds(ts) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz`` reading, as plain calendar math.

    Built from the date and time fields only, so no session time zone (and no
    daylight-saving rule of it) can shift the result.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.to_date(F.lit("1970-01-01")))
    return (days.cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.second(c)).cast("bigint")


def time_diff(local, remote) -> Column:
    """``remote - local`` in whole seconds of wall clock; NULL when either side is NULL."""
    return wall_seconds(remote) - wall_seconds(local)


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that never passes through a time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def instant_seconds(ts) -> Column:
    """Seconds since the epoch of a ``timestamp`` instant."""
    return F.unix_seconds(_col(ts))


def format_time(ts) -> Column:
    """Whole-second text for write-back."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")
