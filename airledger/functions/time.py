"""Time parsing: reading times, epoch nanoseconds, folder dates, event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FOLDER_DATE_SHAPE = r"^\d{1,2}-\d{1,2}-\d{4}$"
_EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$"
NANOS_PER_DAY = 86_400_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_time(c) -> Column:
    """``time_date`` text as a UTC timestamp, null unless exactly ``yyyy-MM-dd HH:mm:ss``.

    ISO text with ``T`` or ``Z``, times cut to minutes, padding, junk and
    impossible dates all give null; the row itself is kept by the caller.
    """
    c = _col(c)
    # The pattern's fields are fixed-width, so with exactly 19 characters the
    # strict parse accepts only the exact form; the length test is far cheaper
    # than a regular expression on every line.
    return F.when(F.length(c) == 19, F.try_to_timestamp(c, F.lit(READING_TIME_FORMAT)))


def nanos_to_date(c) -> Column:
    """UTC calendar date of epoch nanoseconds, by exact integer arithmetic."""
    c = _col(c)
    days = (c - F.pmod(c, F.lit(NANOS_PER_DAY))) / F.lit(NANOS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def iso_millis_utc(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text, e.g. ``2022-04-01T10:00:00.000Z``."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def folder_date(segment) -> Column:
    """A ``d-M-yyyy`` folder name as a date; leading zeros optional, impossible dates null."""
    s = _col(segment)
    return F.when(s.rlike(_FOLDER_DATE_SHAPE), F.try_to_date(s, "d-M-yyyy"))


def event_time_valid(c) -> Column:
    """True when an event time is ``yyyy-MM-ddTHH:mm:ss``, a dot, 1-6 digits and ``Z`` and names a real instant."""
    c = _col(c)
    base = F.substring(c, 1, 19)
    return F.coalesce(
        c.rlike(_EVENT_TIME_SHAPE)
        & F.try_to_timestamp(base, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull(),
        F.lit(False),
    )


def event_time_text(c) -> Column:
    """A valid event time as ``yyyy-MM-ddTHH:mm:ss.ffffff``, without the fraction when it is zero."""
    c = _col(c)
    base = F.substring(c, 1, 19)
    frac = F.rpad(F.regexp_extract(c, r"\.(\d{1,6})Z$", 1), 6, "0")
    return F.when(frac == F.lit("000000"), base).otherwise(F.concat(base, F.lit("."), frac))


def event_timestamp(c) -> Column:
    """A valid event time as a UTC timestamp with microseconds."""
    c = _col(c)
    base = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    frac = F.rpad(F.regexp_extract(c, r"\.(\d{1,6})Z$", 1), 6, "0").cast("long")
    return F.timestamp_micros(F.unix_micros(base) + frac)
