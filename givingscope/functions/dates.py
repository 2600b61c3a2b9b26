"""Gift timestamp parsing and day arithmetic.

Gift exports write local time with a UTC offset (``2024-10-12T14:21:52-07:00``). A gift is
placed in time by its UTC instant; the older notebook reports used the local wall clock
instead. Day counts come in two kinds that must not be mixed up:

* calendar days: difference of the UTC dates (``23:00`` to ``01:00`` next day is 1 day);
* elapsed days: whole 24-hour periods between two instants, rounded down (that is 0).

All expressions here are built-in Spark expressions and evaluate inside whole-stage
code generation. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted gift date form: local date and time, then a signed hours:minutes offset.
ISO_OFFSET_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$"
ISO_OFFSET_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def has_offset_form(trans_date) -> Column:
    """True when the text has the exact ``yyyy-MM-ddTHH:mm:ss+HH:MM`` shape (null stays null)."""
    return _c(trans_date).rlike(ISO_OFFSET_PATTERN)


def gift_ts(trans_date) -> Column:
    """UTC instant of a gift date, or null when the text is not a valid offset timestamp.

    Validity needs both the exact shape and a real calendar date and time (the parser is
    strict: 2023-02-30 or 24:00:00 are rejected). Without a format, parsing takes a fraction of the time.
    """
    c = _c(trans_date)
    return F.when(has_offset_form(c), F.try_to_timestamp(c))


def local_time(trans_date) -> Column:
    """Wall-clock time as written (offset dropped, no zone conversion), for valid dates."""
    c = _c(trans_date)
    return F.when(gift_ts(c).isNotNull(), F.to_timestamp_ntz(F.substring(c, 1, 19), F.lit(LOCAL_FORMAT)))


def offset_minutes(trans_date) -> Column:
    """The written UTC offset in signed minutes (``-07:00`` gives -420), for valid dates."""
    c = _c(trans_date)
    magnitude = F.substring(c, 21, 2).cast("int") * 60 + F.substring(c, 24, 2).cast("int")
    signed = F.when(F.substring(c, 20, 1) == "-", -magnitude).otherwise(magnitude)
    return F.when(gift_ts(c).isNotNull(), signed)


def floor_div(numerator: Column, denominator: int) -> Column:
    """Integer division rounded towards minus infinity (exact, no floating point)."""
    d = F.lit(denominator)
    return ((numerator - F.pmod(numerator, d)) / d).cast("long")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_c(ts)), MICROS_PER_DAY).cast("int"))


def calendar_days(later, earlier) -> Column:
    """UTC calendar days from ``earlier`` to ``later`` (instants)."""
    return F.datediff(utc_date(later), utc_date(earlier))


def elapsed_days(later, earlier) -> Column:
    """Whole days elapsed from ``earlier`` to ``later`` (instants), rounded down."""
    return floor_div(F.unix_micros(_c(later)) - F.unix_micros(_c(earlier)), MICROS_PER_DAY)


def elapsed_days_wallclock(later, earlier) -> Column:
    """Whole days elapsed between two wall-clock (zone-less) times, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return floor_div(micros, MICROS_PER_DAY)


def instant(value: str) -> Column:
    """A literal UTC instant from ISO text such as ``2026-01-01T00:00:00Z``."""
    return F.to_timestamp(F.lit(value), ISO_OFFSET_FORMAT)


def wallclock(value: str) -> Column:
    """A literal wall-clock time from ``yyyy-MM-ddTHH:mm:ss`` text."""
    return F.to_timestamp_ntz(F.lit(value[:19]), F.lit(LOCAL_FORMAT))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
