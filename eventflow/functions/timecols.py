"""Time arithmetic that does not depend on the session time zone.

Dates are UTC dates computed from epoch arithmetic, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 86_400_000_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and of 9999-12-31T23:59:59.999Z,
# the range a Spark timestamp can hold.
MIN_TIMESTAMP_MILLIS = -62_135_596_800_000
MAX_TIMESTAMP_MILLIS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """``floor(c / n)`` as a long.

    ``c - pmod(c, n)`` is an exact multiple of ``n``, so the quotient is an
    integer and the division is exact for every ``|c| < 2**53``.
    """
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def in_timestamp_range(millis: Column | str) -> Column:
    """True when epoch milliseconds fall in years 0001-9999."""
    m = _col(millis)
    return m.between(F.lit(MIN_TIMESTAMP_MILLIS), F.lit(MAX_TIMESTAMP_MILLIS))


def millis_to_timestamp(millis: Column | str) -> Column:
    """The instant ``millis`` after the epoch, keeping the milliseconds.

    Null when the input is null or outside the representable range, so one bad
    producer clock cannot fail a job under ANSI mode.
    """
    m = _col(millis)
    return F.when(in_timestamp_range(m), F.timestamp_millis(m))


def millis_to_date(millis: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds; null when out of range."""
    m = _col(millis)
    return F.when(in_timestamp_range(m), F.date_from_unix_date(floor_div(m, MILLIS_PER_DAY).cast("int")))


def floor_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, rounded toward minus infinity."""
    return floor_div(F.unix_micros(_col(ts)), 1000)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))
