"""Calendar parts and durations of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_month(c) -> Column:
    """'YYYY-MM' of the UTC calendar month of a timestamp."""
    shifted = F.to_utc_timestamp(_col(c), F.current_timezone())
    return F.date_format(shifted, "yyyy-MM")


def utc_date(c) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def quarter_name(day: Column) -> Column:
    """'YYYY-Qn' of a date's calendar quarter."""
    return F.format_string("%04d-Q%d", F.year(day), F.quarter(day))


def quarter_end_micros(day: Column) -> Column:
    """The instant a date's quarter ends, in microseconds since 1970 UTC."""
    return F.unix_date(F.add_months(F.trunc(day, "quarter"), 3)).cast("bigint") * F.lit(MICROS_PER_DAY)


def delay_micros(start, end) -> Column:
    """end - start in microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def later_than_days(start, end, days: int) -> Column:
    """True when ``end`` is more than ``days`` whole days (days x 86,400 s) after
    ``start``."""
    return delay_micros(start, end) > F.lit(days * MICROS_PER_DAY)
