"""Time expressions on ticket timestamps.

Every expression here works on UTC epoch microseconds with exact integer
arithmetic, so results never depend on the session time zone and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
SECONDS_PER_HOUR = 3_600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _truncating_divide(value: Column, divisor: int) -> Column:
    """Integer quotient truncated toward zero (Java remainder semantics of `%`)."""
    return ((value - value % F.lit(divisor)) / F.lit(divisor)).cast("bigint")


def _flooring_divide(value: Column, divisor: int) -> Column:
    """Integer quotient rounded toward negative infinity."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def ntz_as_instant(name: str) -> Column:
    """Turn a TIMESTAMP_NTZ column into a TIMESTAMP of the same wall clock read as UTC."""
    micros = F.expr(
        f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)"
    )
    return F.timestamp_micros(micros)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant; the fraction of a second is dropped (floor)."""
    return F.unix_seconds(_col(ts))


def resolution_hours(created: Column | str, resolved: Column | str) -> Column:
    """Elapsed hours between the whole epoch seconds of two instants.

    NULL when either side is NULL; negative when the ticket ends before it starts.
    """
    return (epoch_seconds(resolved) - epoch_seconds(created)) / F.lit(SECONDS_PER_HOUR)


def whole_hours(created: Column | str, resolved: Column | str) -> Column:
    """Complete hours between two instants at microsecond precision, truncated toward zero."""
    delta = F.unix_micros(_col(resolved)) - F.unix_micros(_col(created))
    return _truncating_divide(delta, MICROS_PER_HOUR)


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar day."""
    return _flooring_divide(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The instant's UTC calendar day as a DATE."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_label(ts: Column | str) -> Column:
    """The instant's UTC calendar day as text 'yyyy-MM-dd'; NULL for a NULL instant."""
    return utc_date(ts).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day 0-23 in UTC."""
    within_day = F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))
    return _flooring_divide(within_day, MICROS_PER_HOUR).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Weekday in UTC, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(utc_date(ts))
