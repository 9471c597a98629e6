"""Time within the service desk's opening hours."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmetrics.functions.timeparts import MICROS_PER_DAY, MICROS_PER_HOUR, utc_day_number

EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class OpeningHours:
    """When the desk is open, in UTC: the same hours on some weekdays (Monday is 0), never on holidays."""

    opens: float = 9
    closes: float = 17
    weekdays: Collection[int] = (0, 1, 2, 3, 4)
    holidays: Collection[date] = ()

    def open_micros(self, instant: Column) -> Column:
        """Microseconds of opening hours from a fixed Monday up to an instant.

        Open days before the instant's own day follow from the number of weeks, the
        weekday and the holidays passed, so no calendar is stored or joined.
        """
        length = round((self.closes - self.opens) * MICROS_PER_HOUR)
        day = utc_day_number(instant)
        # 1970-01-01 was a Thursday.
        weekday = F.pmod(day + 3, F.lit(7))
        passed_in_week = F.array(*[F.lit(sum(w < d for w in set(self.weekdays))) for d in range(7)])
        open_days = (day + 3 - weekday) / 7 * len(set(self.weekdays)) + F.get(passed_in_week, weekday)
        closed = sorted((h - EPOCH).days for h in set(self.holidays) if h.weekday() in self.weekdays)
        open_today = weekday.isin(*self.weekdays)
        if closed:
            open_days = open_days - F.size(F.filter(F.lit(closed), lambda h: h < day))
            open_today = open_today & ~day.isin(closed)
        since_opening = F.unix_micros(instant) - day.cast("bigint") * MICROS_PER_DAY - round(self.opens * MICROS_PER_HOUR)
        today = F.greatest(F.lit(0), F.least(F.lit(length), since_opening))
        return open_days.cast("bigint") * length + F.when(open_today, today).otherwise(0)

    def between(self, start: str, end: str) -> Column:
        """Opening hours between two timestamp columns; negative if the end comes first."""
        return (self.open_micros(F.col(end)) - self.open_micros(F.col(start))) / MICROS_PER_HOUR
