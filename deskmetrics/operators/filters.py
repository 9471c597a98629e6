"""Row filters over processed tickets.

Filters run after processing, so the per-customer columns keep the values
computed over all of a customer's tickets. Every predicate here is a plain
column comparison, which Spark pushes into the Parquet scan when the input is
a stored table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla


def resolved_tickets(rows: DataFrame) -> DataFrame:
    """Tickets with a resolution duration, negative ones included."""
    return rows.where(F.col("resolution_time_hours").isNotNull())


def raw_resolved_tickets(raw: DataFrame) -> DataFrame:
    """Raw tickets carrying a resolution date, whatever their status."""
    return raw.where(F.col("resolution_date").isNotNull())


def rated_tickets(rows: DataFrame) -> DataFrame:
    """Tickets with any satisfaction score."""
    return rows.where(F.col("satisfaction_score").isNotNull())


def breached_tickets(rows: DataFrame) -> DataFrame:
    """Tickets whose verdict is Breached SLA, still-open ones included."""
    return rows.where(sla.is_breached())


def priority_selection(values: Iterable[str | None]) -> Column | None:
    """Predicate matching any listed priority exactly; a listed None matches NULL.

    Returns None for an empty selection, which keeps every row.
    """
    values = list(values)
    if not values:
        return None
    named = [v for v in values if v is not None]
    cond = F.col("priority").isin(named) if named else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col("priority").isNull()
    return cond


def filter_priorities(rows: DataFrame, priorities: Iterable[str | None]) -> DataFrame:
    """Tickets of the selected priorities; an empty selection keeps all tickets."""
    cond = priority_selection(priorities)
    return rows if cond is None else rows.where(cond)
