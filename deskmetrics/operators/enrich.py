"""Raw tickets to processed tickets.

Processing derives, per ticket:

* ``resolution_time_hours``: elapsed hours between the whole epoch seconds of
  the creation and resolution instants; NULL while either is missing.
* ``creation_hour`` (0-23) and ``creation_day`` (weekday, Sunday = 1) in UTC.
* ``sla_status``: the SLA verdict (see :mod:`deskmetrics.functions.sla`).

It then drops tickets without a customer and repeats three per-customer figures
on every ticket: ``total_tickets``, ``avg_satisfaction`` and ``sla_breaches``.

The per-ticket columns never depend on other rows, so roll-ups that do not need
the per-customer figures start from :func:`judged_tickets` and skip the join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.functions.timeparts import resolution_hours, utc_hour, utc_weekday
from deskmetrics.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from deskmetrics.operators.materialize import computed_once
from deskmetrics.sources.schema import (
    CUSTOMER_COLUMNS,
    DERIVED_COLUMNS,
    PROCESSED_COLUMNS,
    TICKET_COLUMNS,
    check_tickets,
)

JUDGED_COLUMNS = [c for c in PROCESSED_COLUMNS if c not in CUSTOMER_COLUMNS]


def derive(tickets: DataFrame, policy: Mapping[str, int] | None = None) -> DataFrame:
    """Add the four per-ticket columns; keep every row and every other column.

    Columns the input already carries under those names are replaced, so
    processed data can be processed again.
    """
    hours = resolution_hours("creation_date", "resolution_date")
    return tickets.withColumns({
        "resolution_time_hours": hours,
        "creation_hour": utc_hour("creation_date"),
        "creation_day": utc_weekday("creation_date"),
    }).withColumn(
        "sla_status", sla.sla_status("priority", "resolution_time_hours", policy)
    )


def judged_tickets(tickets: DataFrame, policy: Mapping[str, int] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed rows without the per-customer figures.

    One row per input row with a non-NULL ``customer_id``, in processed column
    order, plus any ``keep`` columns (such as ``loaded_at``) at the end.
    """
    checked = check_tickets(tickets, keep_extra=True)
    extra = [c for c in keep if c in checked.columns and c not in TICKET_COLUMNS]
    base = checked.select(*TICKET_COLUMNS, *extra).where(F.col("customer_id").isNotNull())
    return derive(base, policy).select(*JUDGED_COLUMNS, *extra)


def customer_measures() -> list:
    """Aggregates behind the per-customer figures."""
    return [
        F.count("ticket_id").alias("total_tickets"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.count_if(sla.is_breached()).alias("sla_breaches"),
    ]


def customer_metrics(judged: DataFrame) -> DataFrame:
    """Per-customer ticket count, mean satisfaction and breach count.

    Partial aggregation runs before the shuffle, so a customer filing a large
    share of all tickets reaches its reducer as one row per input partition.
    """
    return judged.groupBy("customer_id").agg(*customer_measures())


def attach_customer_metrics(judged: DataFrame, metrics: DataFrame,
                            broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner-join tickets to their customer's figures, in processed column order.

    The metrics side has one row per customer. It is stored once, so the size
    check and the join read the same rows, and broadcast when a bounded count
    shows it small: the ticket side is then never shuffled. Beyond the bound
    it is a sort-merge join of two shuffles, where adaptive execution splits
    the partition of a customer filing a large share of the tickets.
    With ``broadcast_rows=None`` nothing is stored or checked and the choice is
    left to the planner; the join then reads the roll-up's own shuffle, which
    adaptive execution does not split.
    """
    side = metrics.select("customer_id", *CUSTOMER_COLUMNS)
    if broadcast_rows is not None:
        side = broadcast_if_small(computed_once(side), broadcast_rows)
    extra = [c for c in judged.columns if c not in PROCESSED_COLUMNS]
    return judged.join(side, "customer_id", "inner").select(*PROCESSED_COLUMNS, *extra)


def enrich_tickets(tickets: DataFrame, policy: Mapping[str, int] | None = None,
                   broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Raw (or already processed) tickets to the sixteen processed columns.

    Tickets without a customer are dropped; repeated rows stay and are counted.
    Applying it to its own output returns the same rows.
    """
    judged = judged_tickets(tickets, policy)
    return attach_customer_metrics(judged, customer_metrics(judged), broadcast_rows)


__all__ = [
    "DERIVED_COLUMNS",
    "JUDGED_COLUMNS",
    "attach_customer_metrics",
    "customer_measures",
    "customer_metrics",
    "derive",
    "enrich_tickets",
    "judged_tickets",
]
