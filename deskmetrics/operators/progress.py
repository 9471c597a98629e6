"""How tickets get on: time to resolve with open tickets counted, load per customer, and shifts of breach rates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.functions.openhours import OpeningHours
from deskmetrics.functions.timeparts import resolution_hours, utc_day_label
from deskmetrics.operators.timelines import total_so_far


def resolution_survival(current: DataFrame, as_of: Column) -> DataFrame:
    """Estimated share of tickets that take longer than each number of hours, per priority.

    A ticket still open at ``as_of`` counts as unresolved for the hours it has been
    open and says nothing about later ones (the product-limit estimate). Tickets roll
    up to whole hours first, so the running figures pass over few rows.
    """
    hours = F.floor(resolution_hours("creation_date", F.coalesce("resolution_date", as_of)))
    counts = (current.where("creation_date is not null").groupBy("priority", hours.alias("hours"))
              .agg(F.count(F.lit(1)).alias("tickets"), F.count("resolution_date").alias("resolved")))
    later = Window.partitionBy("priority").orderBy(F.desc("hours"))
    upto = Window.partitionBy("priority").orderBy("hours")
    left = 1 - F.col("resolved") / F.col("at_risk")
    return (counts.withColumn("at_risk", F.sum("tickets").over(later)).where("resolved > 0")
            .select("priority", "hours", "resolved", "at_risk", F.product(left).over(upto).alias("unresolved_share")))


def working_hours_to_resolve(current: DataFrame, hours: OpeningHours = OpeningHours()) -> DataFrame:
    """Opening hours between each resolved ticket's creation and resolution."""
    resolved = current.where("creation_date is not null and resolution_date is not null")
    return resolved.select("ticket_id", "priority", hours.between("creation_date", "resolution_date").alias("working_hours"))


def peak_open_tickets(current: DataFrame) -> DataFrame:
    """The most tickets each customer had open at once, and the first instant with that many.

    Openings and closings of one instant are added up before the running sum, so a
    ticket resolved when another opens doesn't overlap with it.
    """
    known = current.where("customer_id is not null and creation_date is not null")
    opened = F.coalesce(F.col("resolution_date") > F.col("creation_date"), F.lit(True))
    changes = F.array(F.struct(F.when(opened, F.col("creation_date")).alias("at"), F.lit(1).alias("change")),
                      F.struct(F.when(opened, F.col("resolution_date")).alias("at"), F.lit(-1).alias("change")))
    moves = (known.select("customer_id", F.explode(changes).alias("m")).where("m.at is not null")
             .groupBy("customer_id", "m.at").agg(F.sum("m.change").alias("change")))
    level = total_so_far(moves, ["customer_id"], "at", "change", "open")
    peaks = level.groupBy("customer_id").agg(F.max(F.struct("open", (-F.unix_micros("at")).alias("since"))).alias("peak"))
    # Customers whose tickets were all resolved at once have no moves.
    return (known.select("customer_id").distinct().join(peaks, "customer_id", "left")
            .select("customer_id", F.coalesce("peak.open", F.lit(0)).alias("peak_open"),
                    F.timestamp_micros(-F.col("peak.since")).alias("peak_at")))


def _periods(days: pd.DataFrame, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """Periods without a shift inside: their first and last row, tickets, breaches and score."""
    tickets = [0, *days["tickets"].cumsum().tolist()]
    breached = [0, *days["breaches"].cumsum().tolist()]
    waiting = [(0, len(days))]
    while waiting:
        first, end = waiting.pop()
        n, b = tickets[end] - tickets[first], breached[end] - breached[first]
        # Compared as whole numbers, so that equal scores are equal.
        gaps = [abs((breached[d] - breached[first]) * n - (tickets[d] - tickets[first]) * b) for d in range(first + 1, end)]
        score = max(gaps, default=0) / n / math.sqrt(b * (n - b) / n) if 0 < b < n else 0.0
        if score > threshold:
            cut = first + 1 + gaps.index(max(gaps))
            waiting += [(first, cut), (cut, end)]
        else:
            yield first, end - 1, n, b, score


def breach_rate_shifts(current: DataFrame, as_of: Column, threshold: float = 1.358) -> DataFrame:
    """Periods of each category between shifts of its breach rate.

    A period is divided before the day at which its breaches so far stray furthest from
    its overall rate, if that is further than chance explains: above ``threshold`` in
    about one of twenty steady periods. Tickets whose target has not passed by ``as_of``
    are left out, as only early ones of them could have a verdict. Tickets roll up to
    days, of which one task takes a category's.
    """
    known = current.where("issue_category is not null and creation_date is not null")
    target = sla.target_hours("priority")
    settled = F.coalesce(F.timestamp_add("HOUR", target, F.col("creation_date")) <= as_of, F.lit(True))
    status = sla.sla_status("priority", resolution_hours("creation_date", "resolution_date"))
    daily = (known.where(settled).groupBy("issue_category", utc_day_label("creation_date").alias("date"))
             .agg(F.count(F.lit(1)).alias("tickets"), F.count_if(sla.is_breached(status)).alias("breaches")))

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        found = [(days["issue_category"][0], days["date"][first], days["date"][last], n, 100.0 * b / n, score)
                 for first, last, n, b, score in _periods(days, threshold)]
        return pd.DataFrame(found, columns=["issue_category", "first_date", "last_date", "tickets", "breach_rate", "score"])

    return daily.groupBy("issue_category").applyInPandas(
        divide, "issue_category string, first_date string, last_date string, tickets bigint, breach_rate double, score double")
