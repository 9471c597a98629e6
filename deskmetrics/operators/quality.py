"""Data-quality checks: rule violations and customers missing from the master.

The checks only report; processing itself keeps its rules and its results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from deskmetrics.operators.materialize import computed_once
from deskmetrics.operators.rollups import share_of_total


def _rules() -> list[tuple[str, object]]:
    """(rule name, predicate) pairs; each predicate is TRUE exactly when a row breaks it."""
    resolved = F.col("status").isin(list(sla.RESOLVED_STATUSES))
    return [
        ("no_customer", F.col("customer_id").isNull()),
        ("unknown_priority", F.coalesce(~F.col("priority").isin(list(sla.PRIORITIES)), F.lit(True))),
        ("unknown_category", F.coalesce(~F.col("issue_category").isin(list(sla.CATEGORIES)), F.lit(True))),
        ("no_creation", F.col("creation_date").isNull()),
        ("negative_duration", F.coalesce(F.col("resolution_date") < F.col("creation_date"), F.lit(False))),
        ("score_out_of_range", F.coalesce(
            (F.col("satisfaction_score") < 1) | (F.col("satisfaction_score") > 5), F.lit(False))),
        ("resolved_without_date", F.coalesce(resolved, F.lit(False)) & F.col("resolution_date").isNull()),
        ("open_with_date", ~F.coalesce(resolved, F.lit(False)) & F.col("resolution_date").isNotNull()),
    ]


# Rule names, in the order rows are checked.
RULES = ("no_customer", "unknown_priority", "unknown_category", "no_creation",
         "negative_duration", "score_out_of_range", "resolved_without_date", "open_with_date")


def ticket_anomalies(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken rule: (ticket_id, loaded_at, rule).

    A narrow operator (no shuffle): each row's broken rules form an array that
    is exploded in place. Repeated input rows give repeated output rows.
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules()]),
        lambda r: r.isNotNull(),
    )
    return raw.select("ticket_id", "loaded_at", F.explode(broken).alias("rule"))


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Flagged rows per rule."""
    return anomalies.groupBy("rule").agg(F.count(F.lit(1)).alias("count"))


def unknown_customer_tickets(rows: DataFrame, accounts: DataFrame,
                             broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Processed tickets whose customer id matches no account exactly.

    The unknown ids are found first, from the distinct ticket customers (a
    customer filing many tickets is one row) against the account list. That
    set is small, so after a bounded size check it is broadcast and the ticket
    rows are filtered where they are read, without being shuffled.
    """
    customers = rows.select("customer_id").distinct()
    unknown = customers.join(accounts.select("customer_id"), "customer_id", "left_anti")
    if broadcast_rows is not None:
        unknown = broadcast_if_small(computed_once(unknown), broadcast_rows)
    return (rows.select("ticket_id", "customer_id")
            .join(unknown, "customer_id", "left_semi")
            .select("ticket_id", "customer_id"))


def customer_report(accounts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every account with its ticket figures; accounts without tickets show 0 and NULL.

    Both sides hold one row per customer, so the join has no hot key.
    """
    joined = accounts.select("customer_id", "account_name", "support_plan").join(
        metrics.select("customer_id", "total_tickets", "sla_breaches", "avg_satisfaction"),
        "customer_id", "left")
    return joined.select(
        "customer_id", "account_name", "support_plan",
        F.coalesce("total_tickets", F.lit(0).cast("bigint")).alias("total_tickets"),
        F.coalesce("sla_breaches", F.lit(0).cast("bigint")).alias("sla_breaches"),
        "avg_satisfaction",
    )


def account_breach_rates(rows: DataFrame, accounts: DataFrame, by: str) -> DataFrame:
    """Tickets, breaches, breach rate and mean score per account attribute ``by``.

    Tickets roll up per customer first (a busy customer becomes one row), then
    join their account one-to-one; customers without an account and accounts
    with a NULL attribute form the NULL group. Attribute values are exact text.
    """
    per_customer = rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(sla.is_breached()).alias("b"),
        F.sum("satisfaction_score").alias("score_sum"),
        F.count("satisfaction_score").alias("score_n"),
    )
    joined = per_customer.join(accounts.select("customer_id", by), "customer_id", "left")
    return joined.groupBy(by).agg(
        F.sum("n").alias("total_tickets"),
        F.sum("b").alias("sla_breaches"),
        F.try_divide(F.sum("b").cast("double") * F.lit(100.0), F.sum("n").cast("double"))
        .alias("breach_rate"),
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n")).alias("avg_satisfaction"),
    )


def landing_delays(raw: DataFrame) -> DataFrame:
    """Raw rows per whole days between a ticket's last change and its landing.

    The last change is the resolution time, or the creation time while open;
    rows with neither form the NULL group. ``share_pct`` is each delay's
    percentage of all rows. A streaming job's lateness allowance should cover
    the delays that matter.
    """
    changed = F.coalesce("resolution_date", "creation_date")
    delta = F.unix_micros("loaded_at") - F.unix_micros(changed)
    days = ((delta - F.pmod(delta, F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("int")
    counts = raw.groupBy(days.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))
    return share_of_total(counts, "rows")


# Age bands of open tickets in hours, lower bound inclusive: the SLA targets
# split the bands.
AGE_BANDS = (("0-4h", 0), ("4-8h", 4), ("8-24h", 8), ("24-48h", 24), ("48h+", 48))


def open_ticket_backlog(current: DataFrame, as_of: Column, policy=None) -> DataFrame:
    """Open tickets per priority and age band at ``as_of``, and how many are past target.

    ``current`` holds one current version per ticket (see
    :func:`~deskmetrics.operators.versions.latest_versions`). A ticket is open
    when its status is neither Resolved nor Closed (NULL included) and it has
    a customer. Its age is measured in whole epoch seconds from creation to
    ``as_of``, a timestamp; a ticket without a creation time has
    a NULL band. ``past_target`` counts open tickets older than their
    priority's target.
    """
    resolved = F.coalesce(F.col("status").isin(list(sla.RESOLVED_STATUSES)), F.lit(False))
    open_rows = current.where(F.col("customer_id").isNotNull() & ~resolved)
    age = (F.unix_seconds(as_of) - F.unix_seconds("creation_date")) / F.lit(3600)
    band = None
    for label, low in reversed(AGE_BANDS):
        band = (F.when(age >= low, F.lit(label)) if band is None
                else band.when(age >= low, F.lit(label)))
    band = band.otherwise(F.lit(AGE_BANDS[0][0]))
    target = sla.target_hours("priority", policy)
    return (open_rows
            .select("priority", F.when(age.isNotNull(), band).alias("age_band"),
                    (age > target).alias("past"))
            .groupBy("priority", "age_band")
            .agg(F.count(F.lit(1)).alias("open_tickets"),
                 F.count_if(F.coalesce("past", F.lit(False))).alias("past_target")))
