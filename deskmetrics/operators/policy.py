"""SLA verdicts under a policy stored as a table of (priority, target_hours)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.operators.joins import broadcast_if_small

# A policy has one row per priority; larger tables are joined by shuffle.
POLICY_BROADCAST_ROWS = 10_000


def sla_status_with_policy(rows: DataFrame, policy: DataFrame,
                           broadcast_rows: int | None = POLICY_BROADCAST_ROWS) -> DataFrame:
    """Each processed ticket with its policy target and the verdict under that target.

    The policy matches on exact priority text; a ticket without a matching row
    has a NULL target and the verdict Unknown. The policy side is broadcast
    after a bounded size check, so the ticket side is not shuffled on its
    handful of priority values.
    """
    targets = broadcast_if_small(
        policy.select("priority", F.col("target_hours").cast("int").alias("target_hours")),
        broadcast_rows)
    joined = rows.select("ticket_id", "customer_id", "priority", "resolution_time_hours").join(
        targets, "priority", "left")
    return joined.select(
        "ticket_id", "customer_id", "priority", "resolution_time_hours", "target_hours",
        sla.verdict("resolution_time_hours", "target_hours").alias("policy_status"),
    )
