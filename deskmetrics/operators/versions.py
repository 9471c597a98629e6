"""Repeated deliveries of raw tickets.

Raw data repeats ticket ids: exact re-deliveries of a row, and earlier exports
of a ticket that changed later. These operators work with aggregates rather
than windows, so copies of one ticket are combined inside each task before the
shuffle and a ticket with very many copies never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once
from deskmetrics.sources.schema import RAW_COLUMNS

# Order that picks one version among rows landed at the same instant.
TIE_ORDER = ["status", "issue_category", "priority", "customer_id", "description",
             "creation_date", "resolution_date", "satisfaction_score"]


def version_order(columns: list[str], key: str = "ticket_id") -> Column:
    """A struct whose minimum is the current version, holding every column once.

    The newest ``loaded_at`` comes first (negated epoch microseconds), then the
    tie columns ascending with NULLs last (a NULL flag sorts before the value),
    then the remaining columns, so the minimum names exactly one row.
    """
    fields = [(-F.unix_micros("loaded_at")).alias("k_loaded")]
    for c in TIE_ORDER:
        fields.append(F.col(c).isNull().alias(f"{c}__null"))
        fields.append(F.col(c))
    fields += [F.col(c) for c in columns if c not in TIE_ORDER and c != key]
    return F.struct(*fields)


def latest_versions(raw: DataFrame, key: str = "ticket_id") -> DataFrame:
    """One row per ``key``: the most recently landed version, ties broken by TIE_ORDER.

    Columns and values are unchanged; identical rows collapse to one.
    """
    columns = raw.columns
    best = raw.groupBy(key).agg(F.min(version_order(columns, key)).alias("best"))
    return best.select(*[F.col(key) if c == key else F.col(f"best.{c}").alias(c) for c in columns])


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Rows with exact copies removed (NULL equal to NULL); distinct versions stay."""
    return raw.distinct()


def duplicate_ticket_ids(raw: DataFrame) -> DataFrame:
    """Ticket ids on two or more rows, with row and version counts and landing span.

    Repeated ids are found by counting ids alone. Only their rows, a few percent,
    are then compared in full: exact copies collapse to versions, combined inside
    each task, and versions roll up per ticket id.
    """
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    repeated = raw.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("ticket_id")
    rows = raw.join(broadcast_if_small(computed_once(repeated)), "ticket_id", "left_semi")
    versions = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy("ticket_id").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def reopened_tickets(raw: DataFrame) -> DataFrame:
    """Tickets with an open version landing after a resolved one: they were reopened.

    A version is resolved when its status is Resolved or Closed; any other
    status, NULL included, is open. One row per reopened ticket id with the
    first resolved landing, the last open landing and its row count. Plain
    hash aggregates over landing times, so copies combine in every task.
    """
    resolved = F.coalesce(F.col("status").isin("Resolved", "Closed"), F.lit(False))
    per_ticket = raw.groupBy("ticket_id").agg(
        F.min(F.when(resolved, F.col("loaded_at"))).alias("first_resolved_at"),
        F.max(F.when(~resolved, F.col("loaded_at"))).alias("last_open_at"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return per_ticket.where(F.col("last_open_at") > F.col("first_resolved_at"))
