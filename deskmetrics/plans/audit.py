"""Comparing stored ETL outputs with the raw tickets that they should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.rollups import day_label
from deskmetrics.sources.schema import TICKET_COLUMNS, check_tickets


def reconcile_outputs(raw: DataFrame, processed: DataFrame, daily: DataFrame) -> DataFrame:
    """Lost, doubled and outdated rows of stored outputs, per creation day.

    Expected and stored rows are counted together per distinct ticket row, in one
    aggregation that combines copies in every task, so no rows are joined. Then the
    days are added up, with the totals that the stored daily figures report.
    """
    def counted(rows: DataFrame, expected: int) -> DataFrame:
        return rows.select(*TICKET_COLUMNS, F.lit(expected).alias("expected"), F.lit(1 - expected).alias("stored"))

    both = counted(check_tickets(raw).where("customer_id is not null"), 1).unionByName(counted(processed, 0))
    rows = both.groupBy(*TICKET_COLUMNS).agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    surplus = F.col("stored") - F.col("expected")
    days = rows.select(day_label(), F.col("expected").alias("expected_rows"), F.col("stored").alias("stored_rows"),
                       F.greatest(-surplus, F.lit(0)).alias("missing_rows"), F.greatest(surplus, F.lit(0)).alias("surplus_rows"),
                       F.lit(0).alias("reported_tickets"))
    reported = daily.select("date", *[F.lit(0).alias(c) for c in days.columns[1:-1]], F.col("total_tickets").alias("reported_tickets"))
    return days.unionByName(reported).groupBy("date").agg(*[F.sum(c).alias(c) for c in days.columns[1:]])
