"""Parquet sinks for raw tickets and the ETL outputs.

Every write replaces the dataset at its path. The ETL's three outputs are
separate writes, so a failure between them can leave old and new outputs side
by side; running the ETL again over the same input replaces all three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROCESSED = "processed_tickets"
DAILY = "daily_metrics"
CATEGORY = "category_metrics"
OUTPUTS = (PROCESSED, DAILY, CATEGORY)


def output_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


# Processed tickets that are kept up to date are stored in parts by customer, so that a change
# rewrites only the parts of the customers it concerns. So many parts suit small tables.
CUSTOMER_PARTS = 16
PART = "customer_part"


def customer_part(parts: int) -> Column:
    """Which of ``parts`` parts a customer's processed tickets belong to."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")


def write_customer_parts(df: DataFrame, path: str, parts: int, keep_others: bool = False) -> None:
    """Replace a dataset of processed tickets, or with ``keep_others`` only those parts that ``df`` has rows of.

    Rows are gathered by part before they are written; adaptive execution divides a
    part that one customer makes large.
    """
    parted = df.withColumn(PART, customer_part(parts)).hint("rebalance", PART)
    writer = parted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.partitionBy(PART).parquet(path)


def write_tickets(df: DataFrame, path: str) -> None:
    """Replace a raw tickets dataset."""
    write_parquet(df, path)
