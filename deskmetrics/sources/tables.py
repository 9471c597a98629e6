"""Readers for the ticket tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(``support_tickets``, ``customer_accounts``, ``sla_policy``). Every reader checks
the schema on entry and returns a lazy DataFrame, so filters and column
selections made later still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskmetrics.sources.schema import (
    PROCESSED_SCHEMA,
    check_raw,
    check_tickets,
    conform,
)

RAW_TICKETS = "support_tickets"
ACCOUNTS = "customer_accounts"
POLICY = "sla_policy"

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("account_name", T.StringType(), True),
    T.StructField("support_plan", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

POLICY_SCHEMA = T.StructType([
    T.StructField("priority", T.StringType(), False),
    T.StructField("target_hours", T.IntegerType(), False),
])

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType(), False),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("activity_type", T.StringType()),
    T.StructField("occurred_at", T.TimestampType()),
])


def table_path(tables_dir: str, table: str) -> str:
    """Location of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def scan_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Read raw tickets from Parquet and return the nine ticket columns unchanged.

    Fails with :class:`~deskmetrics.sources.schema.SchemaError` when a column is
    missing or has a type that cannot hold its values.
    """
    return check_tickets(spark.read.parquet(path))


def scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw tickets with their landing time ``loaded_at`` (ten columns)."""
    return check_raw(spark.read.parquet(path))


def scan_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed tickets dataset written by the ETL (sixteen columns)."""
    return conform(spark.read.parquet(path), PROCESSED_SCHEMA)


def scan_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Read the customer account master."""
    return conform(spark.read.parquet(path), ACCOUNT_SCHEMA)


def scan_policy(spark: SparkSession, path: str) -> DataFrame:
    """Read an SLA policy table of (priority, target_hours)."""
    return conform(spark.read.parquet(path), POLICY_SCHEMA)


def raw_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_raw(spark, table_path(tables_dir, RAW_TICKETS))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_accounts(spark, table_path(tables_dir, ACCOUNTS))


def policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_policy(spark, table_path(tables_dir, POLICY))


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What agents did on tickets."""
    return conform(spark.read.parquet(table_path(tables_dir, "ticket_activity")), ACTIVITY_SCHEMA)
