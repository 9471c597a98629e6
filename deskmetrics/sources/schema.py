"""Ticket schemas and the entry check every job runs on its input.

The nine ticket columns are fixed. Raw tables may carry more columns (the
landing time ``loaded_at``); processed tables add the derived and per-customer
columns. The check conforms types without touching values: timestamps without a
time zone are read as UTC wall clocks and become instants, narrower integers
become int, and anything that cannot hold the column's values fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.functions.timeparts import ntz_as_instant

TICKET_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), True),
    T.StructField("issue_category", T.StringType(), True),
    T.StructField("priority", T.StringType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("creation_date", T.TimestampType(), True),
    T.StructField("resolution_date", T.TimestampType(), True),
    T.StructField("satisfaction_score", T.IntegerType(), True),
    T.StructField("description", T.StringType(), True),
])
TICKET_COLUMNS = [f.name for f in TICKET_SCHEMA.fields]

# Raw tickets as they land: the nine columns plus the landing instant.
RAW_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [
    T.StructField("loaded_at", T.TimestampType(), True),
])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

DERIVED_COLUMNS = ["resolution_time_hours", "creation_hour", "creation_day", "sla_status"]
CUSTOMER_COLUMNS = ["total_tickets", "avg_satisfaction", "sla_breaches"]

# Processed tickets: customer first, the other eight ticket columns, derived
# columns, then the per-customer figures repeated on each ticket.
PROCESSED_COLUMNS = (["customer_id"] + [c for c in TICKET_COLUMNS if c != "customer_id"]
                     + DERIVED_COLUMNS + CUSTOMER_COLUMNS)

PROCESSED_SCHEMA = T.StructType(
    [TICKET_SCHEMA["customer_id"]]
    + [f for f in TICKET_SCHEMA.fields if f.name != "customer_id"]
    + [
        T.StructField("resolution_time_hours", T.DoubleType(), True),
        T.StructField("creation_hour", T.IntegerType(), True),
        T.StructField("creation_day", T.IntegerType(), True),
        T.StructField("sla_status", T.StringType(), True),
        T.StructField("total_tickets", T.LongType(), True),
        T.StructField("avg_satisfaction", T.DoubleType(), True),
        T.StructField("sla_breaches", T.LongType(), True),
    ]
)

ACCOUNT_COLUMNS = ["customer_id", "account_name", "support_plan", "region", "created_at"]
POLICY_COLUMNS = ["priority", "target_hours"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """An input table lacks a required column or has one of an unusable type."""


def _conform(df: DataFrame, field: T.StructField) -> Column:
    name = field.name
    actual = df.schema[name].dataType
    wanted = field.dataType
    if isinstance(wanted, T.StringType):
        if isinstance(actual, T.StringType):
            return F.col(name)
    elif isinstance(wanted, T.TimestampType):
        if isinstance(actual, T.TimestampType):
            return F.col(name)
        if isinstance(actual, T.TimestampNTZType):
            return ntz_as_instant(name).alias(name)
    elif isinstance(wanted, T.IntegerType):
        if isinstance(actual, T.IntegerType):
            return F.col(name)
        if isinstance(actual, _INTEGRAL):
            return F.col(name).cast("int").alias(name)
    elif isinstance(wanted, T.LongType):
        if isinstance(actual, _INTEGRAL):
            return F.col(name).cast("bigint").alias(name)
    elif isinstance(wanted, T.DoubleType):
        if isinstance(actual, (T.FloatType, T.DoubleType) + _INTEGRAL):
            return F.col(name).cast("double").alias(name)
    raise SchemaError(
        f"column {name!r} has type {actual.simpleString()}, which cannot hold "
        f"{wanted.simpleString()} values"
    )


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Check that ``df`` has every column of ``schema`` with a usable type.

    Returns the columns in schema order (followed by the other columns when
    ``keep_extra``). Raises :class:`SchemaError` before any row is read.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaError(f"missing column(s): {', '.join(missing)}")
    cols = [_conform(df, f) for f in schema.fields]
    if keep_extra:
        wanted = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in wanted]
    return df.select(*cols)


def check_tickets(df: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Entry check for ticket tables: the nine ticket columns, types conformed."""
    return conform(df, TICKET_SCHEMA, keep_extra=keep_extra)


def check_raw(df: DataFrame) -> DataFrame:
    """Entry check for raw landed tickets: the nine columns plus ``loaded_at``."""
    return conform(df, RAW_SCHEMA)


def typed_tickets(spark, rows) -> DataFrame:
    """A ticket table with the fixed nine-column schema from Python rows."""
    return spark.createDataFrame(rows, TICKET_SCHEMA)
