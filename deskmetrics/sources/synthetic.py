"""A reproducible, distributed source of synthetic tickets.

Tickets are generated from ``spark.range``, so generation is parallel and any
size fits. Every random draw is a hash of (seed, row id, field), which makes
the rows depend only on the seed and the end time, never on the partitioning.

Value rules for row ``i``:

* ``ticket_id`` ``TICK-`` + ``i`` zero-padded to at least five digits;
* ``customer_id`` uniform over ``CUST-001`` .. ``CUST-<customers>`` (at least
  three digits), except that a ``hot_customer_share`` of rows go to ``CUST-001``;
* category, priority and status uniform over their value lists;
* ``creation_date`` the end time minus ``days`` plus a uniform whole number of
  seconds, both ends included;
* Resolved and Closed tickets get a resolution 1 to 72 whole hours after
  creation and a satisfaction score 1 to 5; other tickets get neither;
* ``description`` ``Customer reported <category in lower case> issue - Priority: <priority>``;
* ``loaded_at`` the resolution time, or the creation time while open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.sources.schema import RAW_COLUMNS


def _draw(seed: int, field: str) -> Column:
    """A non-negative 63-bit pseudo-random integer for this row and field."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)) % F.lit(2**62))


def _uniform(seed: int, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return F.lit(low) + F.pmod(_draw(seed, field), F.lit(high - low + 1))


def _choice(seed: int, field: str, values: tuple[str, ...]) -> Column:
    idx = _uniform(seed, field, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def synthetic_tickets(spark: SparkSession, n: int, seed: int = 0,
                      end: dt.datetime | None = None, days: int = 30, customers: int = 100,
                      hot_customer_share: float = 0.0,
                      partitions: int | None = None) -> DataFrame:
    """``n`` synthetic raw tickets (ten columns) ending at ``end`` (UTC)."""
    if end is None:
        end = dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc)
    end_micros = int(end.timestamp()) * 1_000_000
    span = days * 86_400
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    hot = (_uniform(seed, "hot", 0, 999_999) < F.lit(int(hot_customer_share * 1_000_000)))
    customer = F.when(hot, F.lit(1)).otherwise(_uniform(seed, "customer", 1, customers))
    start_seconds = F.lit(end_micros // 1_000_000 - span) + _uniform(seed, "created", 0, span)
    created = F.timestamp_seconds(start_seconds)
    status = _choice(seed, "status", sla.STATUSES)
    done = status.isin(list(sla.RESOLVED_STATUSES))
    hours = _uniform(seed, "hours", 1, 72)
    resolved = F.when(done, F.timestamp_seconds(start_seconds + hours * F.lit(3_600)))
    category = _choice(seed, "category", sla.CATEGORIES)
    priority = _choice(seed, "priority", sla.PRIORITIES)
    rows = ids.select(
        F.format_string("TICK-%05d", F.col("id")).alias("ticket_id"),
        F.format_string("CUST-%03d", customer).alias("customer_id"),
        category.alias("issue_category"),
        priority.alias("priority"),
        status.alias("status"),
        created.alias("creation_date"),
        resolved.alias("resolution_date"),
        F.when(done, _uniform(seed, "score", 1, 5).cast("int")).alias("satisfaction_score"),
        F.concat(F.lit("Customer reported "), F.lower(category), F.lit(" issue - Priority: "),
                 priority).alias("description"),
    )
    return rows.withColumn("loaded_at", F.coalesce("resolution_date", "creation_date")) \
        .select(*RAW_COLUMNS)
