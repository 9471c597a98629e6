"""Estimates for very large ticket tables: sampling, quantile and distinct sketches.

All three use Spark's built-in mergeable aggregates, so partial results combine
across tasks and memory per group stays fixed whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.rollups import HOURS, breaches, day_label, percent

# Relative accuracy of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the distinct-count sketch's bucket count: about 0.8% standard error,
# and small groups are counted exactly.
DISTINCT_LG_K = 14
DRAW = "draw"


def with_draw(scan: DataFrame, seed: int = 42) -> DataFrame:
    """Rows read from files with ``draw``, a pseudo-random number from 0 to below 1.

    It is a hash of the seed, the file's name and the row's place in the file, so it
    doesn't depend on how files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return scan.withColumn(DRAW, F.shiftrightunsigned(place, 11) / F.lit(float(1 << 53)))


def sampled_breach_by_priority(rows: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Ticket count and breach rate per priority, estimated from a Bernoulli sample.

    Each row is kept independently with probability ``fraction``, by its ``draw``
    (see :func:`with_draw`): the same seed over the same files gives the same sample.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    sample = rows.where(F.col(DRAW) < fraction)
    return sample.groupBy("priority").agg(
        (F.count(F.lit(1)) / F.lit(float(fraction))).alias("est_tickets"),
        percent(breaches(), F.count(F.lit(1))).alias("breach_rate"),
    )


def approx_resolution_quantiles(rows: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of resolution hours per priority."""
    q = F.percentile_approx(HOURS, [0.5, 0.9, 0.99], accuracy)
    return (rows.where(F.col(HOURS).isNotNull())
            .groupBy("priority")
            .agg(F.count(F.lit(1)).alias("resolved"), q.alias("q"))
            .select("priority", "resolved",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_daily_customers(rows: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Tickets (exact) and distinct customers (HyperLogLog estimate) per creation day."""
    # The sketch ignores empty strings, which are ids like any other here.
    customer = F.concat(F.lit("id "), "customer_id")
    return rows.groupBy(day_label()).agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.hll_sketch_estimate(F.hll_sketch_agg(customer, lg_k)).alias("customers"),
    )
