"""Roll-ups of processed tickets.

Each function takes processed rows — the output of
:func:`~deskmetrics.operators.enrich.judged_tickets` or
:func:`~deskmetrics.operators.enrich.enrich_tickets` — and returns one grouped,
lazy DataFrame. Group keys are exact text: case, white space and Unicode are
significant and NULL forms its own group. Means skip NULLs. Rates divide by all
rows of the group, Unknown verdicts included, and are NULL on no rows.

All aggregates here are built-in, so Spark runs a partial aggregation in every
task before the shuffle; a hot key costs one row per task on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.functions.timeparts import utc_day_label, whole_hours
from deskmetrics.operators.filters import raw_resolved_tickets
from deskmetrics.operators.materialize import computed_once
from deskmetrics.operators.ranking import asc_last, desc_last, top_k, with_position

HOURS = "resolution_time_hours"
SCORE = "satisfaction_score"


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def breaches() -> Column:
    return F.count_if(sla.is_breached())


def day_label() -> Column:
    """Creation day in UTC as 'yyyy-MM-dd'; NULL for tickets without a creation time."""
    return utc_day_label("creation_date").alias("date")


def ticket_measures() -> list[Column]:
    """The four measures shared by the daily and category roll-ups."""
    return [
        F.count("ticket_id").alias("total_tickets"),
        F.avg(HOURS).alias("avg_resolution_time"),
        F.avg(SCORE).alias("avg_satisfaction"),
        breaches().alias("sla_breaches"),
    ]


def partial_measures() -> list[Column]:
    """Mergeable counts and sums behind the ticket measures, for roll-ups kept in parts."""
    return [
        F.count("ticket_id").alias("n"),
        F.sum(HOURS).alias("h_sum"),
        F.count(HOURS).alias("h_n"),
        F.sum(SCORE).alias("s_sum"),
        F.count(SCORE).alias("s_n"),
        breaches().alias("b"),
    ]


def merged_measures() -> list[Column]:
    """The four ticket measures from summed partial measures."""
    return [
        F.sum("n").cast("bigint").alias("total_tickets"),
        F.try_divide(F.sum("h_sum"), F.sum("h_n")).alias("avg_resolution_time"),
        F.try_divide(F.sum("s_sum").cast("double"), F.sum("s_n")).alias("avg_satisfaction"),
        F.sum("b").cast("bigint").alias("sla_breaches"),
    ]


def daily_metrics(rows: DataFrame) -> DataFrame:
    """Per creation day: tickets, mean hours, mean score and breaches."""
    return rows.groupBy(day_label()).agg(*ticket_measures())


def category_metrics(rows: DataFrame) -> DataFrame:
    """Per issue category: tickets, mean hours, mean score and breaches."""
    return rows.groupBy("issue_category").agg(*ticket_measures())


def counts_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per group as ``count`` (bigint)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def category_counts(rows: DataFrame) -> DataFrame:
    """Processed tickets per issue category (exact text, NULL its own group)."""
    return counts_by(rows, "issue_category")


def priority_counts(rows: DataFrame) -> DataFrame:
    """Processed tickets per priority value (exact text, NULL its own group)."""
    return counts_by(rows, "priority")


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Processed tickets per UTC hour of creation; NULL creation time is its own group."""
    return counts_by(rows, "creation_hour")


def weekday_counts(rows: DataFrame) -> DataFrame:
    """Processed tickets per UTC weekday of creation (Sunday = 1)."""
    return counts_by(rows, "creation_day")


def weekday_hour_counts(rows: DataFrame) -> DataFrame:
    """Tickets and breaches per weekday and hour of creation."""
    return rows.groupBy("creation_day", "creation_hour").agg(
        F.count(F.lit(1)).alias("count"), breaches().alias("breaches"))


def sla_counts(rows: DataFrame) -> DataFrame:
    """Tickets per priority and SLA verdict, Unknown included."""
    return counts_by(rows, "priority", "sla_status")


def sla_counts_ordered(rows: DataFrame) -> DataFrame:
    """:func:`sla_counts` numbered by priority (NULL last), then verdict."""
    return with_position(sla_counts(rows), [asc_last("priority"), asc_last("sla_status")])


def sla_pivot(rows: DataFrame) -> DataFrame:
    """Within-SLA and breached counts side by side per priority, zero when none."""
    return rows.groupBy("priority").agg(
        F.count_if(sla.is_within()).alias("within_sla"),
        breaches().alias("breached_sla"),
    )


def share_of_total(counts: DataFrame, count_col: str = "count",
                   name: str = "share_pct") -> DataFrame:
    """Add each group's percentage of the summed counts.

    The grouped rows are stored once, so the total (a scalar subquery) and the
    groups read the same small table and the tickets are scanned once.
    """
    stored = computed_once(counts)
    total = stored.agg(F.sum(count_col)).scalar()
    return stored.withColumn(name, percent(F.col(count_col), total))


def priority_share(rows: DataFrame) -> DataFrame:
    """Each non-NULL priority's count and percentage of the non-NULL total."""
    return share_of_total(priority_counts(rows.where(F.col("priority").isNotNull())))


def category_order() -> list[Column]:
    return [desc_last("count"), asc_last("issue_category")]


def category_counts_ranked(rows: DataFrame) -> DataFrame:
    """Category counts numbered largest first, ties by category with NULL last."""
    return with_position(category_counts(rows), category_order())


def top_categories(rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most tickets, numbered from 1."""
    return top_k(category_counts(rows), category_order(), k)


def headline_kpis(rows: DataFrame) -> DataFrame:
    """One row: tickets, mean hours, breach rate in percent and mean score."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.avg(HOURS).alias("avg_resolution_hours"),
        percent(breaches(), F.count(F.lit(1))).alias("sla_breach_rate"),
        F.avg(SCORE).alias("avg_satisfaction"),
    )


def avg_resolution(rows: DataFrame) -> DataFrame:
    """One row: mean resolution hours over tickets with a duration (NULL if none)."""
    return rows.agg(F.avg(HOURS).alias("avg_resolution_hours"))


def breach_rate(rows: DataFrame) -> DataFrame:
    """One row: breached tickets as a percentage of all tickets (NULL on no tickets)."""
    return rows.agg(percent(breaches(), F.count(F.lit(1))).alias("sla_breach_rate"))


def avg_satisfaction(rows: DataFrame) -> DataFrame:
    """One row: mean satisfaction score over scored tickets (NULL if none)."""
    return rows.agg(F.avg(SCORE).alias("avg_satisfaction"))


def resolution_by_priority(rows: DataFrame) -> DataFrame:
    """Mean hours per priority over tickets with a duration; others get no row."""
    return (rows.where(F.col(HOURS).isNotNull())
            .groupBy("priority").agg(F.avg(HOURS).alias("avg_resolution_hours")))


def resolution_by_priority_all(rows: DataFrame) -> DataFrame:
    """Mean hours per non-NULL priority; a priority without durations keeps a NULL mean."""
    return (rows.where(F.col("priority").isNotNull())
            .groupBy("priority").agg(F.avg(HOURS).alias(HOURS)))


def breach_by_priority(rows: DataFrame) -> DataFrame:
    """Breach count and breach percentage per priority."""
    return rows.groupBy("priority").agg(
        breaches().alias("breached_sla_count"),
        percent(breaches(), F.count(F.lit(1))).alias("breach_rate"),
    )


def breach_kinds_by_priority(rows: DataFrame) -> DataFrame:
    """Per priority with a target: within SLA, breaches still open, breaches resolved late."""
    breached = sla.is_breached()
    return (rows.where(F.col("sla_status") != F.lit(sla.UNKNOWN))
            .groupBy("priority").agg(
                F.count_if(sla.is_within()).alias("within_sla"),
                F.count_if(breached & F.col(HOURS).isNull()).alias("open_breaches"),
                F.count_if(breached & F.col(HOURS).isNotNull()).alias("late_breaches"),
            ))


def pair_breaches(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Tickets, breaches and breach rate per group of ``keys``."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_tickets"),
        breaches().alias("sla_breaches"),
        percent(breaches(), F.count(F.lit(1))).alias("breach_rate"),
    )


def category_priority_breaches(rows: DataFrame) -> DataFrame:
    """Tickets, breaches and breach rate per pair of issue category and priority."""
    return pair_breaches(rows, "issue_category", "priority")


def daily_priority_breaches(rows: DataFrame) -> DataFrame:
    """Daily SLA trend: tickets, breaches and breach rate per creation day and priority."""
    return pair_breaches(rows, day_label(), "priority")


def customer_daily_metrics(rows: DataFrame) -> DataFrame:
    """Per customer and creation day: tickets, breaches and mean score."""
    return rows.groupBy("customer_id", day_label()).agg(
        F.count(F.lit(1)).alias("total_tickets"),
        breaches().alias("sla_breaches"),
        F.avg(SCORE).alias("avg_satisfaction"),
    )


def satisfaction_by_sla_status(rows: DataFrame) -> DataFrame:
    """Per SLA verdict: tickets, rated tickets and mean score."""
    return rows.groupBy("sla_status").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count(SCORE).alias("rated_tickets"),
        F.avg(SCORE).alias("avg_satisfaction"),
    )


def distinct_priorities(rows: DataFrame) -> DataFrame:
    """Distinct priority values, NULL included when present."""
    return rows.select("priority").distinct()


def customer_breach_top(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most breaches, then most tickets, then by id."""
    order = [desc_last("sla_breaches"), desc_last("total_tickets"), asc_last("customer_id")]
    return top_k(metrics.select("customer_id", "total_tickets", "avg_satisfaction",
                                "sla_breaches"), order, k)


def category_satisfaction(rows: DataFrame) -> DataFrame:
    """Mean score per category and the summed per-customer breach column.

    ``customer_breach_sum`` adds a customer's breach total once for every ticket
    the customer has in the category, as a sum over processed rows of the
    repeated ``sla_breaches`` column does; it over-counts real breaches.

    Tickets collapse to (category, customer) pairs in one scan; a customer's
    breach total is a window sum over its pairs, at most one per category, and
    each pair contributes its ticket count times that total.
    """
    pairs = rows.groupBy("issue_category", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        breaches().alias("b"),
        F.sum(SCORE).alias("score_sum"),
        F.count(SCORE).alias("score_n"),
    )
    customer_total = F.sum("b").over(Window.partitionBy("customer_id"))
    weighted = pairs.withColumn("weighted", F.col("n") * customer_total)
    return weighted.groupBy("issue_category").agg(
        F.try_divide(F.sum("score_sum").cast("double"), F.sum("score_n")).alias("avg_satisfaction"),
        F.sum("weighted").cast("bigint").alias("customer_breach_sum"),
    )


def ticket_count(raw: DataFrame) -> DataFrame:
    """Raw rows and processed rows (raw rows with a customer), in one scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("customer_id").isNotNull()).alias("processed_rows"),
    )


def resolution_whole_hours(raw: DataFrame) -> DataFrame:
    """Raw resolved tickets projected to priority and complete hours to resolve."""
    return (raw_resolved_tickets(raw)
            .select("ticket_id", "priority",
                    whole_hours("creation_date", "resolution_date").alias("resolution_hours")))


def whole_hours_by_priority(raw: DataFrame) -> DataFrame:
    """Mean complete hours per priority over raw resolved tickets."""
    return (resolution_whole_hours(raw).groupBy("priority")
            .agg(F.avg("resolution_hours").alias("avg_resolution_hours")))
