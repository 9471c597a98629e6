"""How the service desk copes: agents' work, first responses, backlog and repeat contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.materialize import computed_once

DAY_MICROS = 86_400_000_000


def agent_workload(current: DataFrame, activity: DataFrame) -> DataFrame:
    """Tickets assigned, those still open and replies written, per agent with any activity.

    A ticket belongs to the agent of its latest assignment. Replies are distinct
    activities, so re-delivered rows count once. The parts are added up per agent in
    one aggregation, so agents without tickets or replies get 0.
    """
    known = activity.where("agent_id is not null")
    latest = F.max(F.struct("occurred_at", "activity_id", "agent_id"))
    assigned = (known.where("activity_type = 'Assigned' and occurred_at is not null and ticket_id is not null")
                .groupBy("ticket_id").agg(latest.alias("last")))
    tickets = (current.select("ticket_id", "resolution_date").join(assigned, "ticket_id")
               .select(F.col("last.agent_id").alias("agent_id"), F.lit(1).alias("assigned"),
                       F.col("resolution_date").isNull().cast("int").alias("open"), F.lit(0).alias("reply")))
    nothing = F.lit(0)
    seen = known.select("agent_id").distinct().select("agent_id", nothing.alias("assigned"), nothing.alias("open"), nothing.alias("reply"))
    replies = (known.where("activity_type = 'Reply'").select("agent_id", "activity_id").distinct()
               .select("agent_id", nothing.alias("assigned"), nothing.alias("open"), F.lit(1).alias("reply")))
    return (seen.unionByName(tickets).unionByName(replies).groupBy("agent_id")
            .agg(F.sum("assigned").alias("assigned_tickets"), F.sum("open").alias("open_tickets"), F.sum("reply").alias("replies")))


def first_response_by_priority(current: DataFrame, activity: DataFrame) -> DataFrame:
    """Tickets, tickets with an agent's reply and mean hours to the first one, per priority."""
    first = (activity.where("activity_type = 'Reply' and occurred_at is not null")
             .groupBy("ticket_id").agg(F.min("occurred_at").alias("answered_at")))
    waited = (F.unix_seconds("answered_at") - F.unix_seconds("creation_date")) / F.lit(3600)
    return (current.select("ticket_id", "priority", "creation_date").join(first, "ticket_id", "left").groupBy("priority")
            .agg(F.count(F.lit(1)).alias("total_tickets"), F.count("answered_at").alias("answered_tickets"),
                 F.avg(waited).alias("avg_first_response_hours")))


def daily_backlog(current: DataFrame) -> DataFrame:
    """Tickets opened, resolved and still open per UTC day, without gaps.

    Tickets roll up per day first; the running sum passes over one row per day.
    """
    def day(column: str):
        return F.floor(F.unix_micros(column) / DAY_MICROS)

    created = current.where("creation_date is not null")
    events = F.explode(F.array(
        F.struct(day("creation_date").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("resolved")),
        F.struct(day("resolution_date").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("resolved"))))
    counts = (created.select(events.alias("e")).where("e.day is not null").groupBy("e.day")
              .agg(F.sum("e.opened").alias("opened"), F.sum("e.resolved").alias("resolved")))
    days = (counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    filled = days.join(counts, "day", "left").na.fill(0, ["opened", "resolved"])
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    date = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")), "yyyy-MM-dd")
    return filled.select(date.alias("date"), "opened", "resolved", F.sum(F.col("opened") - F.col("resolved")).over(upto).alias("backlog"))


def repeat_contacts(current: DataFrame, days: int = 7) -> DataFrame:
    """Share of resolved tickets that another one of the same customer and category soon follows.

    Time is cut into periods of ``days``: what follows a resolution in time lies in its
    own period or the next one. So each creation is looked at in two periods, and a
    customer with very many tickets is spread over as many tasks as there are periods.
    """
    span = days * DAY_MICROS
    known = current.where("customer_id is not null and issue_category is not null")
    created, resolved = F.unix_micros("creation_date"), F.unix_micros("resolution_date")
    period = F.floor(created / span)
    columns = ["customer_id", "issue_category", "ticket_id"]
    starts = (known.where("creation_date is not null")
              .select(*columns, created.alias("at"), F.explode(F.array(period, period - 1)).alias("period"), F.lit(1).alias("starts")))
    ends = (known.where("resolution_date is not null")
            .select(*columns, resolved.alias("at"), F.floor(resolved / span).alias("period"), F.lit(0).alias("starts")))
    # From the latest event back: a resolution sees the creations after it, the nearest one last.
    back = Window.partitionBy("customer_id", "issue_category", "period").orderBy(F.desc("at"), "starts", "ticket_id")
    seen = back.rowsBetween(Window.unboundedPreceding, -1)
    by_start = Window.partitionBy("customer_id", "issue_category", "period", "starts").orderBy(F.desc("at"), "ticket_id")
    event = F.when(F.col("starts") == 1, F.struct("ticket_id", "at", F.col("beyond")))
    events = (starts.unionByName(ends).withColumn("beyond", F.lag("at").over(by_start))
              .withColumn("next", F.last(event, ignorenulls=True).over(seen)).where("starts = 0"))
    # A ticket that was resolved before its creation follows itself; then the one beyond counts.
    follower = F.when(F.col("next.ticket_id") == F.col("ticket_id"), F.col("next.beyond")).otherwise(F.col("next.at"))
    repeat = F.coalesce(follower - F.col("at") <= span, F.lit(False))
    return (events.groupBy("issue_category")
            .agg(F.count(F.lit(1)).alias("resolved_tickets"), F.count_if(repeat).alias("repeat_tickets"))
            .withColumn("repeat_rate", F.lit(100.0) * F.col("repeat_tickets") / F.col("resolved_tickets")))


def category_terms(current: DataFrame) -> DataFrame:
    """Words per issue category: tickets that contain them, and how typical they are for it.

    A lift of 1 means that the word is as frequent in the category as anywhere. Tickets
    roll up to categories and words before anything is joined.
    """
    known = current.where("issue_category is not null and description is not null")
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))
    found = (known.select("issue_category", F.explode(words).alias("word"))
             .groupBy("issue_category", "word").agg(F.count(F.lit(1)).alias("tickets")))
    totals = known.groupBy("issue_category").agg(F.count(F.lit(1)).alias("_category"))
    anywhere = found.groupBy("word").agg(F.sum("tickets").alias("_word"))
    everything = known.agg(F.count(F.lit(1))).scalar()
    lift = (F.col("tickets") / F.col("_category")) / (F.col("_word") / everything)
    return (found.join(totals, "issue_category").join(anywhere, "word")
            .select("issue_category", "word", "tickets", lift.alias("lift")))


def ticket_volume_forecast(current: DataFrame) -> DataFrame:
    """Expected new tickets per hour of the last seven days and the next seven, beside the true counts.

    The expectation is the mean number of tickets in that hour of the day: over the
    days before the last seven for those, over all days for the coming ones.
    """
    hours = computed_once(current.where("creation_date is not null")
                          .groupBy(F.floor(F.unix_micros("creation_date") / (DAY_MICROS // 24)).alias("hour"))
                          .agg(F.count(F.lit(1)).alias("tickets")))
    day, clock = F.floor(F.col("hour") / 24), F.pmod("hour", F.lit(24)).alias("clock")
    span = hours.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    if span.last is None:
        return hours.select(F.timestamp_seconds("hour").alias("hour_start"), F.col("tickets").alias("actual"),
                            F.lit(0.0).alias("forecast"))
    test = span.last - 6
    before = F.sum(F.when(day < test, F.col("tickets"))) / max(test - span.first, 1)
    usual = hours.groupBy(clock).agg(before.alias("before"), (F.sum("tickets") / (span.last - span.first + 1)).alias("always"))
    weeks = hours.sparkSession.range(test * 24, (span.last + 8) * 24).withColumnRenamed("id", "hour")
    coming = day > span.last
    return (weeks.select("hour", clock).join(usual, "clock", "left").join(hours, "hour", "left")
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                    F.when(~coming, F.coalesce("tickets", F.lit(0))).alias("actual"),
                    F.coalesce(F.when(coming, F.col("always")).otherwise(F.col("before")), F.lit(0.0)).alias("forecast")))
