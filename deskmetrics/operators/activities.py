"""What agents did on tickets: usual paths, the state at each reply, and spells of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.timeparts import MICROS_PER_HOUR
from deskmetrics.operators.timelines import latest_so_far


def _once(activity: DataFrame, columns: list[str]) -> DataFrame:
    """One row per activity id: the first by ``columns``, NULLs last; copies combine in every task."""
    order = [part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return (activity.groupBy("activity_id").agg(F.min(F.struct(*order)).alias("first"))
            .select("activity_id", *[f"first.{c}" for c in columns]))


def activity_paths(activity: DataFrame) -> DataFrame:
    """How often one kind of activity directly follows another on a ticket, and after how long.

    NULL stands before a ticket's first activity and after its last one.
    """
    known = activity.where("ticket_id is not null and activity_type is not null and occurred_at is not null")
    events = _once(known, ["occurred_at", "ticket_id", "activity_type"])
    event = F.struct("occurred_at", "activity_id", "activity_type")
    followed = latest_so_far(events, ["ticket_id"], ["occurred_at", "activity_id"], event, "last", before=True)
    waited = (F.unix_micros("occurred_at") - F.unix_micros("last.occurred_at")) / MICROS_PER_HOUR
    steps = followed.select("ticket_id", F.col("last.activity_type").alias("from_type"),
                            F.col("activity_type").alias("to_type"), waited.alias("waited"))
    ends = (events.groupBy("ticket_id").agg(F.max(event).alias("last"))
            .select("ticket_id", F.col("last.activity_type").alias("from_type"),
                    F.lit(None).cast("string").alias("to_type"), F.lit(None).cast("double").alias("waited")))
    per_ticket = (steps.unionByName(ends).groupBy("ticket_id", "from_type", "to_type")
                  .agg(F.count(F.lit(1)).alias("steps"), F.sum("waited").alias("waited")))
    return (per_ticket.groupBy("from_type", "to_type")
            .agg(F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("tickets"), F.sum("waited").alias("waited"))
            .select("from_type", "to_type", "steps", "tickets", (F.col("waited") / F.col("steps")).alias("avg_hours")))


def status_at_reply(history: DataFrame, activity: DataFrame) -> DataFrame:
    """Every reply with the priority and status its ticket had when it was written.

    States and replies are put in one order of time, and each reply takes the last
    state before it; there is no join by ranges.
    """
    written = activity.where("activity_type = 'Reply' and ticket_id is not null and occurred_at is not null")
    replies = _once(written, ["occurred_at", "ticket_id", "agent_id"])
    state = F.struct(F.col("valid_from").alias("state_since"), "priority", "status")
    states = history.select("ticket_id", F.col("valid_from").alias("occurred_at"), state.alias("state"))
    timeline = replies.unionByName(states, allowMissingColumns=True)
    seen = latest_so_far(timeline, ["ticket_id"], ["occurred_at"], F.col("state"), "current").where("activity_id is not null")
    return seen.select("activity_id", "ticket_id", "agent_id", "occurred_at",
                       "current.priority", "current.status", "current.state_since")


def agent_sessions(activity: DataFrame, pause_minutes: float = 60) -> DataFrame:
    """Spells in which an agent wrote replies and notes without a pause of more than ``pause_minutes``."""
    work = activity.where("agent_id is not null and occurred_at is not null and activity_type in ('Reply', 'Note')")
    work = work.select("agent_id", "occurred_at", "activity_id", "ticket_id").distinct()
    at = F.col("occurred_at")
    after = latest_so_far(work, ["agent_id"], ["occurred_at"], at, "previous", before=True)
    pause = F.unix_micros("occurred_at") - F.unix_micros("previous")
    begins = F.when(F.coalesce(pause > round(pause_minutes * 60_000_000), F.lit(True)), at)
    spells = latest_so_far(after, ["agent_id"], ["occurred_at"], begins, "session_start")
    return spells.groupBy("agent_id", "session_start").agg(
        F.max("occurred_at").alias("session_end"), F.countDistinct("activity_id").alias("activities"),
        F.countDistinct("ticket_id").alias("tickets"))
