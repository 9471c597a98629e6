"""Tickets under one spelling, and every state a ticket has had."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.operators.versions import version_order
from deskmetrics.sources.schema import TICKET_COLUMNS

# Unicode white space, no-break spaces included.
SPACE = r"(?U)\s+"


def one_spelling(column: str, values: tuple[str, ...]) -> Column:
    """The known value that a text equals but for case and white space, else the text as it is."""
    plain = F.lower(F.trim(F.regexp_replace(column, SPACE, " ")))
    known = F.create_map(*[F.lit(part) for value in values for part in (value.lower(), value)])
    return F.coalesce(F.element_at(known, plain), F.col(column))


def clean_customer(column: str) -> Column:
    """A customer id without outer white space and in upper-case letters, as the account list has them."""
    return F.upper(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def standardize_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with categories, priorities, statuses and customers under one spelling.

    Values that are no known one stay as they are. Customer ids lose outer white
    space and get upper-case letters, as the account list has them. Applying this
    to its own output changes nothing.
    """
    return tickets.withColumns({
        "issue_category": one_spelling("issue_category", sla.CATEGORIES),
        "priority": one_spelling("priority", sla.PRIORITIES),
        "status": one_spelling("status", sla.STATUSES),
        "customer_id": clean_customer("customer_id"),
    })


def ticket_history(raw: DataFrame) -> DataFrame:
    """Every state of every ticket with the period in which it was valid.

    Of rows landed at the same instant one counts, as for the current versions; copies
    combine in every task before a ticket's rows meet. A row that changes none of the
    nine ticket columns starts no new state. The last state's ``valid_to`` is NULL.
    """
    counted = (raw.groupBy("ticket_id", "loaded_at").agg(F.min(version_order(raw.columns)).alias("v"))
               .select("ticket_id", "loaded_at", *[F.col(f"v.{c}").alias(c) for c in TICKET_COLUMNS if c != "ticket_id"]))
    by_landing = Window.partitionBy("ticket_id").orderBy("loaded_at")
    state = F.struct(*[c for c in TICKET_COLUMNS if c != "ticket_id"])
    states = counted.withColumn("_same", F.lag(state).over(by_landing).eqNullSafe(state)).where("not _same")
    return states.select(*TICKET_COLUMNS, F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(by_landing).alias("valid_to"))
