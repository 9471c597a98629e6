"""Accounts that unknown customer ids were probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once
from deskmetrics.operators.states import clean_customer


def _shortened(text: Column) -> Column:
    """A text and every form of it that lacks one character."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0)
    without = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), without))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two texts differ by a swap of neighbouring characters."""
    size = F.char_length(a)
    places = F.filter(F.sequence(F.lit(0), size), lambda i: (i > 0) & (i < size))

    def swap(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)),
                        F.substring(a, i, F.lit(1)), F.substring(a, i + 2, size)) == b

    return F.exists(places, swap)


def customer_id_suggestions(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts whose id is the same as an unknown one but for case, outer blanks and at most one edit.

    An edit inserts, deletes or replaces a character or swaps two neighbours. Two ids
    within one edit share a form that lacks at most one character, so only ids that
    share such a form are compared.
    """
    listed = accounts.select("customer_id").where("customer_id is not null").distinct()
    ids = raw.select("customer_id").where("customer_id is not null").distinct()
    unknown = computed_once(ids.join(listed, "customer_id", "left_anti"))
    tickets = (raw.join(broadcast_if_small(unknown), "customer_id", "left_semi").select("customer_id", "ticket_id").distinct()
               .groupBy("customer_id").agg(F.count("ticket_id").alias("tickets")))
    meant = unknown.select("customer_id", clean_customer("customer_id").alias("id"))
    known = listed.select(F.col("customer_id").alias("suggested_customer_id"), clean_customer("customer_id").alias("account"))
    pairs = (meant.withColumn("form", F.explode(_shortened(F.col("id"))))
             .join(known.withColumn("form", F.explode(_shortened(F.col("account")))), "form").drop("form").distinct())
    near = (F.levenshtein("id", "account") <= 1) | _swapped(F.col("id"), F.col("account"))
    edits = F.when(F.col("id") == F.col("account"), 0).when(near, 1)
    mine = Window.partitionBy("customer_id")
    best = (pairs.withColumn("edits", edits).where("edits is not null")
            .withColumn("least", F.min("edits").over(mine)).where("edits = least or least = 1"))
    return (best.withColumn("choices", F.count(F.lit(1)).over(mine)).join(tickets, "customer_id")
            .select("customer_id", "suggested_customer_id", "edits", "choices", "tickets"))
