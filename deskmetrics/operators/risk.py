"""How likely new tickets are to miss their resolution target."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.operators.enrich import derive
from deskmetrics.operators.materialize import computed_once

# What is known when a ticket is opened, beside the words of its description.
TRAITS = ("priority", "issue_category", "customer_id", "creation_hour", "creation_day")
# Customers and words share so many weights each; the model's size doesn't grow with the tickets.
TRAIT_WEIGHTS = 1 << 14
WORD_WEIGHTS = 1 << 14
# How far, in log-odds, a single trait or word usually moves the risk. Rare ones stay near zero.
USUAL_EFFECT = 0.3
WORDS = r"[\p{L}\p{M}\p{Nd}]+"


def with_target(tickets: DataFrame) -> DataFrame:
    """Tickets that have a creation time and a target, with ``target_end`` and ``breached``.

    ``breached`` is the usual verdict: a ticket that isn't resolved counts as breached.
    """
    known = tickets.where(F.col("creation_date").isNotNull() & sla.target_hours("priority").isNotNull())
    end = F.col("creation_date") + F.make_dt_interval(hours=sla.target_hours("priority"))
    return derive(known).withColumns({"target_end": end, "breached": sla.is_breached()})


def _traits(tickets: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.coalesce("description", F.lit(""))), F.lit(WORDS), 0)
    return tickets.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in TRAITS} | {"words": words})


def _model(n: int) -> Pipeline:
    """Logistic regression whose penalty is a prior belief: ``n`` tickets outweigh it as they become more."""
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(TRAITS), outputCol="hashed_traits", numFeatures=TRAIT_WEIGHTS),
        HashingTF(inputCol="words", outputCol="hashed_words", numFeatures=WORD_WEIGHTS, binary=True),
        VectorAssembler(inputCols=["hashed_traits", "hashed_words"], outputCol="features"),
        LogisticRegression(labelCol="label", regParam=1 / (n * USUAL_EFFECT ** 2), standardization=False, maxIter=15, tol=1e-4),
    ])


def breach_risk(new: DataFrame, earlier: DataFrame, start: Column, as_of: Column) -> DataFrame:
    """The chance of each new ticket to be late: ``ticket_id``, ``risk`` (0 to 1) and ``late``.

    ``earlier`` holds the tickets as they were known at ``start``. The model learns from those
    whose target had passed by then, and sees of any ticket only what is known at its opening.
    ``late`` says what became of a new ticket; it is NULL if its target ends after ``as_of``.
    Tickets without a creation time or a target have no row. With nothing to learn from, every
    risk is 0.5.
    """
    past = _traits(with_target(earlier).where(F.col("target_end") <= start))
    past = computed_once(past.select(*TRAITS, "words", F.col("breached").cast("double").alias("label")))
    asked = with_target(new)
    late = F.when(F.col("target_end") <= as_of, F.col("breached")).alias("late")
    n = past.count()
    if n == 0:
        return asked.select("ticket_id", F.lit(0.5).alias("risk"), late)
    asked = _traits(asked.select("ticket_id", "description", *TRAITS, late))
    risk = vector_to_array("probability")[1].alias("risk")
    return _model(n).fit(past).transform(asked).select("ticket_id", risk, "late")
