"""Mixing sources to target weights by thresholds on a hash.

Every document draws a fixed pseudo-random number from its content. A source
takes all of its documents a whole number of times and, for the fraction that
is left of its target, once more those whose draw lies below a threshold. The
threshold comes from histograms: sizes are summed per source and hash bucket,
the bucket in which the running sum reaches the budget is found, and only that
bucket is divided again. Nothing is sorted and no document moves; a histogram
has at most ``2 ** LEVEL_BITS`` rows per source, whatever the source's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once

LEVEL_BITS = 12
LEVELS = 4
DRAW_BITS = LEVEL_BITS * LEVELS


def draw(*columns: Column) -> Column:
    """A document's fixed draw: a hash of ``columns`` with ``DRAW_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - DRAW_BITS)


def target_sizes(totals: DataFrame, share: float, most: float, weights: Sequence[float]) -> DataFrame:
    """Targets of sources from their total sizes.

    ``totals`` has one row per source (``source``, ``source_size``). The targets
    sum to ``share`` of all sizes and are proportional to the weights, which
    repeat in code-point order of the sources, null last. A target stops at
    ``most`` times its source's size and the others share the excess by weight.
    That is a common level under which every source is filled: with the sources
    ordered by the level at which they are full, it is the largest of the levels
    that result when the ones before are taken as full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    weighed = totals.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
    by_full = Window.orderBy((F.col("_cap") / F.col("_weight")), F.col("source").asc_nulls_last())
    before = by_full.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = ((budget - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(by_full.rowsBetween(0, Window.unboundedFollowing)))
    return (weighed.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("_cap"), F.col("_weight") * F.col("_level")).alias("target")))


def mix_thresholds(sized: DataFrame, share: float = 1.5, most: float = 2.0,
                   weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """How often each source's documents are taken.

    ``sized`` has a row per document with ``source``, ``size`` and ``draw`` and is
    read once per level, so it should be a stored, narrow table. Returns a row per
    source: ``source_size``, ``target``, ``whole`` (times that every document is
    taken) and ``below`` (documents whose draw is smaller are taken once more).
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = target_sizes(totals, share, most, weights)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = computed_once(targets.withColumn("whole", whole.cast("int")).select(
        "source", "source_size", "target", "whole",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("bigint").alias("_prefix")))
    for level in range(1, LEVELS + 1):
        plan = computed_once(_narrowed(sized, plan, DRAW_BITS - level * LEVEL_BITS))
    # The last bucket holds next to nothing; it is taken when that brings the sum nearer.
    below = F.col("_prefix") + (F.col("_left") * 2 > F.col("_bucket")).cast("int")
    more = F.col("target") > F.col("whole") * F.col("source_size")
    return plan.select("source", "source_size", "target", "whole", F.when(more, below).otherwise(0).alias("below"))


def _narrowed(sized: DataFrame, plan: DataFrame, shift: int) -> DataFrame:
    """``plan`` with each source's boundary bucket divided once more.

    ``_prefix`` is the boundary bucket's number, ``_left`` the budget that the
    buckets before it leave, ``_bucket`` its size. A budget that all buckets
    together don't reach ends in the last one.
    """
    bucket = F.shiftright("draw", shift)
    known = plan.select(F.col("source").alias("_source"), F.col("_prefix").alias("_in"))
    inside = sized.join(broadcast_if_small(known),
                        F.col("source").eqNullSafe(F.col("_source"))
                        & (F.shiftright(bucket, LEVEL_BITS) == F.col("_in")))
    counted = inside.groupBy("source", bucket.alias("_next")).agg(F.sum("size").alias("_size"))
    upto = Window.partitionBy("source").orderBy("_next").rowsBetween(Window.unboundedPreceding, 0)
    summed = (counted.withColumn("_sum", F.sum("_size").over(upto)).withColumnRenamed("source", "_source")
              .join(broadcast_if_small(plan.select(F.col("source").alias("_of"), F.col("_left").alias("_budget"))),
                    F.col("_source").eqNullSafe(F.col("_of"))))
    reached = F.col("_sum") > F.col("_budget")
    edge = F.struct("_next", "_size", F.col("_sum").alias("_upto"))
    edges = summed.groupBy("_source").agg(F.coalesce(F.min(F.when(reached, edge)), F.max(edge)).alias("_edge"))
    return (plan.drop("_bucket").join(edges, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target", "whole",
                    (F.col("_left") - F.coalesce(F.col("_edge._upto") - F.col("_edge._size"), F.lit(0))).alias("_left"),
                    F.coalesce("_edge._next", F.shiftleft("_prefix", LEVEL_BITS)).alias("_prefix"),
                    F.coalesce("_edge._size", F.lit(0)).alias("_bucket")))


def mixed(docs: DataFrame, thresholds: DataFrame, drawn: Column) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, the times a document is taken.

    ``drawn`` is the draw that the thresholds were found with. Documents with the
    same draw and source share their fate, so repeated rows are taken together;
    a null source is a source of its own. No row is dropped: ``copies`` may be 0.
    Columns of ``docs`` named like the added ones are replaced.
    """
    added = thresholds.select(F.col("source").alias("_of"), F.col("source_size").alias("_total"),
                              F.col("target").alias("_target"), "whole", "below")
    joined = (docs.withColumn("_drawn", drawn)
              .join(broadcast_if_small(added), F.col("source").eqNullSafe(F.col("_of")), "left"))
    copies = F.col("whole") + (F.col("_drawn") < F.col("below")).cast("int")
    return (joined.withColumns({"source_size": F.col("_total"), "target": F.col("_target"), "copies": copies})
            .drop("_drawn", "_of", "_total", "_target", "whole", "below"))


def mixture(docs: DataFrame, size: Column, share: float = 1.5, most: float = 2.0,
            weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """The mixed corpus itself: every document of ``docs`` as many times as it is taken.

    ``size`` is a document's size in ``docs``. All columns are returned as they are.
    """
    drawn = draw(F.col("doc_id"), F.col("text"))
    sized = computed_once(docs.select("source", size.alias("size"), drawn.alias("draw")))
    below = mix_thresholds(sized, share, most, weights)
    taken = mixed(docs.select(F.struct("*").alias("_doc"), "source", drawn.alias("_draw")), below, F.col("_draw"))
    return taken.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")
