"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.materialize import computed_once


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach.

    ``links`` has the bigint columns ``a`` and ``b``, one row per link in either
    direction; rows with a null end are ignored. Returns ``node`` and ``component``.
    Each pass lets nodes take the smallest label among their neighbours, then the
    label of that label, so long chains shrink by half; passes end when nothing
    changes. Minima are combined in every task before they are shuffled, which
    keeps nodes with very many links harmless. Each pass is stored in the shared
    folder, so a lost executor costs one pass at most.
    """
    ways = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    ways = computed_once(ways.where("a is not null and b is not null and a <> b").distinct())
    labels = computed_once(ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                           .select("node", F.least("node", "least").alias("component")))
    while True:
        heard = (ways.join(labels, ways["b"] == labels["node"])
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        lower = (labels.join(heard, "node")
                 .select("node", F.col("component").alias("before"), F.least("component", "heard").alias("component")))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        after = computed_once(lower.join(further, "component")
                              .select("node", "before", F.least("component", "beyond").alias("component")))
        labels = after.select("node", "component")
        if after.where("component < before").isEmpty():
            return labels
