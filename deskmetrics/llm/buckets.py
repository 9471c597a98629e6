"""Dividing crowded buckets so that every pair of their rows still meets somewhere, and broadcasting lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.operators.joins import broadcast_if_small
from deskmetrics.operators.materialize import computed_once

# Lists with at most this many numbers in total may be broadcast.
BROADCAST_NUMBERS = 4_000_000


def broadcast_if_short(lists: DataFrame, column: str) -> DataFrame:
    """Stored rows with a list each, marked for broadcast if the lists are short in total."""
    total = lists.agg(F.sum(F.size(column))).first()[0] or 0
    return F.broadcast(lists) if total <= BROADCAST_NUMBERS else lists


def in_tiles(rows: DataFrame, bucket: str, spread: Column, tile_rows: int) -> DataFrame:
    """``rows`` with a new ``bucket`` of about ``2 * tile_rows`` rows at most.

    A crowded bucket is divided into tiles by the hash ``spread``, and each pair of
    tiles becomes a bucket, so its rows are repeated once per tile. Other buckets
    stay as they are. ``bucket`` is a bigint column.
    """
    sizes = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_rows"))
    crowded = computed_once(sizes.where(F.col("_rows") > tile_rows)
                            .select(F.col(bucket).alias("_crowded"), F.ceil(F.col("_rows") / tile_rows).alias("_tiles")))
    split = (rows.join(broadcast_if_small(crowded), F.col(bucket) == F.col("_crowded"), "left")
             .withColumn("_tile", F.pmod(spread, F.coalesce("_tiles", F.lit(1)))))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("_tiles", F.lit(1)) - 1))
    pair = F.xxhash64(bucket, F.least("_tile", "_other"), F.greatest("_tile", "_other"))
    return (split.withColumn("_other", others)
            .withColumn(bucket, F.when(F.col("_tiles").isNull(), F.col(bucket)).otherwise(pair))
            .drop("_crowded", "_tiles", "_tile", "_other"))
