"""Ordered results: positions over a total order and top-k.

:func:`with_position` numbers every row of a DataFrame without moving it
through one task: rows are range-partitioned and sorted, each partition's row
count is taken (one row per partition, so its size is bounded by the partition
count), and a running sum of those counts gives each partition its offset.

:func:`top_k` keeps the first ``k`` rows with a partial top-k in every task
followed by one merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.operators.materialize import computed_once

_PART = "__part"
_ROW = "__row"
_OFFSET = "__offset"


def asc_last(name: str) -> Column:
    """Ascending with NULLs last."""
    return F.col(name).asc_nulls_last()


def desc_last(name: str) -> Column:
    """Descending with NULLs last."""
    return F.col(name).desc_nulls_last()


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The position column comes first. Without ``partitions`` the range exchange
    uses the session's shuffle partitions and adaptive execution may merge
    neighbouring ranges, which keeps them in order. Without a shared folder the
    tagged rows are cached instead of stored; a lost cache block is recomputed
    from the same range shuffle, whose bounds are fixed once, so the numbering
    stays consistent.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = computed_once(ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    ))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the row's index inside the partition in its lower 33 bits.
    index = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("bigint"), 33)
    position = (F.col(_OFFSET) + index + F.lit(1)).cast("int")
    return (tagged.join(F.broadcast(offsets), _PART, "inner")
            .select(position.alias(name), *[F.col(c) for c in df.columns]))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows under ``order`` (a total order), numbered from 1."""
    if k < 0:
        raise ValueError("k must be at least 0")
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so one ordered window over them is bounded.
    position = F.row_number().over(Window.orderBy(*order)).cast("int")
    return limited.select(position.alias(name), *[F.col(c) for c in df.columns])


def categories_ascending(counts: DataFrame) -> DataFrame:
    """Category counts sorted smallest first, ties by category with NULL last."""
    return counts.orderBy(F.col("count").asc(), asc_last("issue_category"))


def counts_descending(counts: DataFrame, key: str) -> DataFrame:
    """Group counts sorted largest first, ties by ``key`` with NULL last."""
    return counts.orderBy(desc_last("count"), asc_last(key))


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows sorted by ``key`` in code-point order, NULL last."""
    return df.orderBy(asc_last(key))
