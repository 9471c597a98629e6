"""Join helpers that decide on broadcasting from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A one-row-per-key side is broadcast only when it holds at most this many rows.
# At a few dozen bytes per row this keeps every broadcast well under 100 MB.
DEFAULT_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int | None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count sends one number per task, so it suits a side of any size; the
    side should be stored, as counting computes it. ``None`` disables the check and
    the decision is left to the planner and adaptive execution, which use their
    own measured sizes.
    """
    return max_rows is not None and df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its checked size allows, else return it unchanged.

    Beyond the bound the join stays a shuffle join, where adaptive execution
    splits skewed partitions of the other side.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
