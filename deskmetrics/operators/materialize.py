"""Computing an intermediate result once when several parts of a plan read it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from deskmetrics.sources.scratch import shared_root


def shared_folder(df: DataFrame) -> str | None:
    """The session's shared folder for intermediate tables, or None when none is set."""
    try:
        return shared_root(df.sparkSession)
    except RuntimeError:
        return None


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now, stored, and read back by every later use.

    The rows are written as a Parquet table in a new folder under the
    session's shared folder (``spark.checkpoint.dir``), which cuts the lineage,
    survives the loss of executors and gives every reader the very same rows.
    Without a shared folder the rows are cached instead; a lost cache block is
    then recomputed, which is safe for results whose content, not order or
    partitioning, matters.
    """
    root = shared_folder(df)
    if root is None:
        return df.persist()
    path = f"{root}/deskmetrics/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
