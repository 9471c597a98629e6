"""Sinks for streaming results that survive restarts without double counting.

:class:`BatchFolderSink` is a ``foreachBatch`` function: micro-batch ``n`` is
written to its own folder ``batch_id=n``, replacing whatever a failed earlier
attempt of the same batch left there. Structured Streaming replays a batch with
exactly the same input after a failure, so each batch is stored once.

Two ways of reading such a folder back:

* :func:`read_latest_per_key` keeps, per key, the row of the newest batch. It
  suits update-mode aggregations, whose every output row is the complete
  current value of its key.
* Reading all batches gives every row ever written, for append-style results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def batch_folder(path: str, batch_id: int) -> str:
    """Where a sink at ``path`` keeps one batch."""
    return f"{path}/{BATCH}={int(batch_id)}"


class BatchFolderSink:
    """``foreachBatch`` function writing each micro-batch under ``path/batch_id=<n>``.

    ``transform`` may reshape the micro-batch first (for example keep one row per
    key of it); it must be deterministic.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch if self.transform is None else self.transform(batch)
        rows.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of every stored batch, with its ``batch_id``; empty before the first."""
    full = _with_batch(schema)
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH, T.LongType(), False)])


_COMMITS = T.StructType([T.StructField("upto", T.LongType(), False)])


def _compacted_upto(spark: SparkSession, path: str, through: int | None = None) -> int | None:
    """The last batch of the newest compacted state, or of the newest one up to batch ``through``."""
    known = F.lit(True) if through is None else F.col("upto") <= through
    try:
        return spark.read.schema(_COMMITS).parquet(f"{path}/_compacted/commits") \
            .where(known).agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def read_current(spark: SparkSession, path: str, schema: T.StructType,
                 resolve: Callable[[DataFrame], DataFrame],
                 through: int | None = None) -> DataFrame:
    """The current content of a batch folder sink, as ``resolve`` defines it.

    ``resolve`` maps stored rows (with ``batch_id``) to current rows (with
    ``batch_id``). When the sink was compacted, the rows read are the newest
    compacted state plus the batches after it; the partition filter on
    ``batch_id`` keeps older batch folders from being read. ``through`` gives the
    content as of that batch.
    """
    rows = read_batches(spark, path, schema)
    if through is not None:
        rows = rows.where(F.col(BATCH) <= F.lit(through))
    upto = _compacted_upto(spark, path, through)
    if upto is not None:
        base = spark.read.schema(_with_batch(schema)).parquet(f"{path}/_compacted/upto={upto}")
        rows = base.unionByName(rows.where(F.col(BATCH) > F.lit(upto)))
    return resolve(rows)


def compact(spark: SparkSession, path: str, schema: T.StructType,
            resolve: Callable[[DataFrame], DataFrame]) -> int | None:
    """Store the current content of all complete batches; returns the last one's id, or None.

    Only batches that a later one follows are known to be complete: the newest may
    still be being written by a running stream. Later reads start from the stored
    state, so their cost follows the size of the current content and the batches
    since, not the whole history. The state is written before its commit row, so
    a compaction stopped part-way is never read; running it again rewrites it.
    """
    ids = read_batches(spark, path, schema).select(BATCH).distinct()
    upto = ids.where(F.col(BATCH) < ids.agg(F.max(BATCH)).scalar()).agg(F.max(BATCH)).first()[0]
    if upto is None or upto == _compacted_upto(spark, path):
        return upto
    current = read_current(spark, path, schema, resolve, through=upto)
    current.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")
    spark.createDataFrame([(int(upto),)], _COMMITS).coalesce(1) \
        .write.mode("append").parquet(f"{path}/_compacted/commits")
    return int(upto)


def newest_per_key(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver keeping, per key, the row of the newest batch (the whole newest batch without keys)."""
    def resolve(rows: DataFrame) -> DataFrame:
        if not keys:
            return rows.where(F.col(BATCH) == rows.agg(F.max(BATCH)).scalar())
        values = [c for c in rows.columns if c not in keys]
        latest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("latest"))
        return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])
    return resolve


def read_latest_per_key(spark: SparkSession, path: str, schema: T.StructType,
                        keys: list[str]) -> DataFrame:
    """Per key, the row from the newest batch that wrote the key.

    Keys are compared as grouping keys, so NULL is a key of its own. Without
    keys the whole newest batch is the result.
    """
    current = read_current(spark, path, schema, newest_per_key(keys))
    return current.select(*[f.name for f in schema.fields])
