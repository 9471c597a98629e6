"""Merging newly landed raw tickets into the processed tickets table by ticket id.

The table keeps two datasets under its root:

* ``state``: the current raw version of every ticket (newest ``loaded_at`` wins,
  see :func:`~deskmetrics.operators.versions.latest_versions`), tickets without a
  customer included, so that an older version arriving late can never replace a
  newer one that dropped its customer. Merge n stores only the tickets that its
  rows name, in ``state/batch_id=<n>``; a ticket's newest batch holds its current
  version. :meth:`CurrentStateTable.compact` folds the batches now and then;
* ``processed/v=<n>``: that state processed, with per-customer figures
  recomputed over the current versions, in parts by customer. Merge n writes only
  the parts of customers whose tickets it changes; of the other parts, the newest
  earlier ones stay in force.

A merge ends with one row in the commit log ``commits``, which lists its parts. What an unfinished merge
has written is ignored and rewritten by the next attempt, and a batch id already
in the log is not applied again, so a stopped and restarted merge applies each
batch once. Merging is also idempotent: merging the same rows twice leaves the
same state.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskmetrics.operators.enrich import enrich_tickets
from deskmetrics.operators.joins import broadcast_if_small, fits_broadcast
from deskmetrics.operators.materialize import computed_once
from deskmetrics.operators.versions import latest_versions
from deskmetrics.sources.schema import (
    PROCESSED_COLUMNS,
    PROCESSED_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    check_raw,
)
from deskmetrics.sources.sinks import CUSTOMER_PARTS, PART, customer_part, write_customer_parts
from deskmetrics.streaming.sinks import BATCH, batch_folder, compact, read_current

# Ids and customers' figures are broadcast up to this many rows of about 100 bytes.
# Beyond it whole tickets are shuffled, description included.
BROADCAST_IDS = 2_000_000
COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("parts", T.ArrayType(T.IntegerType()), False),
])
_STORED = T.StructType([*PROCESSED_SCHEMA.fields, T.StructField("v", T.IntegerType()), T.StructField(PART, T.IntegerType())])


class CurrentStateTable:
    """A versioned processed tickets table that accepts merges of raw rows.

    The more ``customer_parts``, the less a merge rewrites and the more files the table
    has: thousands suit large tables. The number must stay the same for a table's life.
    """

    def __init__(self, spark: SparkSession, root: str,
                 broadcast_ids: int | None = BROADCAST_IDS, customer_parts: int = CUSTOMER_PARTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.broadcast_ids = broadcast_ids
        self.customer_parts = customer_parts

    def _path(self, version: int) -> str:
        return f"{self.root}/processed/v={version}"

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException:
            return None

    def _status(self, batch_id: str | None = None) -> tuple[int | None, bool]:
        """The newest committed version and whether ``batch_id`` was committed, in one pass."""
        commits = self._commits()
        if commits is None:
            return None, False
        seen = F.max(F.when(F.col("batch_id") == F.lit(batch_id), F.lit(True)))
        newest, applied = commits.agg(F.max("version"), seen).first()
        return newest, bool(applied)

    def version(self) -> int | None:
        """The newest committed version, or None before the first merge."""
        return self._status()[0]

    def processed(self, version: int | None = None) -> DataFrame:
        """The processed tickets of a committed version (default newest); empty before any merge."""
        v = self.version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], PROCESSED_SCHEMA)
        written = self._commits().where(F.col("version") <= v).select("version", F.explode("parts").alias("part"))
        newest: dict[int, list[int]] = {}
        for part, version in written.groupBy("part").agg(F.max("version")).collect():
            newest.setdefault(version, []).append(part)
        in_force = reduce(or_, [(F.col("v") == n) & F.col(PART).isin(parts) for n, parts in newest.items()], F.lit(False))
        return self.spark.read.schema(_STORED).parquet(f"{self.root}/processed").where(in_force).select(*PROCESSED_COLUMNS)

    def _newest_batch(self, rows: DataFrame) -> DataFrame:
        """Of stored rows, those of each ticket's newest batch.

        Tickets with several rows are found by their ids alone. There are few of them
        between compactions, so they are broadcast after a size check and the
        tickets are filtered where they are read.
        """
        oldest, newest = rows.agg(F.min(BATCH), F.max(BATCH)).first()
        if oldest == newest:
            return rows
        batches = rows.groupBy("ticket_id").agg(F.min(BATCH).alias("_oldest"), F.max(BATCH).alias("_newest"))
        again = computed_once(batches.where("_newest > _oldest").select("ticket_id", "_newest"))
        return (rows.join(broadcast_if_small(again, self.broadcast_ids), "ticket_id", "left")
                .where(F.col("_newest").isNull() | (F.col(BATCH) == F.col("_newest"))).drop("_newest"))

    def _latest(self, rows: DataFrame, repeated: DataFrame) -> DataFrame:
        """The current versions among ``rows``, where only tickets in ``repeated`` have several rows.

        The others need no comparing, so they stay in the tasks that read them.
        """
        if not fits_broadcast(repeated, self.broadcast_ids):
            return latest_versions(rows)
        ids = F.broadcast(repeated.select(F.col("ticket_id").alias("_repeated")))
        same = F.col("ticket_id").eqNullSafe(F.col("_repeated"))
        return rows.join(ids, same, "left_anti").unionByName(latest_versions(rows.join(ids, same, "left_semi")))

    def state(self, version: int) -> DataFrame:
        """The current raw version of every ticket as of a merge."""
        return read_current(self.spark, f"{self.root}/state", RAW_SCHEMA, self._newest_batch, version).select(*RAW_COLUMNS)

    def _stored(self, batch_path: str) -> DataFrame:
        return self.spark.read.schema(RAW_SCHEMA).parquet(batch_path).select(*RAW_COLUMNS)

    def compact(self) -> int | None:
        """Fold the state's batches into one, so later merges read fewer files."""
        return compact(self.spark, f"{self.root}/state", RAW_SCHEMA, self._newest_batch)

    def merge(self, new_rows: DataFrame, batch_id: str) -> int:
        """Merge raw rows as batch ``batch_id``; returns the committed version."""
        current, applied = self._status(batch_id)
        if applied:
            return current
        incoming = check_raw(new_rows)
        target = 0 if current is None else current + 1
        batch_path = batch_folder(f"{self.root}/state", target)
        named = incoming.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_rows"))
        if current is None:
            repeated = computed_once(named.where("_rows > 1").select("ticket_id"))
            self._latest(incoming, repeated).write.mode("overwrite").parquet(batch_path)
            tickets, changed = self._stored(batch_path), list(range(self.customer_parts))
        else:
            stored, named = self.state(current), computed_once(named)
            touched = computed_once(stored.select("ticket_id").join(broadcast_if_small(named, self.broadcast_ids), "ticket_id", "left_semi"))
            ids = broadcast_if_small(touched, self.broadcast_ids)
            known = computed_once(stored.join(ids, "ticket_id", "left_semi"))
            repeated = named.where("_rows > 1").select("ticket_id").unionByName(touched)
            self._latest(known.unionByName(incoming), repeated).write.mode("overwrite").parquet(batch_path)
            tickets = stored.join(ids, "ticket_id", "left_anti").unionByName(self._stored(batch_path))
            customers = known.select("customer_id").unionByName(incoming.select("customer_id")).where("customer_id is not null")
            changed = [r[0] for r in customers.select(customer_part(self.customer_parts)).distinct().collect()]
        concerned = tickets.where(customer_part(self.customer_parts).isin(changed))
        processed = enrich_tickets(concerned, broadcast_rows=self.broadcast_ids)
        write_customer_parts(processed, self._path(target), self.customer_parts)
        self.spark.createDataFrame([(target, batch_id, changed)], COMMIT_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return target


def build_then_merge(spark: SparkSession, raw: DataFrame, cut_micros: int | None,
                     root: str) -> DataFrame:
    """Build the table from rows landed at or before ``cut_micros``, merge the rest.

    Returns the processed tickets of the final version; the result does not
    depend on the cut.
    """
    table = CurrentStateTable(spark, root)
    landed = F.unix_micros("loaded_at")
    if cut_micros is None:
        version = table.merge(raw, "all")
    else:
        table.merge(raw.where(landed <= F.lit(int(cut_micros))), f"upto-{cut_micros}")
        version = table.merge(raw.where(landed > F.lit(int(cut_micros))), f"after-{cut_micros}")
    return table.processed(version)
