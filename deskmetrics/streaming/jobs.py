"""Streaming jobs over raw tickets landing as Parquet files.

Every job reads the landing folder with :func:`~deskmetrics.streaming.source.ticket_stream`,
judges each arriving row by the same column rules as the batch processing, and
keeps a sink whose content, once every landed row is processed, equals the
batch query over the whole table. Progress lives in the job's checkpoint
folder, so a stopped job restarts where it left off.

* Roll-ups (daily, per priority, per hour, per customer, headline figures) are
  stateful streaming aggregations in update mode: the state store keeps the
  running counts and sums, and each micro-batch's changed groups go to a
  :class:`~deskmetrics.streaming.sinks.BatchFolderSink`. Readers take each
  group's newest row.
* Alerts and hourly windows are appends to Parquet file sinks, which commit
  each micro-batch exactly once.
* Current ticket versions keep each micro-batch's newest version per ticket;
  readers resolve the newest version over all batches (merge on read), so a
  version landing after a newer one never replaces it.
* A compaction job (:func:`compact_rollup`, :func:`compact_latest_versions`)
  stores the current content, so reads cost the current state plus the
  batches since the last compaction rather than the whole history.
* Processed tickets are the judged rows (an append sink), joined at read time
  to their customers' figures over the same rows, so a ticket's per-customer
  figures always cover every ticket of its customer seen so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from deskmetrics.functions import sla
from deskmetrics.operators import enrich, rollups
from deskmetrics.operators.versions import latest_versions
from deskmetrics.sources.schema import RAW_COLUMNS, RAW_SCHEMA
from deskmetrics.streaming.sinks import (
    BATCH,
    BatchFolderSink,
    compact,
    newest_per_key,
    read_current,
    read_latest_per_key,
)
from deskmetrics.streaming.source import ticket_stream

Rollup = Callable[[DataFrame], DataFrame]

# Run every available file, in as many micro-batches as the source allows, then stop.
AVAILABLE_NOW = {"availableNow": True}

ALERT_COLUMNS = ["ticket_id", "customer_id", "priority", "creation_date",
                 "resolution_time_hours", "loaded_at"]


def _judged(stream: DataFrame) -> DataFrame:
    return enrich.judged_tickets(stream, keep=("loaded_at",))


def _output_schema(spark: SparkSession, rollup: Rollup) -> T.StructType:
    """The schema a roll-up produces, found by applying it to an empty table."""
    empty = spark.createDataFrame([], RAW_SCHEMA)
    return rollup(_judged(empty)).schema


def _start(writer, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


# Stateful roll-ups.

ROLLUPS: dict[str, tuple[Rollup, list[str]]] = {
    "daily_metrics": (rollups.daily_metrics, ["date"]),
    "breach_by_priority": (rollups.breach_by_priority, ["priority"]),
    "hourly_counts": (rollups.hourly_counts, ["creation_hour"]),
    "headline_kpis": (rollups.headline_kpis, []),
    "customer_metrics": (enrich.customer_metrics, ["customer_id"]),
}


def start_rollup(spark: SparkSession, name: str, landing_path: str, sink_path: str,
                 checkpoint: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep roll-up ``name`` (a key of ROLLUPS) current as raw tickets land."""
    rollup, _ = ROLLUPS[name]
    rows = _judged(ticket_stream(spark, landing_path, max_files_per_trigger))
    writer = rollup(rows).writeStream.outputMode("update").foreachBatch(BatchFolderSink(sink_path))
    return _start(writer, checkpoint, trigger)


def read_rollup(spark: SparkSession, name: str, sink_path: str) -> DataFrame:
    """The current content of roll-up ``name`` kept by :func:`start_rollup`."""
    rollup, keys = ROLLUPS[name]
    return read_latest_per_key(spark, sink_path, _output_schema(spark, rollup), keys)


def compact_rollup(spark: SparkSession, name: str, sink_path: str) -> int | None:
    """Store roll-up ``name``'s current content so later reads skip older batches."""
    rollup, keys = ROLLUPS[name]
    return compact(spark, sink_path, _output_schema(spark, rollup), newest_per_key(keys))


# Breach alerts.

def start_breach_alerts(spark: SparkSession, landing_path: str, sink_path: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert row for every arriving ticket row whose verdict is a breach."""
    rows = _judged(ticket_stream(spark, landing_path, max_files_per_trigger))
    alerts = rows.where(sla.is_breached()).select(*ALERT_COLUMNS)
    return _start(alerts.writeStream.format("parquet").outputMode("append"),
                  checkpoint, trigger, sink_path)


def read_breach_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(*ALERT_COLUMNS)


# Hourly event-time windows.

def start_windowed_breaches(spark: SparkSession, landing_path: str, sink_path: str,
                            checkpoint: str, lateness: str = "6 hours",
                            window: str = "1 hour", trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tickets and breaches per event-time window of creation, closed after ``lateness``.

    A window is written once the watermark (latest creation time seen minus
    ``lateness``) passes its end; tickets created in an already closed window
    are dropped, and tickets without a creation time belong to no window.
    """
    rows = _judged(ticket_stream(spark, landing_path, max_files_per_trigger))
    counted = (rows.where(F.col("creation_date").isNotNull())
               .withWatermark("creation_date", lateness)
               .groupBy(F.window("creation_date", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("total_tickets"),
                    rollups.breaches().alias("sla_breaches"))
               .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                       "total_tickets", "sla_breaches"))
    return _start(counted.writeStream.format("parquet").outputMode("append"),
                  checkpoint, trigger, sink_path)


def read_windowed_breaches(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.parquet(sink_path).select(
        "window_start", "window_end", "total_tickets", "sla_breaches")


# Current ticket versions.

def start_latest_versions(spark: SparkSession, landing_path: str, sink_path: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each micro-batch's newest version per ticket id."""
    stream = ticket_stream(spark, landing_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(BatchFolderSink(sink_path, latest_versions))
    return _start(writer, checkpoint, trigger)


def _newest_versions(rows: DataFrame) -> DataFrame:
    return latest_versions(rows.select(*RAW_COLUMNS, BATCH))


def read_latest_versions(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current version of every ticket over the stored (and compacted) batches."""
    return read_current(spark, sink_path, RAW_SCHEMA, _newest_versions).select(*RAW_COLUMNS)


def compact_latest_versions(spark: SparkSession, sink_path: str) -> int | None:
    """Store the current versions so later reads skip older batches."""
    return compact(spark, sink_path, RAW_SCHEMA, _newest_versions)


# Processed tickets.

def start_enrichment(spark: SparkSession, landing_path: str, sink_path: str,
                     checkpoint: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving row with a customer, judged."""
    rows = _judged(ticket_stream(spark, landing_path, max_files_per_trigger))
    return _start(rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, sink_path)


def read_enriched(spark: SparkSession, sink_path: str) -> DataFrame:
    """Processed tickets: judged rows joined to their customers' figures.

    The figures come from the same stored rows, so no ticket waits for a second
    stream to catch up.
    """
    rows = spark.read.parquet(sink_path).select(*enrich.JUDGED_COLUMNS)
    return enrich.attach_customer_metrics(rows, enrich.customer_metrics(rows))


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for queries started with the available-now trigger to finish; re-raise failures."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
