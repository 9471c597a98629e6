"""Rerunnable ETL over raw tickets that land in batches.

Each run processes only the raw files that landed since the previous run. It
is a Structured Streaming query with the available-now trigger over the
landing folder: the query's checkpoint records which files were processed. For
each micro-batch it stores, under ``_state/<part>/batch_id=<n>`` and replacing
any partial attempt of the same batch:

* ``tickets``: the judged rows (the per-ticket columns never change once
  computed);
* ``parts``: mergeable counts and sums of the batch per customer, per creation
  day and per category, computed in one grouping-sets aggregation and told
  apart by their grouping id.

After the query catches up, the run publishes the three ETL outputs. The
per-customer, daily and category figures come from summing the stored parts,
which are far smaller than the tickets. Processed tickets are stored in parts by
customer; only the parts of customers with new tickets are joined to their figures
and written again.

A run stopped at any point and started again resumes from the checkpoint; no
landed row is processed twice or skipped, and the published outputs always
equal a full ETL over every row landed so far.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.operators import rollups
from deskmetrics.operators.enrich import JUDGED_COLUMNS, attach_customer_metrics, judged_tickets
from deskmetrics.operators.joins import DEFAULT_BROADCAST_ROWS
from deskmetrics.sources.schema import PROCESSED_SCHEMA, RAW_SCHEMA, conform
from deskmetrics.sources.sinks import (
    CATEGORY,
    CUSTOMER_PARTS,
    DAILY,
    PROCESSED,
    customer_part,
    output_path,
    write_customer_parts,
    write_parquet,
)
from deskmetrics.streaming.sinks import (
    BATCH,
    BatchFolderSink,
    batch_folder,
    compact,
    read_batches,
    read_current,
)
from deskmetrics.streaming.source import ticket_stream


# Partial sums kept per batch: the key of each and its grouping id among
# (customer_id, date, issue_category), where a set bit marks a column left out.
PART_KEYS = ("customer_id", "date", "issue_category")
PARTS = {"customers": ("customer_id", 0b011), "daily": ("date", 0b101),
         "category": ("issue_category", 0b110)}
_PUBLISHED = "upto bigint"


class IncrementalEtl:
    """The ETL for raw tickets landing under ``landing_path``, output under ``output_root``.

    Large tables need more ``customer_parts``; the number must stay the same for an output's life.
    """

    def __init__(self, spark: SparkSession, landing_path: str, output_root: str,
                 max_files_per_trigger: int | None = None,
                 broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
                 customer_parts: int = CUSTOMER_PARTS):
        self.spark = spark
        self.landing_path = landing_path
        self.root = output_root.rstrip("/")
        self.max_files_per_trigger = max_files_per_trigger
        self.broadcast_rows = broadcast_rows
        self.customer_parts = customer_parts

    @property
    def state_path(self) -> str:
        return f"{self.root}/_state/tickets"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_state/checkpoint"

    @property
    def parts_path(self) -> str:
        return f"{self.root}/_state/parts"

    @staticmethod
    def _parts(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("date", rollups.day_label())
        sets = [[key] for key, _ in PARTS.values()]
        return keyed.groupingSets(sets, *PART_KEYS).agg(
            F.grouping_id().alias("gid"), *rollups.partial_measures())

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        BatchFolderSink(self.state_path)(batch, batch_id)
        stored = self.spark.read.schema(batch.schema).parquet(batch_folder(self.state_path, batch_id))
        BatchFolderSink(self.parts_path)(self._parts(stored), batch_id)

    def catch_up(self) -> None:
        """Judge and store every raw row landed since the last run, with its partial sums."""
        stream = ticket_stream(self.spark, self.landing_path, self.max_files_per_trigger)
        query = (judged_tickets(stream).writeStream
                 .foreachBatch(self._store_batch)
                 .option("checkpointLocation", self.checkpoint)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def judged(self) -> DataFrame:
        """Every stored judged row."""
        schema = judged_tickets(self.spark.createDataFrame([], RAW_SCHEMA)).schema
        return read_batches(self.spark, self.state_path, schema).drop(BATCH).select(*JUDGED_COLUMNS)

    def _parts_schema(self):
        return self._parts(judged_tickets(self.spark.createDataFrame([], RAW_SCHEMA))).schema

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        """Partial sums added up per part and key; keeps the newest batch id."""
        measures = [c for c in rows.columns if c not in (*PART_KEYS, "gid", BATCH)]
        return rows.groupBy("gid", *PART_KEYS).agg(
            *[F.sum(c).alias(c) for c in measures], F.max(BATCH).alias(BATCH))

    def stored_parts(self) -> DataFrame:
        """Every stored partial sum: the compacted base and the batches after it."""
        return read_current(self.spark, self.parts_path, self._parts_schema(), lambda rows: rows)

    @staticmethod
    def merged(parts: DataFrame, name: str) -> DataFrame:
        """The four ticket measures per key of part ``name``, summed over ``parts``."""
        key, gid = PARTS[name]
        return (parts.where(F.col("gid") == F.lit(gid))
                .groupBy(key).agg(*rollups.merged_measures()))

    def compact(self) -> int | None:
        """Fold the stored partial sums into one base, so later runs add up fewer rows."""
        return compact(self.spark, self.parts_path, self._parts_schema(), self._summed)

    @property
    def _published_path(self) -> str:
        return f"{self.root}/_state/published"

    def _published(self) -> int:
        """The last batch whose tickets the outputs have for certain, -1 before the first."""
        try:
            return self.spark.read.schema(_PUBLISHED).parquet(self._published_path).agg(F.max("upto")).first()[0]
        except AnalysisException:
            return -1

    def publish(self) -> DataFrame:
        """Write processed tickets, then the daily and category roll-ups; return the processed tickets."""
        parts = self.stored_parts()
        published, last = self._published(), parts.agg(F.max(BATCH)).first()[0]
        fresh = parts.where((F.col("gid") == PARTS["customers"][1]) & (F.col(BATCH) > F.lit(published)))
        changed = [r[0] for r in fresh.select(customer_part(self.customer_parts)).distinct().collect()]
        concerned = customer_part(self.customer_parts).isin(changed)
        customers = self.merged(parts, "customers").where(concerned).select(
            "customer_id", "total_tickets", "avg_satisfaction", "sla_breaches")
        processed = attach_customer_metrics(self.judged().where(concerned), customers, self.broadcast_rows)
        processed_path = output_path(self.root, PROCESSED)
        write_customer_parts(processed, processed_path, self.customer_parts, keep_others=True)
        write_parquet(self.merged(parts, "daily"), output_path(self.root, DAILY))
        write_parquet(self.merged(parts, "category"), output_path(self.root, CATEGORY))
        if last is not None and last > published:
            self.spark.createDataFrame([(last,)], _PUBLISHED).coalesce(1).write.mode("append").parquet(self._published_path)
        return conform(self.spark.read.schema(PROCESSED_SCHEMA).parquet(processed_path), PROCESSED_SCHEMA)

    def run(self) -> DataFrame:
        """One run: catch up with the landing folder, then publish the outputs."""
        self.catch_up()
        return self.publish()
