"""The batch ETL and analysis entry points.

``run_etl`` reads raw tickets, processes them and writes three Parquet
datasets under an output root, in this order: ``processed_tickets``,
``daily_metrics`` and ``category_metrics``. The roll-ups read the written
processed tickets back instead of recomputing the customer join, so the raw
tickets are processed exactly once per run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.operators import quality
from deskmetrics.operators.enrich import enrich_tickets
from deskmetrics.operators.joins import DEFAULT_BROADCAST_ROWS
from deskmetrics.operators.rollups import category_metrics, daily_metrics
from deskmetrics.plans.reports import analysis_report
from deskmetrics.sources.sinks import CATEGORY, DAILY, PROCESSED, output_path, write_parquet
from deskmetrics.sources.tables import scan_processed, scan_tickets


def write_outputs(processed: DataFrame, output_root: str) -> DataFrame:
    """Write processed tickets, then the daily and category roll-ups of the written rows.

    Returns the written processed tickets, read back.
    """
    spark = processed.sparkSession
    processed_path = output_path(output_root, PROCESSED)
    write_parquet(processed, processed_path)
    stored = scan_processed(spark, processed_path)
    write_parquet(daily_metrics(stored), output_path(output_root, DAILY))
    write_parquet(category_metrics(stored), output_path(output_root, CATEGORY))
    return stored


def run_etl(spark: SparkSession, input_path: str, output_root: str,
            policy: Mapping[str, int] | None = None,
            broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Read raw tickets at ``input_path``, process them and write the three outputs.

    The input schema is checked on entry. Earlier outputs under ``output_root``
    are replaced, so a rerun repairs a run that stopped part-way. Returns the
    processed tickets as written.
    """
    raw = scan_tickets(spark, input_path)
    processed = enrich_tickets(raw, policy=policy, broadcast_rows=broadcast_rows)
    return write_outputs(processed, output_root)


def run_analysis(spark: SparkSession, processed_path: str, top: int = 5) -> DataFrame:
    """Read a processed tickets dataset and return the stacked analysis report."""
    return analysis_report(scan_processed(spark, processed_path), top=top)


def write_quarantine(raw: DataFrame, root: str) -> DataFrame:
    """Write flagged raw rows to ``root/rows`` and their number per rule to ``root/counts``.

    Returns the flagged rows, read back; the counts are taken from what was written.
    """
    spark = raw.sparkSession
    write_parquet(quality.ticket_anomalies(raw), f"{root}/rows")
    flagged = spark.read.parquet(f"{root}/rows")
    write_parquet(quality.anomaly_counts(flagged), f"{root}/counts")
    return flagged
