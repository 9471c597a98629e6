"""deskmetrics: service-desk ticket analytics on Apache Spark.

Reads raw support tickets from Parquet, derives resolution times and SLA
verdicts, rolls them up by customer, day, category, priority and hour, and
returns headline figures, reports and data-quality tables as lazy DataFrames.
Batch, incremental and streaming jobs share the same column rules.
"""

from deskmetrics.operators.enrich import customer_metrics, enrich_tickets, judged_tickets
from deskmetrics.plans.etl import run_analysis, run_etl
from deskmetrics.sources.tables import scan_processed, scan_raw, scan_tickets

__all__ = [
    "customer_metrics",
    "enrich_tickets",
    "judged_tickets",
    "run_analysis",
    "run_etl",
    "scan_processed",
    "scan_raw",
    "scan_tickets",
]
