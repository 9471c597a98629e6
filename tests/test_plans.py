"""Physical plans: no Python in the hot path, pushed-down filters, pruned scans, checked broadcasts."""

import contextlib
import io

import pytest

from deskmetrics.operators import enrich, rollups
from deskmetrics.plans import etl, queries
from deskmetrics.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")

LAZY = ["scan_tickets", "enrich_tickets", "customer_metrics", "daily_metrics", "category_metrics",
        "ticket_count", "category_counts", "priority_counts", "priority_share", "sla_counts",
        "sla_pivot", "hourly_counts", "weekday_counts", "weekday_hour_counts", "headline_kpis",
        "resolution_by_priority", "resolution_by_priority_all", "breach_by_priority",
        "breach_kinds_by_priority", "category_satisfaction", "distinct_priorities",
        "top_categories", "category_priority_breaches", "daily_priority_breaches",
        "customer_daily_metrics", "satisfaction_by_sla_status", "customer_breach_top",
        "resolution_whole_hours", "whole_hours_by_priority", "preview_tickets", "raw_profile",
        "resolved_tickets", "rated_tickets", "breached_tickets", "filter_priorities",
        "filtered_report", "latest_ticket_versions", "distinct_raw_tickets",
        "duplicate_ticket_ids", "unknown_customer_tickets", "customer_report",
        "sla_status_with_policy", "sampled_breach_by_priority", "approx_resolution_quantiles",
        "approx_daily_customers", "category_counts_ranked", "sla_counts_ordered",
        "plan_breach_rates", "region_breach_rates", "landing_delays", "open_ticket_backlog",
        "typed_tickets", "resolution_hours", "creation_hour", "creation_weekday", "sla_status",
        "attach_customer_metrics", "ticket_detail", "avg_resolution", "breach_rate",
        "avg_satisfaction", "categories_ascending", "counts_descending", "order_by_key",
        "reopened_tickets"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(queries, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_priority_filter_reaches_the_scan(spark, sf001):
    text = plan(queries.filter_priorities(spark, sf001))
    assert "In(priority, [Critical,High])" in text


def test_rollups_read_only_their_columns(spark, sf001):
    text = plan(queries.category_counts(spark, sf001))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("description" not in s and "loaded_at" not in s for s in schema)


def test_small_customer_table_is_broadcast(spark, sf001):
    text = plan(queries.enrich_tickets(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_large_customer_table_is_shuffle_joined(spark, sf001):
    # Beyond the row bound no hint is given; with the planner's own size limit
    # off as well, as for very large inputs, the join is a shuffle join.
    raw = tables.raw_tickets(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(enrich.enrich_tickets(raw, broadcast_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_rollups_skip_the_customer_join(spark, sf001):
    text = plan(rollups.daily_metrics(enrich.judged_tickets(tables.raw_tickets(spark, sf001))))
    assert "Join" not in text


def test_analysis_report_scans_processed_tickets_once(spark, sf001, tmp_path):
    processed = etl.run_etl(spark, f"{sf001}/support_tickets.parquet", str(tmp_path / "out"))
    assert processed.count() > 0
    text = plan(etl.run_analysis(spark, str(tmp_path / "out" / "processed_tickets")))
    # The one scan of the tickets computed the stored base roll-up; every section reads that.
    locations = [line for line in text.splitlines() if line.startswith("Location")]
    assert locations and not any("processed_tickets" in line for line in locations)
