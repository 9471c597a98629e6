"""Composite reports: the analysis report, the dashboard report and the raw profile.

Each report stacks several small tables into one long table of
(section, key, measure, value) rows. Rather than scanning the tickets once per
section, every report first rolls the tickets up once into a base table keyed
by the few columns its sections group on, with counts and sums as measures.
The base table, which has at most one row per distinct key combination, is
computed once (checkpointed) and every section re-aggregates it, so the
tickets are scanned once per report however many sections it has.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions import sla
from deskmetrics.functions.timeparts import whole_hours
from deskmetrics.operators.filters import filter_priorities
from deskmetrics.operators.materialize import computed_once
from deskmetrics.operators.ranking import asc_last, top_k
from deskmetrics.operators.rollups import (
    HOURS,
    SCORE,
    category_order,
    distinct_priorities,
    percent,
    share_of_total,
)
from deskmetrics.operators.stack import Section, stack, text_key
from deskmetrics.sources.sinks import write_parquet

_N = "n"


def _base(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts and sums per combination of ``keys``, the input of every section."""
    return computed_once(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(_N),
        F.sum(HOURS).alias("h_sum"),
        F.count(HOURS).alias("h_n"),
        F.sum(SCORE).alias("s_sum"),
        F.count(SCORE).alias("s_n"),
    ))


def _total() -> Column:
    return F.sum(_N)


def _n_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(_N))), F.lit(0).cast("bigint"))


def _mean(sum_col: str, n_col: str) -> Column:
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(n_col))


def _counts(base: DataFrame, key: str) -> DataFrame:
    return base.groupBy(key).agg(_total().alias("count"))


def _headline(base: DataFrame) -> DataFrame:
    return base.agg(
        F.coalesce(_total(), F.lit(0).cast("bigint")).alias("total_tickets"),
        _mean("h_sum", "h_n").alias("avg_resolution_hours"),
        percent(_n_where(sla.is_breached()), _total()).alias("sla_breach_rate"),
        _mean("s_sum", "s_n").alias("avg_satisfaction"),
    )


HEADLINE_MEASURES = ("total_tickets", "avg_resolution_hours", "sla_breach_rate", "avg_satisfaction")


def analysis_report(rows: DataFrame, top: int = 5) -> DataFrame:
    """The analysis job's tables over processed rows, stacked into one long table.

    Sections: category_counts, priority_counts, resolution_by_priority,
    sla_pivot, hourly_counts, headline_kpis, top_categories, breach_by_priority.
    """
    base = _base(rows, ["issue_category", "priority", "creation_hour", "sla_status"])
    categories = _counts(base, "issue_category")
    by_priority = base.groupBy("priority")
    sections = [
        Section("category_counts", categories, text_key("issue_category"), ("count",)),
        Section("priority_counts", _counts(base, "priority"), text_key("priority"), ("count",)),
        Section("resolution_by_priority",
                base.where(F.col("h_n") > 0).groupBy("priority")
                .agg(_mean("h_sum", "h_n").alias("avg_resolution_hours")),
                text_key("priority"), ("avg_resolution_hours",)),
        Section("sla_pivot",
                by_priority.agg(_n_where(sla.is_within()).alias("within_sla"),
                                _n_where(sla.is_breached()).alias("breached_sla")),
                text_key("priority"), ("within_sla", "breached_sla")),
        Section("hourly_counts", _counts(base, "creation_hour"), text_key("creation_hour"),
                ("count",)),
        Section("headline_kpis", _headline(base), None, HEADLINE_MEASURES),
        Section("top_categories", top_k(categories, category_order(), top),
                text_key("issue_category"), ("position", "count")),
        Section("breach_by_priority",
                by_priority.agg(_n_where(sla.is_breached()).alias("breached_sla_count"),
                                percent(_n_where(sla.is_breached()), _total()).alias("breach_rate")),
                text_key("priority"), ("breached_sla_count", "breach_rate")),
    ]
    return stack(sections)


@dataclass(frozen=True)
class FilteredReport:
    """The dashboard's tables for one priority selection.

    ``summary`` is the stacked figures, ``detail`` the selected processed
    tickets with all sixteen columns, ``choices`` the priorities on offer.
    """

    summary: DataFrame
    detail: DataFrame
    choices: DataFrame


def filtered_summary(selected: DataFrame) -> DataFrame:
    """Headline figures and distribution tables over selected rows, NULL groups dropped.

    Sections: headline_kpis, category_counts, priority_counts, priority_share,
    resolution_by_priority_all, sla_counts (key ``priority|sla_status``).
    """
    base = _base(selected, ["issue_category", "priority", "sla_status"])
    known = base.where(F.col("priority").isNotNull())
    priorities = _counts(known, "priority")
    sections = [
        Section("headline_kpis", _headline(base), None, HEADLINE_MEASURES),
        Section("category_counts",
                _counts(base.where(F.col("issue_category").isNotNull()), "issue_category"),
                text_key("issue_category"), ("count",)),
        Section("priority_counts", priorities, text_key("priority"), ("count",)),
        Section("priority_share", share_of_total(priorities), text_key("priority"),
                ("count", "share_pct")),
        Section("resolution_by_priority_all",
                known.groupBy("priority").agg(_mean("h_sum", "h_n").alias(HOURS)),
                text_key("priority"), (HOURS,)),
        Section("sla_counts",
                known.groupBy("priority", "sla_status").agg(_total().alias("count")),
                text_key("priority", "sla_status"), ("count",)),
    ]
    return stack(sections)


def filtered_report(judged: DataFrame, processed: DataFrame,
                    priorities: Iterable[str | None]) -> FilteredReport:
    """The dashboard report for ``priorities`` (empty selects every ticket).

    ``judged`` and ``processed`` are the same tickets without and with the
    per-customer columns; the figures need only the former, so the customer
    join runs only for the detail table.
    """
    selection = list(priorities)
    return FilteredReport(
        summary=filtered_summary(filter_priorities(judged, selection)),
        detail=filter_priorities(processed, selection),
        choices=distinct_priorities(judged),
    )


def write_tables(report: FilteredReport | RawProfile, root: str) -> DataFrame:
    """Write each table of a report to ``root/<name>``; returns the summary, read back."""
    for field in fields(report):
        write_parquet(getattr(report, field.name), f"{root}/{field.name}")
    return report.summary.sparkSession.read.parquet(f"{root}/summary")


PREVIEW_ORDER = ["ticket_id", "loaded_at", "customer_id", "issue_category", "priority",
                 "status", "creation_date", "resolution_date", "satisfaction_score",
                 "description"]


def preview_tickets(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by ticket id, then landing time, then every other column."""
    order = [asc_last(c) for c in PREVIEW_ORDER if c in raw.columns]
    return top_k(raw, order, n)


@dataclass(frozen=True)
class RawProfile:
    """Figures on raw tickets before processing, and a preview of the first rows."""

    summary: DataFrame
    preview: DataFrame


def raw_summary(raw: DataFrame) -> DataFrame:
    """Row count, counts per category and priority, mean whole hours per priority."""
    resolved = F.col("resolution_date").isNotNull()
    hours = F.when(resolved, whole_hours("creation_date", "resolution_date"))
    base = computed_once(raw.groupBy("issue_category", "priority").agg(
        F.count(F.lit(1)).alias(_N),
        F.sum(hours).alias("w_sum"),
        F.count(hours).alias("w_n"),
        F.count_if(resolved).alias("resolved_n"),
    ))
    sections = [
        Section("ticket_count", base.agg(F.coalesce(_total(), F.lit(0).cast("bigint")).alias("count")),
                None, ("count",)),
        Section("category_counts", _counts(base, "issue_category"), text_key("issue_category"),
                ("count",)),
        Section("priority_counts", _counts(base, "priority"), text_key("priority"), ("count",)),
        Section("whole_hours_by_priority",
                base.where(F.col("resolved_n") > 0).groupBy("priority")
                .agg(_mean("w_sum", "w_n").alias("avg_resolution_hours")),
                text_key("priority"), ("avg_resolution_hours",)),
    ]
    return stack(sections)


def raw_profile(raw: DataFrame, preview_rows: int = 5) -> RawProfile:
    return RawProfile(summary=raw_summary(raw), preview=preview_tickets(raw, preview_rows))
