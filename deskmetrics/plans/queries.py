"""Every query of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding ``support_tickets.parquet`` and, where a
query needs them, ``customer_accounts.parquet`` and ``sla_policy.parquet``.
Each function reads the whole tables and returns a DataFrame. Jobs such as ETL
runs and reports with several tables write under the session's shared checkpoint
folder first, and so do queries that read an intermediate table more than once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmetrics.functions.timeparts import utc_day_number
from deskmetrics.operators import approx, filters, quality, rollups, versions
from deskmetrics.operators import enrich as processing
from deskmetrics.operators import policy as policies
from deskmetrics.operators import activities, progress, risk, service, states, suggestions
from deskmetrics.plans import audit, etl, reports, upsert
from deskmetrics.operators.ranking import asc_last, desc_last, with_position
from deskmetrics.sources import tables
from deskmetrics.sources.schema import check_tickets
from deskmetrics.sources.scratch import fresh_folder
from deskmetrics.sources.sinks import DAILY, output_path, write_parquet
from deskmetrics.sources.tables import RAW_TICKETS, table_path

# The priorities the dashboard report and detail view select by default:
# two named priorities and the tickets without one.
DEFAULT_SELECTION: tuple[str | None, ...] = ("Critical", "High", None)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_tickets(spark, tables_dir)


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processing.judged_tickets(_raw(spark, tables_dir))


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processing.enrich_tickets(_raw(spark, tables_dir))


# Sources and processing.

def scan_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read raw tickets from Parquet and return the nine ticket columns unchanged."""
    return tables.scan_tickets(spark, table_path(tables_dir, RAW_TICKETS))


def enrich_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tickets processed into the sixteen processed columns, customers present."""
    return _processed(spark, tables_dir)


def run_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch ETL into a new output root; returns the processed tickets it wrote."""
    return etl.run_etl(spark, table_path(tables_dir, RAW_TICKETS), fresh_folder(spark, "etl"))


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL, then the analysis over the processed tickets it wrote."""
    root = fresh_folder(spark, "analysis")
    etl.run_etl(spark, table_path(tables_dir, RAW_TICKETS), root)
    return etl.run_analysis(spark, f"{root}/processed_tickets")


# Roll-ups of processed tickets.

def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer ticket count, mean satisfaction and breach count."""
    return processing.customer_metrics(_judged(spark, tables_dir))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: tickets, mean hours, mean score and breaches."""
    return rollups.daily_metrics(_judged(spark, tables_dir))


def category_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue category: tickets, mean hours, mean score and breaches."""
    return rollups.category_metrics(_judged(spark, tables_dir))


def ticket_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and processed rows (raw rows with a customer), in one scan."""
    return rollups.ticket_count(_raw(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets per issue category (exact text, NULL its own group)."""
    return rollups.category_counts(_judged(spark, tables_dir))


def priority_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets per priority value (exact text, NULL its own group)."""
    return rollups.priority_counts(_judged(spark, tables_dir))


def priority_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-NULL priority's count and percentage of the non-NULL total."""
    return rollups.priority_share(_judged(spark, tables_dir))


def category_counts_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts numbered largest first, ties by category with NULL last."""
    return rollups.category_counts_ranked(_judged(spark, tables_dir))


def sla_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per priority and SLA verdict, Unknown included."""
    return rollups.sla_counts(_judged(spark, tables_dir))


def sla_counts_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`sla_counts` numbered by priority (NULL last), then verdict."""
    return rollups.sla_counts_ordered(_judged(spark, tables_dir))


def sla_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-SLA and breached counts side by side per priority, zero when none."""
    return rollups.sla_pivot(_judged(spark, tables_dir))


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets per UTC hour of creation."""
    return rollups.hourly_counts(_judged(spark, tables_dir))


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets per UTC weekday of creation (Sunday = 1)."""
    return rollups.weekday_counts(_judged(spark, tables_dir))


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and breaches per weekday and hour of creation."""
    return rollups.weekday_hour_counts(_judged(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: tickets, mean hours, breach rate in percent and mean score."""
    return rollups.headline_kpis(_judged(spark, tables_dir))


def resolution_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per priority over tickets with a duration; others get no row."""
    return rollups.resolution_by_priority(_judged(spark, tables_dir))


def resolution_by_priority_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per non-NULL priority; a priority without durations keeps a NULL mean."""
    return rollups.resolution_by_priority_all(_judged(spark, tables_dir))


def breach_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breach count and breach percentage per priority."""
    return rollups.breach_by_priority(_judged(spark, tables_dir))


def breach_kinds_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per priority with a target: within SLA, breaches still open, breaches resolved late."""
    return rollups.breach_kinds_by_priority(_judged(spark, tables_dir))


def category_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per category and the summed per-customer breach column."""
    return rollups.category_satisfaction(_judged(spark, tables_dir))


def distinct_priorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct priority values, NULL included when present."""
    return rollups.distinct_priorities(_judged(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` categories with the most tickets, numbered from 1."""
    return rollups.top_categories(_judged(spark, tables_dir))


def category_priority_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, breaches and breach rate per pair of issue category and priority."""
    return rollups.category_priority_breaches(_judged(spark, tables_dir))


def daily_priority_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily SLA trend: tickets, breaches and breach rate per creation day and priority."""
    return rollups.daily_priority_breaches(_judged(spark, tables_dir))


def customer_daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and creation day: tickets, breaches and mean score."""
    return rollups.customer_daily_metrics(_judged(spark, tables_dir))


def satisfaction_by_sla_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SLA verdict: tickets, rated tickets and mean score."""
    return rollups.satisfaction_by_sla_status(_judged(spark, tables_dir))


def customer_breach_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` customers with the most breaches, then most tickets, then by id."""
    return rollups.customer_breach_top(processing.customer_metrics(_judged(spark, tables_dir)))


# Raw-ticket roll-ups.

def resolution_whole_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw resolved tickets projected to priority and complete hours to resolve."""
    return rollups.resolution_whole_hours(_raw(spark, tables_dir))


def whole_hours_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean complete hours per priority over raw resolved tickets."""
    return rollups.whole_hours_by_priority(_raw(spark, tables_dir))


def preview_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` raw rows by ticket id, then landing time, then every other column."""
    return reports.preview_tickets(_raw(spark, tables_dir))


def raw_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-ticket profile: row count, counts per category and priority, mean whole hours.

    The figures and a preview of the first rows are written as two tables.
    """
    profile = reports.raw_profile(_raw(spark, tables_dir))
    return reports.write_tables(profile, fresh_folder(spark, "raw-profile"))


# Filters.

def resolved_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with a resolution duration, negative ones included."""
    return filters.resolved_tickets(_processed(spark, tables_dir))


def rated_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with any satisfaction score."""
    return filters.rated_tickets(_processed(spark, tables_dir))


def breached_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose verdict is Breached SLA, still-open ones included."""
    return filters.breached_tickets(_processed(spark, tables_dir))


def filter_priorities(spark: SparkSession, tables_dir: str,
                      priorities: Iterable[str | None] = DEFAULT_SELECTION) -> DataFrame:
    """Tickets of the selected priorities; an empty selection keeps all tickets."""
    return filters.filter_priorities(_processed(spark, tables_dir), priorities)


def filtered_report(spark: SparkSession, tables_dir: str,
                    priorities: Iterable[str | None] = DEFAULT_SELECTION) -> DataFrame:
    """Headline figures and distribution tables over selected rows, NULL groups dropped.

    The figures, the selected tickets and the priorities on offer are written as
    three tables.
    """
    judged = _judged(spark, tables_dir)
    processed = processing.attach_customer_metrics(judged, processing.customer_metrics(judged))
    report = reports.filtered_report(judged, processed, priorities)
    return reports.write_tables(report, fresh_folder(spark, "filtered-report"))


# Versions, duplicates and data quality.

def latest_ticket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently landed version of every ticket."""
    return versions.latest_versions(_raw(spark, tables_dir))


def distinct_raw_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with exact copies removed (NULL equal to NULL); distinct versions stay."""
    return versions.distinct_rows(_raw(spark, tables_dir))


def duplicate_ticket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket ids on two or more rows, with row and version counts and landing span."""
    return versions.duplicate_ticket_ids(_raw(spark, tables_dir))


def ticket_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantine table of flagged rows and its counts per rule; return the table."""
    return etl.write_quarantine(_raw(spark, tables_dir), fresh_folder(spark, "quarantine"))


def unknown_customer_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets whose customer id matches no account exactly."""
    return quality.unknown_customer_tickets(_judged(spark, tables_dir),
                                            tables.accounts(spark, tables_dir))


def customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account with its ticket figures; accounts without tickets show 0 and NULL."""
    return quality.customer_report(tables.accounts(spark, tables_dir),
                                   processing.customer_metrics(_judged(spark, tables_dir)))


def sla_status_with_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each processed ticket with its policy target and the verdict under that target."""
    return policies.sla_status_with_policy(_judged(spark, tables_dir), tables.policy(spark, tables_dir))


# Estimates.

def sampled_breach_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count and breach rate per priority, estimated from a Bernoulli sample."""
    scan = approx.with_draw(spark.read.parquet(table_path(tables_dir, RAW_TICKETS)))
    return approx.sampled_breach_by_priority(processing.judged_tickets(scan, keep=(approx.DRAW,)))


def approx_resolution_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of resolution hours per priority."""
    return approx.approx_resolution_quantiles(_judged(spark, tables_dir))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets (exact) and distinct customers (HyperLogLog estimate) per creation day."""
    return approx.approx_daily_customers(_judged(spark, tables_dir))


# Incremental maintenance.

def upsert_processed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current-state table up to the median landing instant, then merge the rest."""
    raw = _raw(spark, tables_dir)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5).alias("t")).first()["t"]
    root = fresh_folder(spark, "upsert")
    return upsert.build_then_merge(spark, raw, cut, root)


# Account attributes and landing behaviour.

def plan_breach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, breaches, breach rate and mean score per support plan."""
    return quality.account_breach_rates(_judged(spark, tables_dir),
                                        tables.accounts(spark, tables_dir), "support_plan")


def region_breach_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, breaches, breach rate and mean score per account region."""
    return quality.account_breach_rates(_judged(spark, tables_dir),
                                        tables.accounts(spark, tables_dir), "region")


def landing_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per whole days between a ticket's last change and its landing."""
    return quality.landing_delays(_raw(spark, tables_dir))


def open_ticket_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open tickets per priority and age band as of the latest landing, and how many are past target."""
    raw = _raw(spark, tables_dir)
    return quality.open_ticket_backlog(versions.latest_versions(raw), raw.agg(F.max("loaded_at")).scalar())


# Single operators, each over the whole tables.

def typed_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tickets conformed to the fixed nine-column ticket schema."""
    return check_tickets(_raw(spark, tables_dir))


def write_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tickets written to a new folder and read back."""
    path = fresh_folder(spark, "raw-copy")
    write_parquet(_raw(spark, tables_dir), path)
    return tables.scan_raw(spark, path)


def write_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ETL outputs written under a new root; returns the processed tickets read back."""
    return etl.write_outputs(_processed(spark, tables_dir), fresh_folder(spark, "outputs"))


def scan_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed tickets written by the ETL, read back with their schema checked."""
    root = fresh_folder(spark, "processed")
    etl.run_etl(spark, table_path(tables_dir, RAW_TICKETS), root)
    return tables.scan_processed(spark, f"{root}/processed_tickets")


def _derived(spark: SparkSession, tables_dir: str) -> DataFrame:
    return processing.derive(_raw(spark, tables_dir))


def resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket with its resolution hours (whole epoch seconds apart / 3600)."""
    return _derived(spark, tables_dir).select(
        "ticket_id", "creation_date", "resolution_date", "resolution_time_hours")


def creation_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket with its UTC hour of creation."""
    return _derived(spark, tables_dir).select("ticket_id", "creation_date", "creation_hour")


def creation_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket with its UTC weekday of creation (Sunday = 1)."""
    return _derived(spark, tables_dir).select("ticket_id", "creation_date", "creation_day")


def sla_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticket with its resolution hours and SLA verdict."""
    return _derived(spark, tables_dir).select(
        "ticket_id", "priority", "resolution_time_hours", "sla_status")


def attach_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner-join tickets to their customer's figures, in processed column order."""
    judged = _judged(spark, tables_dir)
    return processing.attach_customer_metrics(judged, processing.customer_metrics(judged))


def ticket_detail(spark: SparkSession, tables_dir: str,
                  priorities: Iterable[str | None] = DEFAULT_SELECTION) -> DataFrame:
    """The dashboard's detail table: the processed tickets of the selected priorities."""
    judged = _judged(spark, tables_dir)
    processed = processing.attach_customer_metrics(judged, processing.customer_metrics(judged))
    return reports.filtered_report(judged, processed, priorities).detail


def avg_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean resolution hours over tickets with a duration (NULL if none)."""
    return rollups.avg_resolution(_judged(spark, tables_dir))


def breach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: breached tickets as a percentage of all tickets (NULL on no tickets)."""
    return rollups.breach_rate(_judged(spark, tables_dir))


def avg_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: mean satisfaction score over scored tickets (NULL if none)."""
    return rollups.avg_satisfaction(_judged(spark, tables_dir))


def categories_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category counts numbered smallest first, ties by category with NULL last."""
    counts = rollups.category_counts(_judged(spark, tables_dir))
    return with_position(counts, [F.col("count").asc(), asc_last("issue_category")])


def counts_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority counts numbered largest first, ties by priority with NULL last."""
    counts = rollups.priority_counts(_judged(spark, tables_dir))
    return with_position(counts, [desc_last("count"), asc_last("priority")])


def order_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breach table numbered by priority name, NULL last."""
    return with_position(rollups.breach_by_priority(_judged(spark, tables_dir)),
                         [asc_last("priority")])


def reopened_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets with an open version landing after a resolved one: they were reopened."""
    return versions.reopened_tickets(_raw(spark, tables_dir))


# Cleaning, history and audits.

def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_versions(_raw(spark, tables_dir))


def standardize_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every ticket with its values under one spelling."""
    return states.standardize_tickets(_current(spark, tables_dir))


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of every ticket with the period in which it was valid."""
    return states.ticket_history(_raw(spark, tables_dir))


def reconcile_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ETL, then audit what it has stored against the raw tickets, per creation day."""
    root = fresh_folder(spark, "audited")
    processed = etl.run_etl(spark, table_path(tables_dir, RAW_TICKETS), root)
    return audit.reconcile_outputs(_raw(spark, tables_dir), processed, spark.read.parquet(output_path(root, DAILY)))


# How the service desk copes.

def agent_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets assigned, those still open and replies written, per agent."""
    return service.agent_workload(_current(spark, tables_dir), tables.activity(spark, tables_dir))


def first_response_by_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, answered tickets and mean hours to an agent's first reply, per priority."""
    return service.first_response_by_priority(_current(spark, tables_dir), tables.activity(spark, tables_dir))


def daily_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened, resolved and still open at the end of each UTC day."""
    return service.daily_backlog(_current(spark, tables_dir))


def repeat_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of resolved tickets that the same customer follows up within seven days, per category."""
    return service.repeat_contacts(_current(spark, tables_dir))


def category_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per issue category, with their tickets and how typical they are for it."""
    return service.category_terms(_current(spark, tables_dir))


def ticket_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected tickets per hour of the last and the coming seven days, beside the true counts."""
    return service.ticket_volume_forecast(_current(spark, tables_dir))


# How tickets get on.

def _standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return states.standardize_tickets(_current(spark, tables_dir))


def _last_landing(spark: SparkSession, tables_dir: str) -> Column:
    return _raw(spark, tables_dir).agg(F.max("loaded_at")).scalar()


def resolution_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tickets that take longer than each number of hours, per priority, open ones included."""
    return progress.resolution_survival(_standard(spark, tables_dir), _last_landing(spark, tables_dir))


def working_hours_to_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening hours from creation to resolution of every resolved ticket."""
    return progress.working_hours_to_resolve(_current(spark, tables_dir))


def peak_open_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most tickets each customer had open at once, and when."""
    return progress.peak_open_tickets(_standard(spark, tables_dir))


def breach_rate_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of each category between shifts of its breach rate."""
    return progress.breach_rate_shifts(_standard(spark, tables_dir), _last_landing(spark, tables_dir))


def activity_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which activity follows which on tickets, how often and after how long."""
    return activities.activity_paths(tables.activity(spark, tables_dir))


def status_at_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply with its ticket's priority and status at that time."""
    return activities.status_at_reply(states.ticket_history(_raw(spark, tables_dir)), tables.activity(spark, tables_dir))


def agent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of work per agent, with the activities and tickets in them."""
    return activities.agent_sessions(tables.activity(spark, tables_dir))


def customer_id_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that the unknown customer ids of tickets were probably meant to be."""
    return suggestions.customer_id_suggestions(_raw(spark, tables_dir), tables.accounts(spark, tables_dir))


def breach_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each ticket of the last seven days is to miss its target, beside what became of it.

    The model learns from the rows that landed before those days.
    """
    tickets = _standard(spark, tables_dir)
    last_day = risk.with_target(tickets).agg(F.max(utc_day_number("creation_date"))).first()[0]
    start = F.timestamp_seconds(F.lit(last_day).cast("bigint") * 86_400 - 6 * 86_400)
    earlier = states.standardize_tickets(versions.latest_versions(_raw(spark, tables_dir).where(F.col("loaded_at") < start)))
    return risk.breach_risk(tickets.where(F.col("creation_date") >= start), earlier, start, _last_landing(spark, tables_dir))
