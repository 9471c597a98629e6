"""Relations that must hold between queries, on the clean and the dirty tables."""

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import enrich, rollups, service, states, versions
from deskmetrics.plans import audit, queries
from deskmetrics.sources import tables
from deskmetrics.sources.schema import TICKET_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_rollup_totals_equal_processed_rows(spark, folder):
    n = queries.ticket_count(spark, folder).first().processed_rows
    assert queries.enrich_tickets(spark, folder).count() == n
    for name, col in [("customer_metrics", "total_tickets"), ("daily_metrics", "total_tickets"),
                      ("category_metrics", "total_tickets"), ("category_counts", "count"),
                      ("priority_counts", "count"), ("hourly_counts", "count"),
                      ("weekday_counts", "count"), ("sla_counts", "count"),
                      ("customer_daily_metrics", "total_tickets"),
                      ("category_priority_breaches", "total_tickets"),
                      ("plan_breach_rates", "total_tickets")]:
        assert total(getattr(queries, name)(spark, folder), col) == n, name


def test_verdicts_partition_every_priority(spark, folder):
    counts = queries.sla_counts(spark, folder).collect()
    targets = {"Critical", "High", "Medium", "Low"}
    for r in counts:
        assert (r.sla_status == "Unknown") == (r.priority not in targets)


def test_breach_kinds_add_up(spark, folder):
    kinds = {r.priority: r.open_breaches + r.late_breaches
             for r in queries.breach_kinds_by_priority(spark, folder).collect()}
    breached = {r.priority: r.breached_sla_count
                for r in queries.breach_by_priority(spark, folder).collect() if r.priority in kinds}
    assert kinds == breached


def test_shares_sum_to_one_hundred(spark, folder):
    assert total(queries.priority_share(spark, folder), "share_pct") == pytest.approx(100.0)
    assert total(queries.landing_delays(spark, folder), "share_pct") == pytest.approx(100.0)


def test_daily_priority_trend_sums_to_daily_metrics(spark, folder):
    trend = queries.daily_priority_breaches(spark, folder).groupBy("date").agg(
        F.sum("total_tickets").alias("t"), F.sum("sla_breaches").alias("b"))
    daily = {r.date: (r.total_tickets, r.sla_breaches) for r in queries.daily_metrics(spark, folder).collect()}
    assert {r.date: (r.t, r.b) for r in trend.collect()} == daily


def test_policy_table_agrees_with_fixed_targets(spark, folder):
    judged = queries.sla_status_with_policy(spark, folder)
    fixed = enrich.judged_tickets(tables.raw_tickets(spark, folder))
    mismatches = judged.groupBy("policy_status").count().collect()
    expected = fixed.groupBy("sla_status").count().collect()
    assert sorted(map(tuple, mismatches)) == sorted(map(tuple, expected))


def test_ranked_positions_are_dense_and_ordered(spark, folder):
    ranked = queries.category_counts_ranked(spark, folder).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["count"] >= b["count"] for a, b in zip(ranked, ranked[1:]))
    top = queries.top_categories(spark, folder).orderBy("position").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in ranked[:5]]


def test_repartitioning_changes_nothing(spark, folder):
    raw = tables.raw_tickets(spark, folder)
    a = sorted(map(tuple, enrich.enrich_tickets(raw).collect()), key=repr)
    b = sorted(map(tuple, enrich.enrich_tickets(raw.repartition(7, "ticket_id")).collect()), key=repr)
    assert a == b
    d1 = {r.date: (r.total_tickets, r.sla_breaches) for r in rollups.daily_metrics(
        enrich.judged_tickets(raw)).collect()}
    d2 = {r.date: (r.total_tickets, r.sla_breaches) for r in rollups.daily_metrics(
        enrich.judged_tickets(raw.repartition(5))).collect()}
    assert d1 == d2


def test_unknown_customers_are_the_accounts_gap(spark, folder):
    unknown = queries.unknown_customer_tickets(spark, folder).count()
    report = queries.customer_report(spark, folder)
    known = total(report, "total_tickets")
    n = queries.ticket_count(spark, folder).first().processed_rows
    assert known + unknown == n


def test_forecast_beats_the_mean(spark, sf001):
    rows = queries.ticket_volume_forecast(spark, sf001).orderBy("hour_start").collect()
    assert len(rows) == 336 and all(r.forecast >= 0 for r in rows)
    assert [r.actual is None for r in rows] == [False] * 168 + [True] * 168
    created = [r[0] for r in versions.latest_versions(tables.raw_tickets(spark, sf001))
               .where("creation_date is not null").select("creation_date").collect()]
    before = [c for c in created if c < rows[0].hour_start]
    hours = ((rows[0].hour_start.date() - min(before).date()).days) * 24
    error = sum(abs(r.forecast - r.actual) for r in rows[:168])
    assert error <= 0.9 * sum(abs(len(before) / hours - r.actual) for r in rows[:168])


def test_forecast_of_no_tickets_is_empty(spark, sf001):
    none = tables.raw_tickets(spark, sf001).limit(0)
    assert service.ticket_volume_forecast(none).count() == 0
    assert service.daily_backlog(none).count() == 0


def test_audit_notices_a_deleted_row(spark, sf001):
    raw = tables.raw_tickets(spark, sf001)
    processed = enrich.enrich_tickets(raw)
    daily = rollups.daily_metrics(processed)
    one = processed.where("creation_date is not null").limit(1)
    found = audit.reconcile_outputs(raw, processed.exceptAll(one), daily)
    assert found.agg(F.sum("missing_rows"), F.sum("surplus_rows")).first()[:] == (1, 0)


def test_history_ends_with_the_current_versions(spark, odd):
    raw = tables.raw_tickets(spark, odd)
    history, current = states.ticket_history(raw), versions.latest_versions(raw)
    last = history.where("valid_to is null").select(*TICKET_COLUMNS)
    assert last.exceptAll(current.select(*TICKET_COLUMNS)).isEmpty() and last.count() == current.count()


def test_standardizing_twice_changes_nothing(spark, odd):
    once = states.standardize_tickets(versions.latest_versions(tables.raw_tickets(spark, odd)))
    assert states.standardize_tickets(once).exceptAll(once).isEmpty()
