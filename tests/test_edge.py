"""Hand-written ticket rows that pin each processing rule, and special small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import enrich, rollups
from deskmetrics.operators.ranking import with_position
from deskmetrics.plans import reports
from deskmetrics.sources.schema import PROCESSED_COLUMNS, RAW_SCHEMA, SchemaError, check_tickets
from deskmetrics.sources.synthetic import synthetic_tickets

UTC = dt.timezone.utc


def t(s):
    if s is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in s else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(s, fmt).replace(tzinfo=UTC)


LOADED = t("2024-02-01 00:00:00")

# Hand-written tickets, made up for the test; each pins one processing rule.
# (id, customer, category, priority, status, created, resolved, score,
#  hours, whole hours, hour, weekday, verdict)
EDGE = [
    ("E01", "C1", "Billing", "Critical", "Resolved", "2024-01-07 00:00:00", "2024-01-07 04:00:00", 5,
     4.0, 4, 0, 1, "Within SLA"),
    ("E02", "C1", "Billing", "Critical", "Closed", "2024-01-07 10:00:00", "2024-01-07 14:00:01", 1,
     4.000278, 4, 10, 1, "Breached SLA"),
    ("E03", "C1", "Security", "High", "New", "2024-01-08 23:59:59", None, None,
     None, None, 23, 2, "Breached SLA"),
    ("E04", "C2", "Security", "High", "Resolved", "2024-01-08 09:00:00", "2024-01-08 17:00:00", 4,
     8.0, 8, 9, 2, "Within SLA"),
    ("E05", "C2", "Storage", "Medium", "Closed", "2024-01-08 09:00:00", "2024-01-09 09:00:00", 3,
     24.0, 24, 9, 2, "Within SLA"),
    ("E06", "C2", "Storage", "Low", "Resolved", "2024-01-13 12:00:00", "2024-01-15 12:00:00", None,
     48.0, 48, 12, 7, "Within SLA"),
    ("E07", None, "Billing", "Low", "New", "2024-01-13 12:00:00", None, None,
     None, None, 12, 7, "Breached SLA"),
    ("E08", "C3", None, "critical", "Resolved", "2024-01-13 01:00:00", "2024-01-13 02:30:00", 2,
     1.5, 1, 1, 7, "Unknown"),
    ("E09", "C3", "Billing", None, "Escalated", "2024-01-13 02:00:00", None, None,
     None, None, 2, 7, "Unknown"),
    ("E10", "C4", "Storage", "Medium", "Closed", "2024-01-08 12:00:00", "2024-01-08 10:30:00", None,
     -1.5, -1, 12, 2, "Within SLA"),
    ("E11", "C4", "Storage", "Low", "Resolved", None, "2024-01-09 00:00:00", None,
     None, None, None, None, "Breached SLA"),
    ("E12", "C5", "Security", "Critical", "Closed", "2024-01-07 00:00:00.9", "2024-01-07 01:00:00.1", 5,
     1.0, 0, 0, 1, "Within SLA"),
]


def raw_rows(spark, rows=EDGE):
    data = [(r[0], r[1], r[2], r[3], r[4], t(r[5]), t(r[6]), r[7], None, LOADED) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


@pytest.fixture(scope="module")
def edge(spark):
    return raw_rows(spark)


def as_dict(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_per_ticket_columns(edge):
    got = {r.ticket_id: r for r in enrich.derive(edge).collect()}
    whole = {r.ticket_id: r.resolution_hours for r in rollups.resolution_whole_hours(edge).collect()}
    for row in EDGE:
        r = got[row[0]]
        hours = r.resolution_time_hours
        assert (hours is None) == (row[8] is None)
        if hours is not None:
            assert hours == pytest.approx(row[8], abs=1e-6)
        assert (r.creation_hour, r.creation_day, r.sla_status) == (row[10], row[11], row[12])
        if row[6] is not None:
            assert whole[row[0]] == row[9]


def test_processed_rows_drop_missing_customers_and_keep_order(edge):
    out = enrich.enrich_tickets(edge)
    assert out.columns == PROCESSED_COLUMNS
    ids = sorted(r.ticket_id for r in out.collect())
    assert ids == [r[0] for r in EDGE if r[1] is not None]


def test_customer_figures(edge):
    got = as_dict(enrich.customer_metrics(enrich.judged_tickets(edge)), "customer_id",
                  "total_tickets", "avg_satisfaction", "sla_breaches")
    assert got == {"C1": (3, 3.0, 2), "C2": (3, 3.5, 0), "C3": (2, 2.0, 0),
                   "C4": (2, None, 1), "C5": (1, 5.0, 0)}


def test_daily_and_category_rollups(edge):
    rows = enrich.judged_tickets(edge)
    daily = as_dict(rollups.daily_metrics(rows), "date", "total_tickets", "sla_breaches")
    assert daily == {"2024-01-07": (3, 1), "2024-01-08": (4, 1), "2024-01-13": (3, 0), None: (1, 1)}
    cats = as_dict(rollups.category_metrics(rows), "issue_category", "total_tickets", "sla_breaches")
    assert cats == {"Billing": (3, 1), "Security": (3, 1), "Storage": (4, 1), None: (1, 0)}


def test_summed_customer_breaches_overcount(edge):
    got = as_dict(rollups.category_satisfaction(enrich.judged_tickets(edge)), "issue_category",
                  "customer_breach_sum")
    assert got == {"Billing": (4,), "Security": (2,), "Storage": (2,), None: (0,)}


def test_headline_figures(edge):
    r = rollups.headline_kpis(enrich.judged_tickets(edge)).first()
    assert r.total_tickets == 11
    assert r.avg_resolution_hours == pytest.approx(11.125035, abs=1e-6)
    assert r.sla_breach_rate == pytest.approx(27.272727, abs=1e-6)
    assert r.avg_satisfaction == pytest.approx(3.333333, abs=1e-6)


def test_empty_table_gives_zero_and_nulls(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    r = rollups.headline_kpis(enrich.judged_tickets(empty)).collect()
    assert [tuple(x) for x in r] == [(0, None, None, None)]
    assert enrich.enrich_tickets(empty).count() == 0
    assert rollups.breach_by_priority(enrich.judged_tickets(empty)).count() == 0


def test_all_open_tickets(spark):
    rows = enrich.judged_tickets(raw_rows(spark, [EDGE[2]]))
    assert rollups.resolution_by_priority(rows).count() == 0
    assert [tuple(r) for r in rollups.resolution_by_priority_all(rows).collect()] == [("High", None)]
    assert rollups.headline_kpis(rows).first().sla_breach_rate == 100.0


def test_duplicate_rows_are_counted_twice(spark):
    rows = enrich.enrich_tickets(raw_rows(spark, [EDGE[0], EDGE[0]]))
    assert rows.count() == 2
    assert {r.total_tickets for r in rows.collect()} == {2}


def test_top_categories_break_ties_by_name(spark):
    base = EDGE[0]
    names = ["Zeta", "Alpha", "Delta", "Beta", "Epsilon", "Gamma"]
    data = [(f"T{i}", "C1", c) + base[3:] for i, c in enumerate(names)]
    top = rollups.top_categories(enrich.judged_tickets(raw_rows(spark, data)))
    assert [(r.position, r.issue_category) for r in top.collect()] == [
        (1, "Alpha"), (2, "Beta"), (3, "Delta"), (4, "Epsilon"), (5, "Gamma")]


def test_processing_is_idempotent(edge):
    once = enrich.enrich_tickets(edge)
    twice = enrich.enrich_tickets(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_results_do_not_depend_on_session_time_zone(spark, edge):
    expected = sorted(map(tuple, enrich.enrich_tickets(edge).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, enrich.enrich_tickets(edge).collect()))
        daily = {r.date for r in rollups.daily_metrics(enrich.judged_tickets(edge)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected
    assert daily == {"2024-01-07", "2024-01-08", "2024-01-13", None}


def test_whole_hours_follow_elapsed_time_across_daylight_saving(spark):
    # 2024-03-10 00:00 to 05:00 in New York spans the spring-forward change: 4 elapsed hours.
    row = ("D1", "C1", "Billing", "Low", "Closed", "2024-03-10 05:00:00", "2024-03-10 09:00:00", 3,
           4.0, 4, 5, 1, "Within SLA")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = rollups.resolution_whole_hours(raw_rows(spark, [row])).first()
        h = enrich.derive(raw_rows(spark, [row])).first().resolution_time_hours
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.resolution_hours, h) == (4, 4.0)


def test_entry_check_rejects_missing_and_mistyped_columns(spark, edge):
    with pytest.raises(SchemaError):
        check_tickets(edge.drop("priority"))
    with pytest.raises(SchemaError):
        check_tickets(edge.withColumn("satisfaction_score", F.col("satisfaction_score").cast("string")))


def test_entry_check_reads_wall_clock_without_zone_as_utc(spark, edge):
    ntz = edge.withColumn("creation_date", F.col("creation_date").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    back = check_tickets(ntz).where(F.col("ticket_id") == "E12").first().creation_date
    assert back == t("2024-01-07 00:00:00.9").replace(tzinfo=None)


def test_positions_follow_order_across_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = with_position(df, [F.col("v").desc()], partitions=13)
    got = [(r.position, r.v) for r in ranked.orderBy("position").collect()]
    assert got == [(i + 1, 4999 - i) for i in range(5000)]


def test_preview_is_stable_and_bounded(spark, edge):
    prev = reports.preview_tickets(edge, 3).collect()
    assert [(r.position, r.ticket_id) for r in prev] == [(1, "E01"), (2, "E02"), (3, "E03")]


def test_synthetic_tickets_do_not_depend_on_partitioning(spark):
    a = synthetic_tickets(spark, 2000, seed=7, partitions=3)
    b = synthetic_tickets(spark, 2000, seed=7, partitions=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_synthetic_ticket_rules(spark):
    rows = synthetic_tickets(spark, 100_001, seed=3)
    wide = rows.where(F.col("ticket_id") == "TICK-100000").count()
    assert wide == 1
    stats = rows.agg(
        F.count_if(F.col("status").isin("Resolved", "Closed") != F.col("resolution_date").isNotNull()),
        F.min("satisfaction_score"), F.max("satisfaction_score"),
        F.min(F.col("resolution_date").cast("long") - F.col("creation_date").cast("long")),
        F.max(F.col("resolution_date").cast("long") - F.col("creation_date").cast("long")),
    ).first()
    assert tuple(stats) == (0, 1, 5, 3600, 72 * 3600)
    rate = rollups.headline_kpis(enrich.judged_tickets(rows)).first().sla_breach_rate
    assert rate == pytest.approx(88.33, abs=0.6)


def test_priority_selection(edge):
    from deskmetrics.operators.filters import filter_priorities
    rows = enrich.enrich_tickets(edge)
    ids = lambda sel: sorted(r.ticket_id for r in filter_priorities(rows, sel).collect())
    assert ids([]) == sorted(r.ticket_id for r in rows.collect())
    assert ids([None]) == ["E09"]
    assert ids(["critical"]) == ["E08"]
    assert ids(["Critical", None]) == ["E01", "E02", "E09", "E12"]
    assert ids(["Urgent"]) == []


def test_positions_without_a_shared_folder(spark, monkeypatch):
    from deskmetrics.operators import materialize
    monkeypatch.setattr(materialize, "shared_folder", lambda df: None)
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).alias("v"))
    ranked = with_position(df, [F.col("v").asc()], partitions=7)
    assert [(r.position, r.v) for r in ranked.orderBy("position").collect()] == [
        (i + 1, i) for i in range(3000)]


def test_positions_with_coalesced_ranges(spark):
    df = spark.range(0, 20_000, numPartitions=9).select((F.col("id") * 7919 % 20_000).alias("v"))
    ranked = with_position(df, [F.col("v").desc()])
    got = [(r.position, r.v) for r in ranked.orderBy("position").collect()]
    assert got == [(i + 1, 19_999 - i) for i in range(20_000)]


def test_helpers_for_display_and_typed_rows(spark, edge):
    from deskmetrics.operators.ranking import categories_ascending, counts_descending, order_by_key
    from deskmetrics.operators.stack import rounded
    from deskmetrics.sources.schema import TICKET_SCHEMA, typed_tickets

    kpis = rounded(rollups.headline_kpis(enrich.judged_tickets(edge)), 2).first()
    assert (kpis.avg_resolution_hours, kpis.sla_breach_rate) == (11.13, 27.27)
    typed = typed_tickets(spark, [("T1", None, None, None, None, None, None, None, None)])
    assert typed.schema == TICKET_SCHEMA
    counts = rollups.category_counts(enrich.judged_tickets(edge))
    assert [r.issue_category for r in categories_ascending(counts).collect()] == [
        None, "Billing", "Security", "Storage"]
    assert [r.issue_category for r in counts_descending(counts, "issue_category").collect()] == [
        "Storage", "Billing", "Security", None]
    assert [r.issue_category for r in order_by_key(counts, "issue_category").collect()] == [
        "Billing", "Security", "Storage", None]


def test_report_parts(spark, edge):
    judged = enrich.judged_tickets(edge)
    report = reports.filtered_report(judged, enrich.enrich_tickets(edge), ["High"])
    assert sorted(r.ticket_id for r in report.detail.collect()) == ["E03", "E04"]
    assert {r.priority for r in report.choices.collect()} == {"Critical", "High", "Medium", "Low",
                                                              "critical", None}
    profile = reports.raw_profile(edge)
    assert [r.ticket_id for r in profile.preview.collect()] == ["E01", "E02", "E03", "E04", "E05"]
