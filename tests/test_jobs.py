"""Jobs that write: the ETL, the upsert table, the quarantine; and the estimates' error bounds."""

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from deskmetrics.operators import approx, enrich, quality, rollups
from deskmetrics.operators.versions import latest_versions
from deskmetrics.plans import etl, reports, upsert
from deskmetrics.plans.sql import reference_sql
from deskmetrics.sources import tables
from deskmetrics.sources.synthetic import synthetic_tickets
from tests.oracle import assert_same_rows, duckdb_frame


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("quantile", [0.0, 0.3, 0.9])
def test_upsert_result_does_not_depend_on_the_cut(spark, sf001, tmp_path, quantile):
    raw = tables.raw_tickets(spark, sf001)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), quantile)).first()[0]
    out = upsert.build_then_merge(spark, raw, cut, str(tmp_path / f"t{quantile}"))
    assert_same_rows(out.toPandas(), duckdb_frame(reference_sql("upsert_processed_tickets"), sf001))


def test_upsert_applies_a_batch_once(spark, sf0001, tmp_path):
    raw = tables.raw_tickets(spark, sf0001)
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"))
    v0 = table.merge(raw, "b1")
    before = sorted_rows(table.processed())
    assert table.merge(raw, "b1") == v0
    v1 = table.merge(raw, "b2")
    assert v1 == v0 + 1
    assert sorted_rows(table.processed()) == before


def test_shuffle_join_with_a_hot_customer_matches_broadcast(spark):
    # Made-up tickets: a third of them filed by one customer.
    raw = synthetic_tickets(spark, 30_000, seed=5, customers=500, hot_customer_share=0.34)
    broadcast = enrich.enrich_tickets(raw)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted_rows(enrich.enrich_tickets(raw, broadcast_rows=None))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == sorted_rows(broadcast)


def test_quarantine_counts_cover_every_flag(spark, odd):
    flagged = quality.ticket_anomalies(tables.raw_tickets(spark, odd))
    counts = {r.rule: r["count"] for r in quality.anomaly_counts(flagged).collect()}
    assert set(counts) <= set(quality.RULES)
    raw = duckdb_frame("SELECT * FROM support_tickets", odd)
    assert counts["no_customer"] == raw.customer_id.isna().sum()
    assert counts["no_creation"] == raw.creation_date.isna().sum()
    assert counts["negative_duration"] == (raw.resolution_date < raw.creation_date).sum()


def test_quarantine_is_written_with_its_counts(spark, sf0001, tmp_path):
    root = str(tmp_path / "quarantine")
    flagged = etl.write_quarantine(tables.raw_tickets(spark, sf0001), root)
    counts = spark.read.parquet(f"{root}/counts")
    assert sorted_rows(counts) == sorted_rows(flagged.groupBy("rule").count())


def test_reports_write_all_their_tables(spark, sf0001, tmp_path):
    raw = tables.raw_tickets(spark, sf0001)
    judged = enrich.judged_tickets(raw)
    report = reports.filtered_report(judged, enrich.enrich_tickets(raw), ["High", None])
    root = str(tmp_path / "filtered")
    assert reports.write_tables(report, root).count() > 0
    detail = spark.read.parquet(f"{root}/detail")
    assert detail.count() == judged.where("priority = 'High' or priority is null").count() and len(detail.columns) == 16
    assert sorted_rows(spark.read.parquet(f"{root}/choices")) == sorted_rows(judged.select("priority").distinct())
    root = str(tmp_path / "profile")
    reports.write_tables(reports.raw_profile(raw), root)
    first = sorted(r.ticket_id for r in raw.select("ticket_id").collect())[:5]
    assert sorted(r.ticket_id for r in spark.read.parquet(f"{root}/preview").collect()) == first


def _exact(spark, tables_dir):
    rows = enrich.judged_tickets(tables.raw_tickets(spark, tables_dir))
    return rows, {r.priority: (r.n, r.b) for r in rows.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n"), rollups.breaches().alias("b")).collect()}


def test_sampled_estimates_stay_within_bounds(spark, sf001):
    _, exact = _exact(spark, sf001)
    f, samples = 0.1, []
    for size in ("128m", "100k", "17k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        scan = approx.with_draw(spark.read.parquet(f"{sf001}/support_tickets.parquet"), seed=11)
        rows = enrich.judged_tickets(scan, keep=(approx.DRAW,))
        samples.append(sorted_rows(approx.sampled_breach_by_priority(rows, f)))
        got = {r.priority: r for r in approx.sampled_breach_by_priority(rows, f).collect()}
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] == samples[2]
    for priority, (n, b) in exact.items():
        if n < 1000:
            continue
        p = b / n
        r = got[priority]
        assert abs(r.est_tickets - n) <= 4 * math.sqrt(n * (1 - f) / f)
        assert abs(r.breach_rate / 100 - p) <= 4 * math.sqrt(p * (1 - p) / (f * n)) + 1 / (f * n)


def test_quantiles_respect_rank_error(spark, sf001):
    rows, _ = _exact(spark, sf001)
    hours = {}
    for r in rows.where(F.col("resolution_time_hours").isNotNull()).select(
            "priority", "resolution_time_hours").collect():
        hours.setdefault(r.priority, []).append(r.resolution_time_hours)
    for r in approx.approx_resolution_quantiles(rows).collect():
        values = hours[r.priority]
        assert r.resolved == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


def test_daily_distinct_customers_within_five_percent(spark, sf001):
    rows, _ = _exact(spark, sf001)
    exact = {r.date: r.c for r in rows.groupBy(rollups.day_label())
             .agg(F.count_distinct("customer_id").alias("c")).collect()}
    for r in approx.approx_daily_customers(rows).collect():
        e = exact[r.date]
        if e < 100:
            assert r.customers == e
        else:
            assert abs(r.customers - e) <= 0.05 * e


def test_upsert_without_a_broadcast_of_touched_ids(spark, sf001, tmp_path):
    raw = tables.raw_tickets(spark, sf001)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"), broadcast_ids=1)
    table.merge(raw.where(F.unix_micros("loaded_at") <= cut), "first")
    version = table.merge(raw.where(F.unix_micros("loaded_at") > cut), "second")
    assert_same_rows(table.processed(version).toPandas(),
                     duckdb_frame(reference_sql("upsert_processed_tickets"), sf001))


def test_an_empty_customer_id_counts_as_a_customer(spark):
    rows = spark.createDataFrame([("2026-11-02 01:00:00", c) for c in ("a", "b", "", "a")], "creation_date string, customer_id string")
    days = rows.select(F.to_timestamp("creation_date").alias("creation_date"), "customer_id")
    assert approx.approx_daily_customers(days).first().customers == 3


def test_upsert_stopped_part_way_starts_again(spark, sf0001, tmp_path, monkeypatch):
    raw = tables.raw_tickets(spark, sf0001)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.6)).first()[0]
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"))
    table.merge(raw.where(F.unix_micros("loaded_at") <= cut), "first")
    rest = raw.where(F.unix_micros("loaded_at") > cut)
    with monkeypatch.context() as stopped:
        stopped.setattr(upsert, "enrich_tickets", lambda state: state.select("no such column"))
        with pytest.raises(Exception):
            table.merge(rest, "second")
    assert table.version() == 0
    table.merge(rest, "second")
    expected = duckdb_frame(reference_sql("upsert_processed_tickets"), sf0001)
    assert_same_rows(table.processed().toPandas(), expected)
    assert table.compact() == 0
    table.merge(rest, "again")
    assert_same_rows(table.processed().toPandas(), expected)


def test_only_ids_of_changed_tickets_are_broadcast_when_the_state_is_read(spark, sf0001, tmp_path, capsys):
    raw = tables.raw_tickets(spark, sf0001)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    landed = F.unix_micros("loaded_at")
    # The second merge names about 800 tickets, far more than may be broadcast; few have stored versions.
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"), broadcast_ids=100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table.merge(raw.where(landed <= cut), "first")
        table.merge(raw.where(landed > cut), "second")
        state = table.state(1)
        capsys.readouterr()
        state.explain()
        plan = capsys.readouterr().out
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted_rows(state) == sorted_rows(latest_versions(raw))


def test_a_small_merge_stores_only_its_tickets(spark, sf0001, tmp_path):
    raw = tables.raw_tickets(spark, sf0001)
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"))
    table.merge(raw, "all")
    table.merge(raw.limit(3), "few")
    assert spark.read.parquet(str(tmp_path / "t/state/batch_id=1")).count() <= 3


def test_a_merge_for_one_customer_leaves_most_files_as_they_are(spark, sf001, tmp_path):
    raw = tables.raw_tickets(spark, sf001)
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"))
    table.merge(raw, "all")
    table.merge(raw.where("customer_id = 'CUST-002'"), "one customer")
    written = [p.name for p in (tmp_path / "t/processed/v=1").glob("customer_part=*")]
    # Versions of these tickets may name other customers.
    assert 1 <= len(written) <= 3
    assert len(list((tmp_path / "t/processed/v=0").glob("customer_part=*"))) == 16
    assert_same_rows(table.processed().toPandas(), duckdb_frame(reference_sql("upsert_processed_tickets"), sf001))


def test_older_states_stay_readable_after_compaction(spark, sf0001, tmp_path):
    raw = tables.raw_tickets(spark, sf0001)
    table = upsert.CurrentStateTable(spark, str(tmp_path / "t"))
    parts = raw.withColumn("n", F.ntile(4).over(Window.orderBy("loaded_at", "ticket_id"))).cache()
    for n in range(1, 5):
        table.merge(parts.where(F.col("n") == n).drop("n"), str(n))
    before = [sorted_rows(table.state(v)) for v in range(4)]
    assert table.compact() == 2
    assert [sorted_rows(table.state(v)) for v in range(4)] == before
