"""Streaming jobs on small landing folders built by the tests (rows are made up)."""

import datetime as dt
import os

import pytest

from deskmetrics.operators import enrich, rollups, versions
from deskmetrics.sources.schema import RAW_SCHEMA
from deskmetrics.streaming import jobs
from deskmetrics.streaming.sinks import BatchFolderSink, compact, read_current, read_latest_per_key

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2026, 11, day, hour, minute, tzinfo=UTC)


def row(tid, cust, prio, status, created, resolved, score, loaded):
    return (tid, cust, "Billing", prio, status, created, resolved, score, None, loaded)


# Made-up tickets: T1 lands open, then resolved; an older export of T1 lands last.
FIRST = [row("T1", "C1", "High", "New", ts(2, 1), None, None, ts(2, 2)),
         row("T2", "C2", "Low", "Closed", ts(2, 3), ts(2, 5), 4, ts(2, 6)),
         row("T3", None, "Critical", "New", ts(2, 4), None, None, ts(2, 6))]
SECOND = [row("T1", "C1", "High", "Resolved", ts(2, 1), ts(2, 7), 5, ts(3, 1)),
          row("T4", "C1", "Urgent", "Escalated", None, None, 0, ts(3, 2)),
          row("T4", "C1", "Urgent", "Escalated", None, None, 0, ts(3, 2))]
LATE = [row("T1", "C1", "High", "In Progress", ts(2, 1), None, None, ts(2, 12))]


def land(spark, path, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def all_rows():
    return FIRST + SECOND + LATE


def test_rollup_stream_restarts_without_double_counting(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    land(spark, landing, FIRST)
    jobs.await_all(jobs.start_rollup(spark, "daily_metrics", landing, sink, ckpt))
    land(spark, landing, SECOND)
    land(spark, landing, LATE)
    jobs.await_all(jobs.start_rollup(spark, "daily_metrics", landing, sink, ckpt,
                                     max_files_per_trigger=1))
    jobs.await_all(jobs.start_rollup(spark, "daily_metrics", landing, sink, ckpt))
    got = sorted(map(tuple, jobs.read_rollup(spark, "daily_metrics", sink).collect()), key=repr)
    batch = rollups.daily_metrics(enrich.judged_tickets(spark.createDataFrame(all_rows(), RAW_SCHEMA)))
    assert got == sorted(map(tuple, batch.collect()), key=repr)


def test_older_version_landing_late_does_not_win(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    for rows in (FIRST, SECOND, LATE):
        land(spark, landing, rows)
    jobs.await_all(jobs.start_latest_versions(spark, landing, sink, ckpt, max_files_per_trigger=1))
    got = {r.ticket_id: r for r in jobs.read_latest_versions(spark, sink).collect()}
    assert got["T1"].status == "Resolved"
    assert sorted(got) == ["T1", "T2", "T3", "T4"]
    expected = versions.latest_versions(spark.createDataFrame(all_rows(), RAW_SCHEMA))
    assert sorted(map(tuple, got.values())) == sorted(map(tuple, expected.collect()))


def test_alerts_cover_every_breaching_arrival(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    for rows in (FIRST, SECOND, LATE):
        land(spark, landing, rows)
    jobs.await_all(jobs.start_breach_alerts(spark, landing, sink, ckpt, max_files_per_trigger=1))
    alerts = sorted((r.ticket_id, r.loaded_at) for r in jobs.read_breach_alerts(spark, sink).collect())
    # T1 open (breach), T1 resolved after 6 h (within 8 h), T1 late export open (breach).
    assert alerts == [("T1", ts(2, 2).replace(tzinfo=None)), ("T1", ts(2, 12).replace(tzinfo=None))]


def test_batch_folder_is_stored_once_when_a_batch_is_replayed(spark, tmp_path):
    path = str(tmp_path / "sink")
    sink = BatchFolderSink(path)
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sink(df, 0)
    sink(df, 0)
    sink(spark.createDataFrame([("a", 5)], "k string, v int"), 1)
    got = sorted(map(tuple, read_latest_per_key(spark, path, df.schema, ["k"]).collect()))
    assert got == [("a", 5), ("b", 2)]


def test_windows_close_after_the_lateness_allowance(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    arrivals = [
        ("W1", ts(2, 1, 10), ts(2, 1, 30)),
        ("W2", ts(2, 9, 0), ts(2, 9, 5)),    # moves the watermark past the 01:00 window
        ("W3", ts(2, 1, 20), ts(2, 10)),     # late, but the window is still open: counted
        ("W4", ts(2, 12, 0), ts(2, 12, 1)),  # the 01:00 window is written and closed
        ("W5", ts(2, 1, 40), ts(2, 13)),     # its window was already written: dropped
        ("W6", ts(2, 14, 0), ts(2, 14, 1)),  # keeps the 14:00 window open
    ]
    for tid, created, loaded in arrivals:
        land(spark, landing, [row(tid, "C1", "Low", "New", created, None, None, loaded)])
    jobs.await_all(jobs.start_windowed_breaches(spark, landing, sink, ckpt, lateness="1 hour",
                                                max_files_per_trigger=1))
    got = jobs.read_windowed_breaches(spark, sink).orderBy("window_start").collect()
    assert [(r.window_start.hour, r.total_tickets, r.sla_breaches) for r in got] == [
        (1, 2, 2), (9, 1, 1), (12, 1, 1)]
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got)


def test_incremental_etl_matches_full_rebuild_after_a_stop(spark, tmp_path):
    from deskmetrics.plans.incremental import IncrementalEtl

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    etl = IncrementalEtl(spark, landing, out, max_files_per_trigger=1)

    def expected(rows):
        return sorted(map(tuple, enrich.enrich_tickets(
            spark.createDataFrame(rows, RAW_SCHEMA)).collect()), key=repr)

    def stored(name):
        return sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()), key=repr)

    land(spark, landing, FIRST)
    assert sorted(map(tuple, etl.run().collect()), key=repr) == expected(FIRST)
    assert etl.compact() is None
    land(spark, landing, SECOND)
    land(spark, landing, LATE)
    etl.catch_up()  # stopped before publishing
    assert etl.compact() == 1
    final = sorted(map(tuple, etl.run().collect()), key=repr)
    assert final == expected(all_rows())
    assert sorted(map(tuple, etl.run().collect()), key=repr) == final
    full = spark.createDataFrame(all_rows(), RAW_SCHEMA)
    daily = rollups.daily_metrics(enrich.enrich_tickets(full))
    assert stored("daily_metrics") == sorted(map(tuple, daily.collect()), key=repr)
    category = rollups.category_metrics(enrich.enrich_tickets(full))
    assert stored("category_metrics") == sorted(map(tuple, category.collect()), key=repr)


def test_compaction_keeps_content_and_later_batches_apply(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    land(spark, landing, FIRST)
    land(spark, landing, SECOND)
    jobs.await_all(jobs.start_latest_versions(spark, landing, sink, ckpt, max_files_per_trigger=1))
    jobs.await_all(jobs.start_rollup(spark, "customer_metrics", landing, f"{sink}-c", f"{ckpt}-c",
                                     max_files_per_trigger=1))
    before = sorted(map(tuple, jobs.read_latest_versions(spark, sink).collect()))
    assert jobs.compact_latest_versions(spark, sink) == 0
    assert jobs.compact_rollup(spark, "customer_metrics", f"{sink}-c") == 0
    assert sorted(map(tuple, jobs.read_latest_versions(spark, sink).collect())) == before
    land(spark, landing, LATE)
    jobs.await_all(jobs.start_latest_versions(spark, landing, sink, ckpt))
    jobs.await_all(jobs.start_rollup(spark, "customer_metrics", landing, f"{sink}-c", f"{ckpt}-c"))
    full = spark.createDataFrame(all_rows(), RAW_SCHEMA)
    assert sorted(map(tuple, jobs.read_latest_versions(spark, sink).collect())) == sorted(
        map(tuple, versions.latest_versions(full).collect()))
    got = sorted(map(tuple, jobs.read_rollup(spark, "customer_metrics", f"{sink}-c").collect()))
    assert got == sorted(map(tuple, enrich.customer_metrics(enrich.judged_tickets(full)).collect()))


def test_streamed_processed_tickets_see_later_tickets_of_their_customer(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    land(spark, landing, FIRST)
    jobs.await_all(jobs.start_enrichment(spark, landing, sink, ckpt))
    land(spark, landing, SECOND)
    land(spark, landing, LATE)
    jobs.await_all(jobs.start_enrichment(spark, landing, sink, ckpt, max_files_per_trigger=1))
    got = sorted(map(tuple, jobs.read_enriched(spark, sink).collect()), key=repr)
    full = enrich.enrich_tickets(spark.createDataFrame(all_rows(), RAW_SCHEMA))
    assert got == sorted(map(tuple, full.collect()), key=repr)
    # The first T1 row arrived alone, yet carries all five C1 rows seen since.
    assert {r.total_tickets for r in jobs.read_enriched(spark, sink).collect()
            if r.customer_id == "C1"} == {5}


def test_files_with_old_modification_times_are_read(spark, tmp_path):
    from deskmetrics.plans.incremental import IncrementalEtl

    landing = tmp_path / "landing"
    land(spark, str(landing), FIRST)
    IncrementalEtl(spark, str(landing), str(tmp_path / "out")).run()
    jobs.await_all(jobs.start_rollup(spark, "headline_kpis", str(landing), str(tmp_path / "sink"), str(tmp_path / "ckpt")))
    known = set(landing.glob("*.parquet"))
    land(spark, str(landing), SECOND)
    for path in set(landing.glob("*.parquet")) - known:
        then = path.stat().st_mtime - 8 * 86_400
        os.utime(path, (then, then))
    assert IncrementalEtl(spark, str(landing), str(tmp_path / "out")).run().count() == 5
    jobs.await_all(jobs.start_rollup(spark, "headline_kpis", str(landing), str(tmp_path / "sink"), str(tmp_path / "ckpt")))
    assert jobs.read_rollup(spark, "headline_kpis", str(tmp_path / "sink")).first().total_tickets == 5


def test_compaction_leaves_a_half_written_batch_alone(spark, tmp_path):
    path = str(tmp_path / "sink")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    sink = BatchFolderSink(path)
    sink(rows, 0)
    sink(rows.where("k = 'a'"), 1)  # its second file is still missing
    assert compact(spark, path, rows.schema, lambda stored: stored) == 0
    rows.where("k = 'b'").write.mode("append").parquet(f"{path}/batch_id=1")
    assert read_current(spark, path, rows.schema, lambda stored: stored).count() == 4


def test_incremental_run_stopped_between_its_two_writes(spark, tmp_path, monkeypatch):
    from deskmetrics.plans.incremental import IncrementalEtl

    landing = str(tmp_path / "landing")
    etl = IncrementalEtl(spark, landing, str(tmp_path / "out"))
    land(spark, landing, FIRST)
    etl.run()
    land(spark, landing, SECOND)
    with monkeypatch.context() as stopped:
        stopped.setattr(IncrementalEtl, "_parts", staticmethod(lambda rows: rows.select("no such column")))
        with pytest.raises(Exception):
            etl.catch_up()
    got = sorted(map(tuple, etl.run().collect()), key=repr)
    full = enrich.enrich_tickets(spark.createDataFrame(FIRST + SECOND, RAW_SCHEMA))
    assert got == sorted(map(tuple, full.collect()), key=repr)
    daily = rollups.daily_metrics(full)
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out/daily_metrics")).collect()), key=repr) == sorted(
        map(tuple, daily.collect()), key=repr)
