"""Erasing customers from stored tables, on small made-up rows."""

from datetime import datetime, timedelta, timezone

import pytest

from deskmetrics.operators.enrich import enrich_tickets
from deskmetrics.operators.rollups import category_metrics, daily_metrics
from deskmetrics.plans import erasure
from deskmetrics.plans.etl import run_etl
from deskmetrics.sources.schema import RAW_SCHEMA
from deskmetrics.sources.tables import ACCOUNT_SCHEMA, ACTIVITY_SCHEMA

OPENED = datetime(2026, 11, 2, 9, tzinfo=timezone.utc)
# (ticket, customer): T1 is known under its customer only in its first version; T3 comes twice.
TICKETS = [("T1", "CUST-001"), ("T1", None), ("T2", " cust-001"), ("T3", "CUST-002"), ("T3", "CUST-002"), ("T4", None),
           ("t1", "CUST-0011")]
ACTIVITIES = ["T1", "T1", "T2", "T3", "T4", "T9", "t1", None]


@pytest.fixture
def store(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    fields = RAW_SCHEMA.fieldNames()

    def ticket(i, name, customer):
        known = {"ticket_id": name, "customer_id": customer, "issue_category": f"c{i}", "priority": "High",
                 "creation_date": OPENED + timedelta(days=i), "loaded_at": OPENED + timedelta(days=i + 1)}
        return tuple(known.get(f) for f in fields)

    tickets = spark.createDataFrame([ticket(i, *t) for i, t in enumerate(TICKETS)], RAW_SCHEMA)
    tickets.selectExpr("*", "'kept' as note").write.parquet(f"{folder}/support_tickets.parquet")
    spark.createDataFrame([(i, t, 1, "Reply", OPENED) for i, t in enumerate(ACTIVITIES)], ACTIVITY_SCHEMA) \
        .write.parquet(f"{folder}/ticket_activity.parquet")
    spark.createDataFrame([(c, "A", None, None, OPENED) for c in ("CUST-001", "CUST-002", "CUST-0011")], ACCOUNT_SCHEMA) \
        .write.parquet(f"{folder}/customer_accounts.parquet")
    run_etl(spark, f"{folder}/support_tickets.parquet", out)
    return erasure.Erasure(spark, folder, out)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _assert_erased(spark, store, root):
    tickets = spark.read.parquet(f"{store.tables_dir}/support_tickets.parquet")
    assert sorted((r.ticket_id, r.customer_id, r.note) for r in tickets.where("customer_id is not null").collect()) == [
        ("T3", "CUST-002", "kept"), ("T3", "CUST-002", "kept"), ("t1", "CUST-0011", "kept")]
    assert [r.ticket_id for r in tickets.where("customer_id is null").collect()] == ["T4"]
    activities = spark.read.parquet(f"{store.tables_dir}/ticket_activity.parquet")
    assert sorted(r.activity_id for r in activities.collect()) == [3, 4, 5, 6, 7]
    processed = enrich_tickets(tickets)
    for name, expected in (("processed_tickets", processed), ("daily_metrics", daily_metrics(processed)),
                           ("category_metrics", category_metrics(processed))):
        assert _rows(spark.read.parquet(f"{store.output_root}/{name}")) == _rows(expected)
    # No stored file, staged ones included, still names the customer or its tickets.
    for file in root.rglob("*.parquet"):
        if file.is_file() and "journal" not in file.parts:
            text = repr(spark.read.parquet(str(file)).collect())
            assert "'T1'" not in text and "'T2'" not in text and "'CUST-001'" not in text


def test_nothing_of_an_erased_customer_remains(spark, store, tmp_path):
    sizes = {r.dataset: (r.rows_before, r.rows_after) for r in store.erase(["cust-001 "]).collect()}
    assert sizes == {"support_tickets": (7, 4), "ticket_activity": (8, 5), "customer_accounts": (3, 2),
                     "processed_tickets": (5, 3), "daily_metrics": (5, 3), "category_metrics": (5, 3)}
    _assert_erased(spark, store, tmp_path)


def test_erasing_again_or_unknown_ids_rewrites_nothing(spark, store, tmp_path):
    store.erase(["CUST-001"])
    files = {f for name in ("tables", "out/processed_tickets") for f in (tmp_path / name).rglob("*.parquet")}
    for ids in (["CUST-001"], ["CUST-777", ""], []):
        assert all(r.rows_before == r.rows_after for r in store.erase(ids).collect())
    assert files == {f for name in ("tables", "out/processed_tickets") for f in (tmp_path / name).rglob("*.parquet")}


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_a_stopped_run_can_be_repeated(spark, store, tmp_path, monkeypatch, stop_at):
    """Writes are numbered; the one at which the run stops has already destroyed what it replaces."""
    writes = []

    def stopping(df, path):
        writes.append(path)
        if len(writes) == stop_at:
            df.limit(0).write.mode("overwrite").parquet(path)
            raise RuntimeError("stopped")
        df.write.mode("overwrite").parquet(path)

    with monkeypatch.context() as stopped:
        stopped.setattr(erasure, "write_parquet", stopping)
        with pytest.raises(RuntimeError):
            store.erase(["CUST-001"])
    store.erase(["CUST-001"])
    _assert_erased(spark, store, tmp_path)
