"""Readers and sinks on small tables written by the tests (rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deskmetrics.sources import sinks, tables
from deskmetrics.sources.schema import RAW_SCHEMA, SchemaError, TICKET_COLUMNS

UTC = dt.timezone.utc
ROWS = [
    ("T1", "C1", "Billing", "High", "Resolved", dt.datetime(2026, 11, 2, 1, 0, 0, 250000, tzinfo=UTC),
     dt.datetime(2026, 11, 2, 5, 0, tzinfo=UTC), 4, "Customer reported billing issue - Priority: High",
     dt.datetime(2026, 11, 2, 6, 0, tzinfo=UTC)),
    ("T2", None, " Storage", "Urgent", None, None, None, None, None,
     dt.datetime(2026, 11, 3, 0, 0, tzinfo=UTC)),
]


def test_wall_clock_tables_read_as_utc_instants(spark, tmp_path):
    path = str(tmp_path / "ntz")
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    ntz = raw.select(*[F.col(c).cast("timestamp_ntz").alias(c) if c.endswith(("_date", "_at")) else c
                       for c in raw.columns])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ntz.write.parquet(path)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        back = tables.scan_tickets(spark, path).orderBy("ticket_id").collect()
        instants = [r.creation_date for r in back]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.ticket_id for r in back] == ["T1", "T2"]
    assert instants[0] == dt.datetime(2026, 11, 2, 1, 0, 0, 250000)
    assert instants[1] is None


def test_scan_fails_on_a_missing_column(spark, tmp_path):
    path = str(tmp_path / "short")
    spark.createDataFrame(ROWS, RAW_SCHEMA).drop("status").write.parquet(path)
    with pytest.raises(SchemaError):
        tables.scan_tickets(spark, path)


def test_scan_returns_the_nine_columns_unchanged(spark, tmp_path):
    path = str(tmp_path / "raw")
    spark.createDataFrame(ROWS, RAW_SCHEMA).write.parquet(path)
    got = tables.scan_tickets(spark, path)
    assert got.columns == TICKET_COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        (r[:9] for r in spark.createDataFrame(ROWS, RAW_SCHEMA).collect()), key=repr)


def test_account_and_policy_readers_check_their_columns(spark, tmp_path):
    accounts = str(tmp_path / "accounts")
    spark.createDataFrame([("CUST-001", "Acme", "Basic", "us-east", None)],
                          "customer_id string, account_name string, support_plan string, "
                          "region string, created_at timestamp").write.parquet(accounts)
    assert tables.scan_accounts(spark, accounts).count() == 1
    policy = str(tmp_path / "policy")
    spark.createDataFrame([("Critical", 4)], "priority string, target_hours smallint").write.parquet(policy)
    assert tables.scan_policy(spark, policy).schema["target_hours"].dataType.typeName() == "integer"
    bad = str(tmp_path / "bad_policy")
    spark.createDataFrame([("Critical", "4h")], "priority string, target_hours string").write.parquet(bad)
    with pytest.raises(SchemaError):
        tables.scan_policy(spark, bad)


def test_second_write_replaces_the_first(spark, tmp_path):
    path = str(tmp_path / "tickets")
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    sinks.write_tickets(raw, path)
    sinks.write_tickets(raw.limit(1), path)
    assert tables.scan_raw(spark, path).count() == 1


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.applicationId = master, f"app-{master}"

    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in session that names no checkpoint folder."""

    def __init__(self, master):
        self.conf, self.sparkContext = _Conf(), _Context(master)


def test_local_sessions_without_a_shared_folder_get_one_folder_per_application():
    from deskmetrics.sources.scratch import shared_root
    local = _Session("local[2]")
    assert shared_root(local) == shared_root(local)
    with pytest.raises(RuntimeError):
        shared_root(_Session("yarn"))
