"""The command line writes a query's result as Parquet and runs streaming jobs."""

import pytest

from deskmetrics.__main__ import main, query_names
from deskmetrics.operators import enrich, rollups
from deskmetrics.plans import queries
from deskmetrics.sources.schema import RAW_SCHEMA
from deskmetrics.streaming import jobs
from tests.test_streaming import FIRST, SECOND, land


def test_query_command_writes_the_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "breaches")
    main(["query", "breach_by_priority", sf0001, out])
    written = sorted(map(tuple, spark.read.parquet(out).collect()), key=repr)
    expected = sorted(map(tuple, queries.breach_by_priority(spark, sf0001).collect()), key=repr)
    assert written == expected


def test_every_query_is_offered():
    names = query_names()
    assert "daily_metrics" in names and "open_ticket_backlog" in names
    assert all(not n.startswith("_") for n in names)


def test_stream_and_compact_commands(spark, tmp_path):
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    land(spark, landing, FIRST)
    land(spark, landing, SECOND)
    main(["stream", "hourly_counts", landing, sink, ckpt, "--once"])
    main(["compact", "hourly_counts", sink])
    got = sorted(map(tuple, jobs.read_rollup(spark, "hourly_counts", sink).collect()), key=repr)
    rows = enrich.judged_tickets(spark.createDataFrame(FIRST + SECOND, RAW_SCHEMA))
    assert got == sorted(map(tuple, rollups.hourly_counts(rows).collect()), key=repr)


def test_priorities_are_chosen_on_the_command_line(spark, sf0001, tmp_path):
    out = str(tmp_path / "low")
    main(["query", "filter_priorities", sf0001, out, "--priority", "Low", "--no-priority"])
    assert {r.priority for r in spark.read.parquet(out).select("priority").distinct().collect()} == {"Low", None}
    with pytest.raises(SystemExit):
        main(["query", "daily_metrics", sf0001, out, "--priority", "Low"])
