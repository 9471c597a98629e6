"""Breach risks rank and calibrate well on tickets the model hasn't seen, and use only what is known at opening."""

import pytest
from pyspark.sql import functions as F

from deskmetrics.operators import risk, states, versions
from deskmetrics.plans import queries
from deskmetrics.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_tickets_get_higher_risks(spark, data_root, folder):
    found = queries.breach_risk(spark, f"{data_root}/{folder}")
    assert found.dtypes == [("ticket_id", "string"), ("risk", "double"), ("late", "boolean")]
    rows = found.toPandas()
    assert rows.ticket_id.is_unique and rows.risk.between(0, 1).all()
    judged = rows[rows.late.notna()]
    late, ranks = judged.late.astype(bool), judged.risk.rank()
    n, m = late.sum(), (~late).sum()
    assert (ranks[late].sum() - n * (n + 1) / 2) / (n * m) >= 0.7
    assert abs(judged.risk.mean() - late.mean()) < 0.04


def test_risks_ignore_what_happens_after_opening(spark, sf0001):
    tickets = states.standardize_tickets(versions.latest_versions(tables.raw_tickets(spark, sf0001)))
    start = F.lit("2026-11-25 00:00:00").cast("timestamp")
    new, earlier = tickets.where(F.col("creation_date") >= start), tickets.where(F.col("loaded_at") < start)
    # Made-up outcomes: every new ticket is resolved at once.
    other = new.withColumns({"resolution_date": F.col("creation_date"), "status": F.lit("Closed"), "satisfaction_score": F.lit(5)})
    as_of = F.lit("2026-11-30 00:00:00").cast("timestamp")
    first, second = ({r.ticket_id: r for r in risk.breach_risk(rows, earlier, start, as_of).collect()} for rows in (new, other))
    assert {t: r.risk for t, r in first.items()} == pytest.approx({t: r.risk for t, r in second.items()})
    assert {r.late for r in first.values()} == {True, False, None} and {r.late for r in second.values()} == {False, None}


def test_without_earlier_tickets_every_risk_is_even(spark, sf0001):
    tickets = tables.raw_tickets(spark, sf0001)
    now = F.current_timestamp()
    rows = risk.breach_risk(tickets, tickets.limit(0), now, now).collect()
    assert rows and {r.risk for r in rows} == {0.5}
    assert risk.breach_risk(tickets.limit(0), tickets, now, now).count() == 0
