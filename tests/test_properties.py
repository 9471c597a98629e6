"""Random small ticket sets (made up by hypothesis) against a plain-Python statement of the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskmetrics.operators import enrich
from deskmetrics.operators.ranking import with_position
from deskmetrics.sources.schema import RAW_SCHEMA

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 11, 2, tzinfo=UTC)
TARGETS = {"Critical": 4, "High": 8, "Medium": 24, "Low": 48}

instants = st.one_of(st.none(), st.integers(0, 30 * 86_400 * 1_000_000).map(
    lambda us: BASE + dt.timedelta(microseconds=us)))
ticket = st.tuples(
    st.sampled_from(["T1", "T2", "T3"]),
    st.sampled_from(["C1", "C2", "c1", None]),
    st.sampled_from(["Low", "Medium", "High", "Critical", "critical", "Urgent", None]),
    instants,
    instants,
    st.one_of(st.none(), st.integers(0, 5)),
)


def whole_seconds(t):
    return math.floor(t.timestamp())


def expected_row(priority, created, resolved):
    hours = None
    if created is not None and resolved is not None:
        hours = (whole_seconds(resolved) - whole_seconds(created)) / 3600
    target = TARGETS.get(priority)
    if target is None:
        verdict = "Unknown"
    elif hours is not None and hours <= target:
        verdict = "Within SLA"
    else:
        verdict = "Breached SLA"
    hour = None if created is None else created.astimezone(UTC).hour
    weekday = None if created is None else (created.astimezone(UTC).isoweekday() % 7) + 1
    return hours, hour, weekday, verdict


def _key(row):
    return repr(tuple(round(v, 9) if isinstance(v, float) else v for v in row))


QUICK = dict(deadline=None, phases=[Phase.explicit, Phase.generate],
             suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(max_examples=15, **QUICK)
@given(st.lists(ticket, min_size=0, max_size=12))
def test_processing_matches_the_rules(spark, tickets):
    rows = [(tid, cust, "Billing", prio, "New", created, resolved, score, None, BASE)
            for tid, cust, prio, created, resolved, score in tickets]
    out = enrich.enrich_tickets(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    kept = [t for t in tickets if t[1] is not None]
    assert len(out) == len(kept)
    got = sorted(((r.ticket_id, r.customer_id, r.priority, r.resolution_time_hours, r.creation_hour,
                   r.creation_day, r.sla_status, r.total_tickets, r.sla_breaches) for r in out),
                 key=_key)
    per_customer = {}
    for tid, cust, prio, created, resolved, score in kept:
        n, b = per_customer.get(cust, (0, 0))
        per_customer[cust] = (n + 1, b + (expected_row(prio, created, resolved)[3] == "Breached SLA"))
    want = sorted(((tid, cust, prio, *expected_row(prio, created, resolved), *per_customer[cust])
                   for tid, cust, prio, created, resolved, score in kept), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and g[4:] == w[4:]
        assert (g[3] is None and w[3] is None) or math.isclose(g[3], w[3], abs_tol=1e-9)


@settings(max_examples=8, **QUICK)
@given(st.lists(st.integers(-1000, 1000), min_size=0, max_size=60, unique=True),
       st.integers(1, 9))
def test_positions_follow_a_plain_sort(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ranked = with_position(df, [F.col("v").desc()], partitions=partitions)
    got = [(r.position, r.v) for r in ranked.orderBy("position").collect()]
    assert got == list(enumerate(sorted(values, reverse=True), start=1))
