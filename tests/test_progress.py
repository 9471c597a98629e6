"""Opening hours, shifts of breach rates and looking back in time, on small made-up rows."""

import math
import random
from datetime import date, datetime, timedelta, timezone
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmetrics.functions.openhours import OpeningHours
from deskmetrics.operators import progress, suggestions, timelines

UTC = timezone.utc


@pytest.mark.parametrize("hours", [
    OpeningHours(), OpeningHours(holidays=[date(2026, 12, 25), date(2026, 12, 26), date(2027, 1, 1)]),
    OpeningHours(8.5, 20, weekdays=(0, 2, 5, 6)), OpeningHours(0, 24, weekdays=range(7)),
])
def test_open_hours_equal_a_minute_count(spark, hours):
    rng = random.Random(4)
    start = datetime(2026, 12, 18, tzinfo=UTC)
    spans = [sorted(start + timedelta(minutes=rng.randrange(30_000)) for _ in range(2)) for _ in range(40)]

    def minutes(a, b):
        def is_open(t):
            return (t.weekday() in hours.weekdays and t.date() not in hours.holidays
                    and hours.opens <= t.hour + t.minute / 60 < hours.closes)
        return sum(is_open(a + timedelta(minutes=m)) for m in range(int((b - a).total_seconds()) // 60))

    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(spans)], "i int, a timestamp, b timestamp")
    found = rows.select("i", hours.between("a", "b").alias("there"), hours.between("b", "a").alias("back")).collect()
    for row in found:
        assert row.there == pytest.approx(minutes(*spans[row.i]) / 60)
        assert row.back == -row.there


def _plain_shifts(days):
    """Periods of one category, by the rule as stated: days are (date, tickets, breaches)."""
    n, b = sum(d[1] for d in days), sum(d[2] for d in days)
    scores = [0.0]
    for i in range(1, len(days)):
        m, c = sum(d[1] for d in days[:i]), sum(d[2] for d in days[:i])
        scores.append(abs(c - m * b / n) / math.sqrt(b * (n - b) / n) if 0 < b < n else 0.0)
    if max(scores) <= 1.358:
        return [(days[0][0], days[-1][0], n, 100 * b / n, max(scores))]
    cut = scores.index(max(scores))
    return _plain_shifts(days[:cut]) + _plain_shifts(days[cut:])


def _tickets(spark, rates, per_day=60, seed=1):
    """Made-up tickets whose chance to be late is ``rates[day]``, and those counts per day."""
    rng, rows, days = random.Random(seed), [], []
    for day, rate in enumerate(rates):
        opened = datetime(2026, 1, 1, 12, tzinfo=UTC) + timedelta(days=day)
        late = [rng.random() < rate for _ in range(per_day)]
        rows += [("Billing", "High", opened, opened + timedelta(hours=20 if x else 2)) for x in late]
        days.append((str(opened.date()), per_day, sum(late)))
    schema = "issue_category string, priority string, creation_date timestamp, resolution_date timestamp"
    return spark.createDataFrame(rows, schema), days


@pytest.mark.parametrize("rates", [[0.2] * 20 + [0.6] * 15 + [0.3] * 20, [0.4] * 40, [0.0] * 5, [1.0], [0.1, 0.9]])
def test_breach_rate_shifts_equal_the_plain_rule(spark, rates):
    tickets, days = _tickets(spark, rates)
    as_of = F.lit(datetime(2027, 1, 1, tzinfo=UTC))
    found = sorted(tuple(r)[1:] for r in progress.breach_rate_shifts(tickets, as_of).collect())
    expected = _plain_shifts(days)
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3:] for r in found] == [pytest.approx(r[3:]) for r in expected]


def test_planted_shifts_are_found_and_steady_rates_are_mostly_silent(spark):
    """The score may stray by chance in about one of twenty steady periods."""
    as_of = F.lit(datetime(2027, 1, 1, tzinfo=UTC))
    shifted, _ = _tickets(spark, [0.2] * 25 + [0.7] * 25)
    assert "2026-01-26" in {r.first_date for r in progress.breach_rate_shifts(shifted, as_of).collect()}
    steady = [_tickets(spark, [0.45] * 30, seed=s)[0].withColumn("issue_category", F.lit(f"c{s}")) for s in range(20)]
    periods = progress.breach_rate_shifts(reduce(DataFrame.unionByName, steady), as_of)
    assert periods.groupBy("issue_category").count().where("count > 1").count() <= 3


def test_tickets_before_their_target_are_left_out(spark):
    tickets, _ = _tickets(spark, [0.5] * 3, per_day=10)
    as_of = F.lit(datetime(2026, 1, 2, 20, tzinfo=UTC))
    assert progress.breach_rate_shifts(tickets, as_of).first().tickets == 20


def test_open_tickets_move_the_median(spark):
    opened = datetime(2026, 1, 1, tzinfo=UTC)
    done = [("Low", opened, opened + timedelta(hours=h)) for h in range(1, 11)]
    waiting = [("Low", opened, None)] * 10
    schema, as_of = "priority string, creation_date timestamp, resolution_date timestamp", F.lit(opened + timedelta(days=9))

    def median(rows):
        curve = progress.resolution_survival(spark.createDataFrame(rows, schema), as_of)
        return curve.where("unresolved_share <= 0.5").agg(F.min("hours")).first()[0]

    assert median(done) == 5
    assert median(done + waiting) == 10


def test_looking_back_over_days_equals_a_sorted_scan(spark):
    rng = random.Random(7)
    start = datetime(2026, 1, 1, tzinfo=UTC)
    rows = [("hot" if i % 3 else f"k{i % 5}", start + timedelta(minutes=rng.randrange(20_000)), i, rng.choice([-1, 1])) for i in range(600)]
    table = spark.createDataFrame(rows, "key string, at timestamp, i int, change int")
    last = timelines.latest_so_far(table, ["key"], ["at", "i"], F.when(F.col("i") % 4 == 0, F.col("at")), "last", before=True)
    total = timelines.total_so_far(last, ["key"], "at", "change", "total")
    for row in total.collect():
        mine = [r for r in rows if r[0] == row.key]
        seen = [r[1] for r in mine if (r[1], r[2]) < (row.at.astimezone(UTC), row.i) and r[2] % 4 == 0]
        assert (row.last and row.last.astimezone(UTC)) == max(seen, default=None)
        assert row.total == sum(r[3] for r in mine if r[1] <= row.at.astimezone(UTC))


def test_suggestions_find_every_single_edit(spark):
    """Ids are made up; each but the last two is one edit away from an account."""
    accounts = spark.createDataFrame([("CUST-1234",), ("É-7",), ("A",)], "customer_id string")
    typed = ["CUST-123", "CUST-12345", "CUST-1243", "CUST-1239", " cust-1234 ", "UCST-1234", "É7", "7-É", "", "CUST-2341", "CUST-4321"]
    raw = spark.createDataFrame([(c, f"T{i}") for i, c in enumerate(typed)] * 2, "customer_id string, ticket_id string")
    found = {(r.customer_id, r.suggested_customer_id): (r.edits, r.tickets) for r in suggestions.customer_id_suggestions(raw, accounts).collect()}
    near = typed[:6]
    assert found == {(c, "CUST-1234"): (0 if c == " cust-1234 " else 1, 1) for c in near} | {("É7", "É-7"): (1, 1), ("", "A"): (1, 1)}
