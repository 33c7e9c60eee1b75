"""Training rows as of the time they were shown: histories of busy and quiet keys, and what it costs."""

import datetime as dt
import random

import pytest

from vitrine.plans import histories

START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LOG = "impression_id long, event_ts timestamp, ingest_ts timestamp, customer_id long, banner_id long, clicked int"
PROFILES = "customer_id long, updated_at timestamp, is_deleted boolean, age double, income double, is_prime_member int, customer_type string, region string"


def made_up_log(n: int) -> list[tuple]:
    """Made up for the test: a third of the rows have one customer, half one banner; some arrive days
    late, some before they were shown, and many times are a whole number of hours apart."""
    draw, rows = random.Random(5), []
    for i in range(n):
        shown = START + dt.timedelta(minutes=30 * draw.randrange(20 * 48))
        late = draw.choice([dt.timedelta(0), dt.timedelta(seconds=20), dt.timedelta(days=3), dt.timedelta(days=7), dt.timedelta(hours=-1)])
        rows.append((i, shown, shown + late, draw.choice([1, draw.randrange(2, 40), draw.randrange(2, 40)]), draw.choice([1, draw.randrange(2, 9)]), draw.randrange(2)))
    return rows


def made_up_profiles() -> list[tuple]:
    """Made up for the test: three versions of each customer, some of them deletions."""
    return [(c, START + dt.timedelta(days=6 * v + c % 5), (c + v) % 4 == 0, float(10 * c + v), 1.0, v % 2, "new", None) for c in range(1, 30) for v in range(3)]


def sent_rows(plan) -> int:
    """Rows written to shuffles by a plan that has run."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return sent_rows(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return sent_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(sent_rows(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("most_rows", [0, 300, 100_000])
def test_rows_know_what_was_known(spark, most_rows):
    log, profiles = made_up_log(1500), made_up_profiles()
    found = histories.as_of_shown(spark.createDataFrame(log, LOG), spark.createDataFrame(profiles, PROFILES), most_rows).collect()
    assert sorted(r.impression_id for r in found) == [r[0] for r in log]
    week = dt.timedelta(days=7)
    for r in found:
        i, shown, _, customer, banner, clicked = log[r.impression_id]
        known = [o for o in log if o[0] != i and shown - week <= o[2] < shown]
        for place, key, got in ((3, customer, (r.customer_shown, r.customer_clicks)), (4, banner, (r.banner_shown, r.banner_clicks))):
            same = [o[5] for o in known if o[place] == key]
            assert got == (len(same), sum(same))
        held = max((p for p in profiles if p[0] == customer and p[1] <= shown), key=lambda p: p[1], default=None)
        assert (r.age, r.is_prime_member, r.clicked) == ((held[3], held[5]) if held and not held[2] else (None, None)) + (clicked,)


def test_each_row_is_sent_once_for_each_key(spark):
    n = 3000
    found = histories.as_of_shown(spark.createDataFrame(made_up_log(n), LOG), spark.createDataFrame(made_up_profiles(), PROFILES))
    found.collect()
    assert 2 * n <= sent_rows(found._jdf.queryExecution().executedPlan()) < 2.3 * n
