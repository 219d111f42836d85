"""Visits and stored payer summaries.  All payments of the first test are made up."""

import datetime as dt
import random
from collections import defaultdict

from tallyspark.plans import payers
from tallyspark.sources.tables import schema_of
from tests.compare import duck
from tests.test_streams import T0, _payment


def test_visits_equal_plain_loops(spark):
    pick, rows = random.Random(4), []
    at = defaultdict(lambda: T0 - dt.timedelta(hours=3))
    for i in range(400):  # many gaps of exactly an hour, or just below; long visits go on past midnight
        member = pick.choice([1, 1, 1, 2, 3])
        at[member] += dt.timedelta(minutes=pick.choice([0, 5, 59, 60, 61, 300 if member > 1 else 30]))
        rows.append(_payment(i, at[member], at[member], member=member))
    want, last = [], {}
    for p in sorted(rows, key=lambda p: (p[2], p[8])):
        if p[2] in last and p[8] - last[p[2]] < dt.timedelta(hours=1):
            want[-1][2:] = [p[8], want[-1][3] + 1]
        else:
            want.append([p[2], p[8], p[8], 1])
        last[p[2]] = p[8]
    pick.shuffle(rows)
    found = payers.payer_visits(spark.createDataFrame(rows, schema_of("payments"))).collect()
    assert sorted([r.member_id, r.began, r.ended, r.n] for r in found) == sorted(want)


def test_stored_summaries_answer_any_range(spark, sf001):
    rows = payers.payer_sketch_store(spark, sf001, days=(7, 10, 91)).collect()
    exact = duck(sf001).execute("""
        WITH l AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1)
        SELECT created_at::DATE, member_id FROM l WHERE lower(trim(status)) = 'paid' AND member_id IS NOT NULL""").fetchall()
    errors = []
    for r in rows:
        within = [m for day, m in exact if r.run_date - dt.timedelta(days=r.days) <= day < r.run_date]
        assert r.n_payments == len(within)
        errors.append(abs(r.n_payers_est - len(set(within))) / max(1, len(set(within))))
    assert len(rows) == 64 * 3 and max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
