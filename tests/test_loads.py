"""Loads that rewrite only the weeks that new deliveries touch.  All deliveries are made up."""

import datetime as dt
import os
import tempfile

from tallyspark.plans import loads
from tallyspark.sources.tables import schema_of
from tests.test_streams import T0, _payment


def _table(df):
    return sorted(map(str, df.select("payment_id", "status", "created_at", "ingested_at", "week_start").collect()))


def _files(target):
    return {os.path.join(f, n): os.path.getmtime(os.path.join(f, n)) for f, _, names in os.walk(target) for n in names
            if n.startswith("part-") and "load=" in f}


def test_only_touched_weeks_are_rewritten(spark):
    h, d = dt.timedelta(hours=1), dt.timedelta(days=1)
    first = [_payment(i, T0 + i * d, T0 + i * d, "pending") for i in range(28)] + [_payment(90, T0 + 70 * d, T0 + 70 * d)]
    more = [_payment(3, T0 + 3 * d, T0 + 30 * d), _payment(3, T0 + 3 * d, T0 + 31 * d, "refunded"),   # week 0
            _payment(40, T0 + 40 * d, T0 + 40 * d), _payment(9, T0 + 9 * d, T0 + 8 * d, "failed"),    # new week; an older delivery
            _payment(90, T0 + 35 * d, T0 + 71 * d), first[20]]                                        # leaves its week empty; a copy
    df = lambda rows: spark.createDataFrame(rows, schema_of("payments"))
    target = tempfile.mkdtemp(prefix="by-week-")
    loads.apply_deliveries(spark, df(first), target)
    before = _files(target)
    found = {(r.week_start - T0.date()).days // 7: tuple(r)[1:] for r in loads.apply_deliveries(spark, df(more), target).collect()}
    assert found == {0: (7, 0, 1, True), 1: (7, 0, 0, False), 2: (7, 0, 0, False), 3: (7, 0, 0, False), 5: (2, 1, 1, True), 10: (0, 0, 0, True)}
    assert before.items() <= _files(target).items()
    whole = _table(loads.latest_payments_table(df(first + more)))
    assert _table(loads.payments_by_week(spark, target)) == whole
    again = loads.apply_deliveries(spark, df(more), target).collect()
    assert not any(r.rewritten for r in again) and _table(loads.payments_by_week(spark, target)) == whole
