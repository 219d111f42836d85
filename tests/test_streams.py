"""Streams against batch computations, including restarts from a checkpoint.

All deliveries and changes here are made up for the tests.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.sources.tables import schema_of
from tallyspark.streaming import upserts, weekly

T0 = dt.datetime(2026, 1, 5, 9, 0)   # a Monday 09:00


def _payment(pid, created, ingested, status="paid", amount="10.00", member=1):
    return (pid, f"PO{pid}", member, 1001, "card", status, Decimal(amount), "CNY", created, None, ingested, None, None)


def _write_files(spark, folder, batches, schema):
    """One Parquet file per batch, with increasing file times (arrival order)."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
        for name in os.listdir(path):
            if name.startswith("part-"):
                src = os.path.join(path, name)
                dst = os.path.join(folder, f"f{i:03d}.parquet")
                os.rename(src, dst)
                os.utime(dst, (1_700_000_000 + i * 10,) * 2)


def test_weekly_stream_closes_each_week_once_across_restarts(spark):
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    week2 = T0 + 7 * d
    first = [_payment(1, T0 + h, T0 + 2 * h), _payment(2, T0 + d, T0 + d + h, "PAID "),
             _payment(3, T0 + 2 * d, T0 + 2 * d, "pending")]
    second = [_payment(4, week2 + h, week2 + 2 * h), _payment(5, T0 + 3 * d, week2 + h / 2)]          # late but in time
    third = [_payment(6, week2 + d, week2 + 7 * d + 2 * h, amount="5.00"),     # closes week 2
             _payment(7, T0 + 4 * d, week2 + 3 * d)]                           # too late for week 1
    root = tempfile.mkdtemp(prefix="weekly-")
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    schema = schema_of("payments")
    _write_files(spark, src, [first, second], schema)
    result = weekly.run_weekly_stream(spark, src, out, ckpt)
    assert [tuple(r) for r in result.collect()] == [(T0, 4, 3, Decimal("30.00"))]
    _write_files(spark, src, [first, second, third], schema)
    result = {r["week_start"]: tuple(r)[1:] for r in weekly.run_weekly_stream(spark, src, out, ckpt).collect()}
    assert result == {T0: (4, 3, Decimal("30.00")), week2: (1, 1, Decimal("10.00"))}


def test_weekly_stream_goes_on_after_a_file_out_of_order(spark):
    """An in-time delivery of a closed week comes together with newer ones: the stream leaves it to the repair."""
    h, d = dt.timedelta(hours=1), dt.timedelta(days=1)
    week2, week3 = T0 + 7 * d, T0 + 14 * d
    files = [[_payment(1, T0 + h, T0 + 2 * h)], [_payment(2, week2 + h, week2 + 2 * h)],             # closes week 1
             [_payment(3, T0 + d, T0 + d), _payment(4, week2 + d, week2 + 2 * d)],                   # 3 comes too late
             [_payment(5, week3 + h, week3 + 2 * h)],                                                # closes week 2
             [_payment(6, week2 + 2 * d, week2 + 3 * d), _payment(7, week3 + d, week3 + 8 * d)]]     # closes week 3
    root = tempfile.mkdtemp(prefix="weekly-order-")
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_files(spark, src, files[:2], schema_of("payments"))
    weekly.run_weekly_stream(spark, src, out, ckpt)
    _write_files(spark, src, files, schema_of("payments"))
    result = weekly.emitted_weeks(weekly.run_weekly_stream(spark, src, out, ckpt)).collect()
    got = {r["week_start"]: (r["n_emitted"], r["n_deliveries"]) for r in result}
    assert got.keys() == {T0, week2, week3} and {n for n, _ in got.values()} == {1}
    assert got[T0] == (1, 1) and got[week2][1] in (2, 3) and got[week3] == (1, 1)


def test_dedup_stream_keeps_first_arrival(spark):
    d = dt.timedelta(days=1)
    batches = [
        [_payment(1, T0, T0 + d, "pending"), _payment(1, T0, T0, "pending"), _payment(2, T0, T0)],
        [_payment(1, T0, T0 + 2 * d, "paid"), _payment(3, T0, T0 + 2 * d)],
        [_payment(2, T0, T0 + 90 * d, "refunded")],
    ]
    root = tempfile.mkdtemp(prefix="dedup-")
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_files(spark, src, batches[:2], schema_of("payments"))
    upserts.run_payments_dedup_stream(spark, src, out, ckpt)
    _write_files(spark, src, batches, schema_of("payments"))
    table = upserts.run_payments_dedup_stream(spark, src, out, ckpt)
    got = sorted((r["payment_id"], r["ingested_at"], r["status"]) for r in table.collect())
    assert got == [(1, T0, "pending"), (2, T0, "paid"), (3, T0 + 2 * d, "paid")]


def test_member_upsert_applies_changes_in_change_order(spark):
    members = spark.createDataFrame(
        [(1, "M1", "n1", "F", "Wuhan", "gold", T0, None, None), (2, "M2", "n2", "M", "Hefei", "bronze", T0, None, 1)],
        schema_of("members"))
    h = dt.timedelta(hours=1)
    c = schema_of("member_updates")
    batches = [
        [(10, 1, "U", T0 + 2 * h, "platinum", "Wuhan", "n1"), (11, 2, "D", T0 + 3 * h, None, None, None)],
        [(9, 1, "U", T0 + h, "silver", "X", "old"),               # older than change 10: ignored
         (8, 2, "I", T0 + 2 * h, "gold", "Y", "back"),             # older than the delete: no revival
         (12, 3, "I", T0 + h, "bronze", "Z", "new"), (12, 3, "I", T0 + h, "bronze", "Z", "new")],
    ]
    root = tempfile.mkdtemp(prefix="members-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    _write_files(spark, src, batches, c)
    table = upserts.run_member_upsert_stream(spark, members, src, os.path.join(root, "table"),
                                             os.path.join(root, "ckpt"))
    got = {r["member_id"]: (r["member_no"], r["level"], r["city"], r["nickname"]) for r in table.collect()}
    assert got == {1: ("M1", "platinum", "Wuhan", "n1"), 3: (None, "bronze", "Z", "new")}


def test_late_week_repair_replaces_streamed_weeks(spark):
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    week2 = T0 + 7 * d
    rows = [_payment(1, T0 + h, T0 + 2 * h), _payment(2, T0 + 2 * d, week2 + 3 * d),      # late for week 1
            _payment(3, week2 + h, week2 + 8 * d)]                                         # closes week 2
    payments = spark.createDataFrame(rows, schema_of("payments"))
    per_week = weekly.weekly_totals_batch(payments)
    streamed = per_week.select("week_start", F.col("streamed_deliveries").alias("n_deliveries"),
                               F.col("streamed_paid").alias("n_paid"), F.col("streamed_amount").alias("paid_amount"))
    differs = per_week.where(F.col("streamed_deliveries") != F.col("final_deliveries"))
    fixed = {r["week_start"]: tuple(r)[1:] for r in weekly.repair_weekly_table(spark, streamed, differs).collect()}
    assert fixed[T0] == (2, 2, Decimal("20.00"))
    assert fixed[week2] == (1, 1, Decimal("10.00"))


def test_late_week_repair_rewrites_the_weekly_table(spark):
    h, d = dt.timedelta(hours=1), dt.timedelta(days=1)
    week2, week3 = T0 + 7 * d, T0 + 14 * d
    rows = [_payment(1, T0 + h, T0 + 2 * h), _payment(2, T0 + 2 * d, week2 + 3 * d),      # late for week 1
            _payment(3, week2 + h, week2 + 8 * h), _payment(4, week3 + h, week3 + 2 * h)]  # closes week 2
    root = tempfile.mkdtemp(prefix="repair-")
    spark.createDataFrame(rows, schema_of("payments")).write.parquet(f"{root}/payments.parquet")
    found = weekly.late_week_repair(spark, root, f"{root}/weekly").collect()
    assert [(r["week_start"], r["streamed_deliveries"], r["final_deliveries"]) for r in found] == [(T0, 1, 2)]
    before, after = ({r["week_start"]: (r["n_deliveries"], r["paid_amount"]) for r in spark.read.parquet(
        f"{root}/weekly/v={v:08d}").collect()} for v in (1, 2))
    assert before == {T0: (1, Decimal("10.00")), week2: (1, Decimal("10.00"))}
    assert after == {T0: (2, Decimal("20.00")), week2: (1, Decimal("10.00"))}


def test_weekly_stream_does_not_depend_on_the_session_time_zone(spark):
    h = dt.timedelta(hours=1)
    d = dt.timedelta(days=1)
    week2 = T0 + 7 * d
    rows = [[_payment(1, T0 + h, T0 + 2 * h), _payment(2, week2 + h / 2, week2 + h / 2)],
            [_payment(3, T0 + 2 * d, week2 + h - dt.timedelta(microseconds=1)),     # last instant in time
             _payment(4, week2 + d, week2 + h)]]                                     # closes week 1
    root = tempfile.mkdtemp(prefix="weekly-tz-")
    src, out, ckpt = (os.path.join(root, n) for n in ("src", "out", "ckpt"))
    os.makedirs(src)
    _write_files(spark, src, rows, schema_of("payments"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        result = [tuple(r) for r in weekly.run_weekly_stream(spark, src, out, ckpt).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert result == [(T0, 2, 2, Decimal("20.00"))]
