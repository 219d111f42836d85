"""Large reports, unusual text and storage addresses.  Damaged or odd text here is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyspark.plans import members, payments


def test_cohorts_after_the_end_are_left_out(spark, sf001):
    found = members.member_cohort_retention(spark, sf001, as_of="2026-01-05")
    assert found.agg(F.min("week_offset"), F.max("cohort_week")).first() == (0, dt.date(2026, 1, 5))


def test_refund_reasons_without_outer_white_space(spark, tmp_path):
    rows = [(1, " Broken\t", 1.0), (2, "broken\n", 2.0), (3, "\t", None)]
    spark.createDataFrame(rows, "refund_id long, reason string, amount double").select(
        "refund_id", F.lit(1).cast("long").alias("payment_id"), F.col("amount").cast("decimal(12,2)").alias("amount"),
        F.lit(None).cast("timestamp_ntz").alias("refunded_at"), "reason", F.lit("x").alias("operator")
    ).write.parquet(str(tmp_path / "refunds.parquet"))
    found = payments.refund_reason_counts(spark, str(tmp_path)).collect()
    assert {r.reason: r.n_refunds for r in found} == {"broken": 2, "(none)": 1}


def test_rollup_of_a_week_without_payments_has_its_total(spark, sf001):
    from tallyspark.plans.payments import segment_city_rollup
    (row,) = segment_city_rollup(spark, sf001, "2030-01-07").collect()
    assert tuple(row) == ("total", None, None, 0, 0)
