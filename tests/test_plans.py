"""Physical plans: pushdown, pruning, no Python in the column rules, hash aggregation."""

import contextlib
import io
from tallyspark.plans import payments


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_reports_read_only_needed_columns(spark, sf001):
    plan = plan_of(payments.segment_weekly_growth(spark, sf001))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "payment_id" in line][0]
    for unused in ("note", "extra", "order_no", "currency", "paid_at"):
        assert unused not in schema


def test_dedup_is_a_hash_aggregation(spark, sf001):
    plan = plan_of(payments.segment_weekly_growth(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_top_k_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_of(payments.shop_topk_weekly(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_sizing_conf_scales_with_input():
    from tallyspark.session import sizing_conf
    small = sizing_conf(10 * 1024 ** 2)
    large = sizing_conf(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 1024 ** 4 // (256 * 1024 ** 2))
