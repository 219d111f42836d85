"""Payment reports against DuckDB statements of the same results."""

import pytest

from tallyspark.plans import payments as P
from tests.compare import assert_same, duck

CASES = [
    (P.segment_weekly_growth, P.SEGMENT_WEEKLY_GROWTH_SQL),
    (P.channel_mix_weekly, P.CHANNEL_MIX_WEEKLY_SQL),
    (P.shop_topk_weekly, P.SHOP_TOPK_WEEKLY_SQL),
    (P.shop_refund_rate, P.SHOP_REFUND_RATE_SQL),
    (P.shop_rank_in_segment, P.SHOP_RANK_IN_SEGMENT_SQL),
    (P.refund_reconciliation, P.REFUND_RECONCILIATION_SQL),
    (P.shop_weekly_lag, P.SHOP_WEEKLY_LAG_SQL),
    (P.daily_running_total, P.DAILY_RUNNING_TOTAL_SQL),
    (P.segment_city_rollup, P.SEGMENT_CITY_ROLLUP_SQL),
    (P.monthly_channel_pivot, P.MONTHLY_CHANNEL_PIVOT_SQL),
    (P.weekday_hour_heatmap, P.WEEKDAY_HOUR_HEATMAP_SQL),
    (P.amount_histogram, P.AMOUNT_HISTOGRAM_SQL),
    (P.late_arrival_summary, P.LATE_ARRIVAL_SUMMARY_SQL),
    (P.duplicate_delivery_audit, P.DUPLICATE_DELIVERY_AUDIT_SQL),
    (P.refund_reason_counts, P.REFUND_REASON_COUNTS_SQL),
    (P.device_channel_mix, P.DEVICE_CHANNEL_MIX_SQL),
    (P.payments_after_shop_close, P.PAYMENTS_AFTER_SHOP_CLOSE_SQL),
    (P.unpaid_aging, P.UNPAID_AGING_SQL),
    (P.refund_delay_stats, P.REFUND_DELAY_STATS_SQL),
    (P.distinct_payers_weekly, P.DISTINCT_PAYERS_WEEKLY_SQL),
    (P.weekly_backfill, P.WEEKLY_BACKFILL_SQL),
    (P.payment_status_transitions, P.PAYMENT_STATUS_TRANSITIONS_SQL),
    (P.currency_mix_weekly, P.CURRENCY_MIX_WEEKLY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, scale, query, sql):
    from tests.compare import data_dir
    root = data_dir(scale)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("query,sql", [
    (P.late_arrival_summary, P.LATE_ARRIVAL_SUMMARY_SQL),
    (P.weekly_backfill, P.WEEKLY_BACKFILL_SQL),
    (P.refund_delay_stats, P.REFUND_DELAY_STATS_SQL),
    (P.unpaid_aging, P.UNPAID_AGING_SQL),
], ids=["late_arrival_summary", "weekly_backfill", "refund_delay_stats", "unpaid_aging"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, query, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(query(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_ranks_tell_large_amounts_apart(spark):
    """Amounts that are equal as doubles keep their own ranks."""
    from tallyspark.operators.ranks import rank_positions
    df = spark.sql("select 'a' as k, cast(x as decimal(22,2)) as v from values ('90071992547409930.01'), "
                   "('90071992547409930.02'), ('90071992547409930.02') as t(x)")
    assert sorted((str(r["v"]), r["below"], r["w"]) for r in rank_positions(df, ["k"], "v").collect()) == [
        ("90071992547409930.01", 0, 1), ("90071992547409930.02", 1, 2)]
