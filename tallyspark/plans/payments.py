"""Payment reports: weekly, daily and monthly paid amounts and their mixes.

Every report counts each payment once, as its latest delivery (see
``operators.deliveries``), and most keep only payments whose status,
trimmed and lower-cased, is ``paid``.  Plans share one shape:

1. dedup on payment_id (one shuffle, map-side combined);
2. aggregate by (period, shop_id) before touching the shop dimension, so
   the join sees one row per shop and period instead of one per payment;
3. join the shop dimension, which Spark broadcasts while its measured size is
   small, and finish the aggregation.

Windows only run over already aggregated rows (weeks x segments, weeks x
shops), never over raw payments.  Each report has a DuckDB statement
beside it stating the same result, used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import (hours_between, iso_weekday, month_start, parse_day, ts_literal,
                                           week_start)
from tallyspark.functions.rules import strip_space
from tallyspark.functions.records import record_struct
from tallyspark.functions.text import lower_trim, upper_trim
from tallyspark.operators.deliveries import latest_payments
from tallyspark.operators.joins import join_on_keys
from tallyspark.operators.ranks import exact_median, rank_positions
from tallyspark.plans.common import LATEST_CTE, MONEY, PAID_CTE, money_sum, paid_payments, safe_ratio, tables

DEFAULT_RUN_DATE = "2026-03-23"


def shop_segments(shops: DataFrame, normalise: bool = True) -> DataFrame:
    """shop_id -> segment (trimmed and upper-cased unless ``normalise`` is off)."""
    seg = upper_trim("segment") if normalise else F.col("segment")
    return shops.select("shop_id", seg.alias("segment"))


def _by_period_and_shop(paid: DataFrame, period) -> DataFrame:
    return (paid.groupBy(period.alias("period"), "shop_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))


# --------------------------------------------------------------------------
# segment_weekly_growth
# --------------------------------------------------------------------------

def weekly_segment_growth(payments: DataFrame, shops: DataFrame) -> DataFrame:
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    per_shop = _by_period_and_shop(paid, week_start("created_at"))
    weekly = (per_shop.join(shop_segments(shops), "shop_id", "left")
                      .groupBy(F.col("period").alias("week_start"), "segment")
                      .agg(F.sum("n").alias("n_payments"), money_sum("amt").alias("amount")))
    w = Window.partitionBy("segment").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_amount = F.lag("amount").over(w)
    growth = F.when((prev_week == F.date_sub("week_start", 7)) & (prev_amount != 0),
                    F.col("amount").cast("double") / prev_amount.cast("double") - 1)
    return weekly.select("week_start", "segment", "n_payments", "amount", growth.alias("growth_rate"))


def segment_weekly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly paid amount per shop segment with week-on-week growth."""
    payments, shops = tables(spark, root, "payments", "shops")
    return weekly_segment_growth(payments, shops)


SEGMENT_WEEKLY_GROWTH_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
w AS (
  SELECT date_trunc('week', p.created_at)::DATE AS week_start, upper(trim(s.segment)) AS segment,
         count(*) AS n_payments, coalesce(sum(p.amount), 0)::DECIMAL(22,2) AS amount
  FROM paid p LEFT JOIN shops s USING (shop_id) GROUP BY ALL)
SELECT a.week_start, a.segment, a.n_payments, a.amount,
       CASE WHEN b.amount <> 0 THEN a.amount::DOUBLE / b.amount::DOUBLE - 1 END AS growth_rate
FROM w a LEFT JOIN w b ON b.segment IS NOT DISTINCT FROM a.segment AND b.week_start = a.week_start - INTERVAL 7 DAY
"""


# --------------------------------------------------------------------------
# channel_mix_weekly
# --------------------------------------------------------------------------

def channel_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised channel's share of the weekly paid amount."""
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "channel", "amount", "created_at"])
    mix = (paid.groupBy(week_start("created_at").alias("week_start"), lower_trim("channel").alias("channel"))
               .agg(F.count(F.lit(1)).alias("n_payments"), money_sum("amount").alias("amount")))
    total = F.sum("amount").over(Window.partitionBy("week_start"))
    return mix.withColumn("share", safe_ratio(F.col("amount"), total))


CHANNEL_MIX_WEEKLY_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
m AS (SELECT date_trunc('week', created_at)::DATE AS week_start, lower(trim(channel)) AS channel,
             count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
      FROM paid GROUP BY ALL)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY week_start) <> 0
               THEN amount::DOUBLE / (sum(amount) OVER (PARTITION BY week_start))::DOUBLE END AS share
FROM m
"""


# --------------------------------------------------------------------------
# shop_topk_weekly
# --------------------------------------------------------------------------

def shop_topk_weekly(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top ``k`` shops by paid amount in each business week, ties by shop id.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so each task forwards at most k shops per week.
    """
    payments, shops = tables(spark, root, "payments", "shops")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    per_shop = (paid.groupBy(week_start("created_at").alias("week_start"), "shop_id")
                    .agg(money_sum("amount").alias("amount")))
    w = Window.partitionBy("week_start").orderBy(F.col("amount").desc(), F.col("shop_id").asc())
    top = per_shop.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = shops.select("shop_id", "shop_name")
    return (top.join(names, "shop_id", "left")
               .select("week_start", F.col("rank").cast("int").alias("rank"), "shop_id", "shop_name", "amount"))


SHOP_TOPK_WEEKLY_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
a AS (SELECT date_trunc('week', created_at)::DATE AS week_start, shop_id,
             coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount FROM paid GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY amount DESC, shop_id) AS rank FROM a)
SELECT r.week_start, r.rank::INT AS rank, r.shop_id, s.shop_name, r.amount
FROM r LEFT JOIN shops s USING (shop_id) WHERE r.rank <= 20
"""


# --------------------------------------------------------------------------
# shop_refund_rate
# --------------------------------------------------------------------------

def shop_refund_rate(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Refunded share of paid payments per shop over the four weeks before the run date."""
    payments, refunds = tables(spark, root, "payments", "refunds")
    d = parse_day(run_date)
    window = paid_payments(payments, ["payment_id", "shop_id", "created_at"], ("paid", "refunded"))
    window = window.where((F.col("created_at") >= ts_literal(d - dt.timedelta(days=28)))
                          & (F.col("created_at") < ts_literal(d)))
    per_payment = refunds.groupBy("payment_id").agg(F.sum("amount").alias("refunded"),
                                                     F.count(F.lit(1)).alias("n_ref"))
    joined = window.join(per_payment, "payment_id", "left")
    out = joined.groupBy("shop_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count("n_ref").alias("n_refunded"),
        money_sum("refunded").alias("refund_amount"))
    return out.withColumn("refund_rate", F.col("n_refunded") / F.col("n_payments"))


SHOP_REFUND_RATE_SQL = f"""
WITH {LATEST_CTE},
w AS (SELECT * FROM latest WHERE lower(trim(status)) IN ('paid', 'refunded')
      AND created_at >= TIMESTAMP '2026-03-23' - INTERVAL 28 DAY AND created_at < TIMESTAMP '2026-03-23'),
r AS (SELECT payment_id, sum(amount) AS refunded, count(*) AS n_ref FROM refunds GROUP BY 1)
SELECT w.shop_id, count(*) AS n_payments, count(r.n_ref) AS n_refunded,
       coalesce(sum(r.refunded), 0)::DECIMAL(22,2) AS refund_amount,
       count(r.n_ref)::DOUBLE / count(*) AS refund_rate
FROM w LEFT JOIN r USING (payment_id) GROUP BY 1
"""


# --------------------------------------------------------------------------
# shop_rank_in_segment
# --------------------------------------------------------------------------

def shop_rank_in_segment(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every shop within its segment by total paid amount (ties share a rank).

    rank = 1 + the number of shops of the segment with a greater amount, taken
    from ``operators.ranks``, so a segment holding most shops is ranked by many
    tasks.
    """
    payments, shops = tables(spark, root, "payments", "shops")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount"])
    per_shop = paid.groupBy("shop_id").agg(F.sum("amount").alias("amt"))
    ranked = (shops.select("shop_id", upper_trim("segment").alias("segment")).join(per_shop, "shop_id", "left")
                   .select("shop_id", "segment", F.coalesce("amt", F.lit(0)).cast(MONEY).alias("amount")))
    positions = rank_positions(ranked, ["segment"], "amount")
    greater = positions.select("segment", F.col("v").alias("amount"),
                               (F.col("n") - F.col("below") - F.col("w")).alias("greater"))
    out = join_on_keys(ranked, greater, ["segment", "amount"])
    return out.select("shop_id", "segment", "amount", (F.col("greater") + 1).cast("int").alias("rank"))


SHOP_RANK_IN_SEGMENT_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
a AS (SELECT shop_id, sum(amount) AS amt FROM paid GROUP BY 1),
s AS (SELECT s.shop_id, upper(trim(s.segment)) AS segment, coalesce(a.amt, 0)::DECIMAL(22,2) AS amount
      FROM shops s LEFT JOIN a USING (shop_id))
SELECT shop_id, segment, amount, (rank() OVER (PARTITION BY segment ORDER BY amount DESC))::INT AS rank FROM s
"""


# --------------------------------------------------------------------------
# shop_weekly_lag
# --------------------------------------------------------------------------

def shop_weekly_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per shop and week, paid amount beside the previous calendar week's amount."""
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    weekly = (paid.groupBy("shop_id", week_start("created_at").alias("week_start"))
                  .agg(money_sum("amount").alias("amount")))
    w = Window.partitionBy("shop_id").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7), F.lag("amount").over(w))
    out = weekly.withColumn("prev_amount", prev)
    return out.withColumn("change", (F.col("amount") - F.col("prev_amount")).cast("decimal(23,2)"))


SHOP_WEEKLY_LAG_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
a AS (SELECT shop_id, date_trunc('week', created_at)::DATE AS week_start,
             coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount FROM paid GROUP BY ALL)
SELECT a.shop_id, a.week_start, a.amount, b.amount AS prev_amount, (a.amount - b.amount)::DECIMAL(23,2) AS change
FROM a LEFT JOIN a b ON b.shop_id = a.shop_id AND b.week_start = a.week_start - INTERVAL 7 DAY
"""


# --------------------------------------------------------------------------
# daily_running_total
# --------------------------------------------------------------------------

def daily_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Daily paid amount per segment with a week-to-date total restarting each Monday."""
    payments, shops = tables(spark, root, "payments", "shops")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    per_shop = _by_period_and_shop(paid, F.to_date("created_at"))
    daily = (per_shop.join(shop_segments(shops), "shop_id", "left")
                     .groupBy(F.col("period").alias("day"), "segment")
                     .agg(money_sum("amt").alias("amount")))
    w = (Window.partitionBy("segment", week_start("day")).orderBy("day")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("week_to_date", F.sum("amount").over(w).cast(MONEY))


DAILY_RUNNING_TOTAL_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
d AS (SELECT p.created_at::DATE AS day, upper(trim(s.segment)) AS segment,
             coalesce(sum(p.amount), 0)::DECIMAL(22,2) AS amount
      FROM paid p LEFT JOIN shops s USING (shop_id) GROUP BY ALL)
SELECT day, segment, amount,
       (sum(amount) OVER (PARTITION BY segment, date_trunc('week', day) ORDER BY day))::DECIMAL(22,2) AS week_to_date
FROM d
"""


# --------------------------------------------------------------------------
# segment_city_rollup
# --------------------------------------------------------------------------

def segment_city_rollup(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Paid amount of the run date's week by segment and city, with subtotals and a total."""
    payments, shops = tables(spark, root, "payments", "shops")
    d = parse_day(run_date)
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    paid = paid.where((F.col("created_at") >= ts_literal(d - dt.timedelta(days=7)))
                      & (F.col("created_at") < ts_literal(d)))
    per_shop = paid.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    dims = shops.select("shop_id", upper_trim("segment").alias("segment"), upper_trim("city").alias("city"))
    sums = F.sum("n").alias("n_payments"), money_sum("amt").alias("amount")
    rolled = per_shop.join(dims, "shop_id", "left").rollup("segment", "city").agg(F.grouping_id().alias("gid"), *sums)
    parts = rolled.where("gid < 3").select(F.when(F.col("gid") == 0, "detail").otherwise("segment").alias("level"),
                                           "segment", "city", "n_payments", "amount")
    # the total has a row also for a week without payments
    total = per_shop.agg(*sums).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("segment"),
                                       F.lit(None).cast("string").alias("city"), F.coalesce("n_payments", F.lit(0)).alias("n_payments"), "amount")
    return parts.unionByName(total)


SEGMENT_CITY_ROLLUP_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT upper(trim(s.segment)) AS segment, upper(trim(s.city)) AS city, p.amount
      FROM paid p LEFT JOIN shops s USING (shop_id)
      WHERE p.created_at >= TIMESTAMP '2026-03-23' - INTERVAL 7 DAY AND p.created_at < TIMESTAMP '2026-03-23')
SELECT CASE grouping(segment, city) WHEN 0 THEN 'detail' WHEN 1 THEN 'segment' ELSE 'total' END AS level,
       segment, city, count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM p GROUP BY ROLLUP (segment, city)
"""


# --------------------------------------------------------------------------
# monthly_channel_pivot
# --------------------------------------------------------------------------

#: Channels that get their own column in the monthly pivot, in column order.
PIVOT_CHANNELS = ("wechat", "alipay", "card", "unionpay", "cash")


def monthly_channel_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Monthly paid amount with one column per channel, an other column and a total.

    The pivot is written as conditional sums over a fixed channel list, one
    aggregation pass with no extra job to discover the pivot values.
    """
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "channel", "amount", "created_at"])
    ch = lower_trim("channel")
    known = F.coalesce(ch.isin(*PIVOT_CHANNELS), F.lit(False))
    aggs = [money_sum(F.when(ch == c, F.col("amount"))).alias(c) for c in PIVOT_CHANNELS]
    aggs.append(money_sum(F.when(~known, F.col("amount"))).alias("other"))
    aggs.append(money_sum("amount").alias("total"))
    return paid.groupBy(month_start("created_at").alias("month")).agg(*aggs)


MONTHLY_CHANNEL_PIVOT_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT date_trunc('month', created_at)::DATE AS month, lower(trim(channel)) AS ch, amount FROM paid)
SELECT month,
  coalesce(sum(amount) FILTER (WHERE ch = 'wechat'), 0)::DECIMAL(22,2) AS wechat,
  coalesce(sum(amount) FILTER (WHERE ch = 'alipay'), 0)::DECIMAL(22,2) AS alipay,
  coalesce(sum(amount) FILTER (WHERE ch = 'card'), 0)::DECIMAL(22,2) AS card,
  coalesce(sum(amount) FILTER (WHERE ch = 'unionpay'), 0)::DECIMAL(22,2) AS unionpay,
  coalesce(sum(amount) FILTER (WHERE ch = 'cash'), 0)::DECIMAL(22,2) AS cash,
  coalesce(sum(amount) FILTER (WHERE ch IS NULL OR ch NOT IN ('wechat','alipay','card','unionpay','cash')), 0)::DECIMAL(22,2) AS other,
  coalesce(sum(amount), 0)::DECIMAL(22,2) AS total
FROM p GROUP BY 1
"""


# --------------------------------------------------------------------------
# weekday_hour_heatmap
# --------------------------------------------------------------------------

def weekday_hour_heatmap(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Paid payments by weekday and hour over the four weeks before the run date; all 168 cells."""
    (payments,) = tables(spark, root, "payments")
    d = parse_day(run_date)
    paid = paid_payments(payments, ["payment_id", "amount", "created_at"])
    paid = paid.where((F.col("created_at") >= ts_literal(d - dt.timedelta(days=28)))
                      & (F.col("created_at") < ts_literal(d)))
    cells = (paid.groupBy(iso_weekday("created_at").cast("int").alias("weekday"),
                          F.hour("created_at").cast("int").alias("hour"))
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    out = grid.join(cells, ["weekday", "hour"], "left")
    n = F.coalesce("n", F.lit(0))
    return out.select("weekday", "hour", n.alias("n_payments"),
                      F.coalesce("amt", F.lit(0)).cast(MONEY).alias("amount"),
                      (n / F.lit(4.0)).alias("avg_per_week"))


WEEKDAY_HOUR_HEATMAP_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT isodow(created_at) AS weekday, hour(created_at) AS hour, amount FROM paid
      WHERE created_at >= TIMESTAMP '2026-03-23' - INTERVAL 28 DAY AND created_at < TIMESTAMP '2026-03-23'),
g AS (SELECT w::INT AS weekday, h::INT AS hour FROM range(1, 8) t(w), range(0, 24) u(h))
SELECT g.weekday, g.hour, count(p.weekday) AS n_payments, coalesce(sum(p.amount), 0)::DECIMAL(22,2) AS amount,
       count(p.weekday) / 4.0 AS avg_per_week
FROM g LEFT JOIN p ON p.weekday = g.weekday AND p.hour = g.hour GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# amount_histogram
# --------------------------------------------------------------------------

def amount_bucket(amount) -> F.Column:
    """Logarithmic amount bucket, with null, negative and zero apart."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (F.when(a.isNull(), "null").when(a < 0, "negative").when(a == 0, "zero")
             .when(a < 10, "0-10").when(a < 100, "10-100").when(a < 1000, "100-1000")
             .when(a < 10000, "1000-10000").otherwise("10000+"))


def amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Paid amounts per segment in fixed logarithmic buckets, with each bucket's share."""
    payments, shops = tables(spark, root, "payments", "shops")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount"])
    per_shop = (paid.groupBy("shop_id", amount_bucket("amount").alias("bucket"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    hist = (per_shop.join(shop_segments(shops), "shop_id", "left")
                    .groupBy("segment", "bucket")
                    .agg(F.sum("n").alias("n_payments"), money_sum("amt").alias("amount")))
    seg_total = F.sum("n_payments").over(Window.partitionBy("segment"))
    return hist.withColumn("share", F.col("n_payments").cast("double") / seg_total)


AMOUNT_HISTOGRAM_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT upper(trim(s.segment)) AS segment,
        CASE WHEN p.amount IS NULL THEN 'null' WHEN p.amount < 0 THEN 'negative' WHEN p.amount = 0 THEN 'zero'
             WHEN p.amount < 10 THEN '0-10' WHEN p.amount < 100 THEN '10-100' WHEN p.amount < 1000 THEN '100-1000'
             WHEN p.amount < 10000 THEN '1000-10000' ELSE '10000+' END AS bucket, p.amount
      FROM paid p LEFT JOIN shops s USING (shop_id)),
h AS (SELECT segment, bucket, count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount FROM p GROUP BY ALL)
SELECT *, n_payments::DOUBLE / sum(n_payments) OVER (PARTITION BY segment) AS share FROM h
"""


# --------------------------------------------------------------------------
# late_arrival_summary
# --------------------------------------------------------------------------

def late_arrival_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per business week, deliveries that arrived after the week closed and the worst delay."""
    (payments,) = tables(spark, root, "payments")
    ws = week_start("created_at")
    week_end = F.date_add(ws, 7).cast("timestamp_ntz")
    rows = payments.select(ws.alias("week_start"),
                           (F.col("ingested_at") >= week_end).alias("late"),
                           hours_between("ingested_at", "created_at").alias("delay"))
    out = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.max("delay").alias("max_delay_hours"))
    return out.withColumn("late_share", F.col("n_late") / F.col("n_deliveries"))


LATE_ARRIVAL_SUMMARY_SQL = """
SELECT date_trunc('week', created_at)::DATE AS week_start, count(*) AS n_deliveries,
       count(*) FILTER (WHERE ingested_at >= date_trunc('week', created_at) + INTERVAL 7 DAY) AS n_late,
       max(epoch_us(ingested_at) - epoch_us(created_at)) / 3600000000.0 AS max_delay_hours,
       count(*) FILTER (WHERE ingested_at >= date_trunc('week', created_at) + INTERVAL 7 DAY)::DOUBLE / count(*) AS late_share
FROM payments GROUP BY 1
"""


# --------------------------------------------------------------------------
# duplicate_delivery_audit
# --------------------------------------------------------------------------

def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payments delivered more than once: counts, exact repeats, statuses and arrival span.

    Exact repeats are told by a digest of the whole row, in which null and empty
    text differ, so that long columns such as notes aren't shuffled.
    """
    (payments,) = tables(spark, root, "payments")
    row = F.to_json(F.struct(*payments.columns), {"ignoreNullFields": "false"})
    distinct = (payments.select("payment_id", "status", "ingested_at", F.unhex(F.sha2(row, 256)).alias("digest"))
                .groupBy("payment_id", "status", "ingested_at", "digest").agg(F.count(F.lit(1)).alias("copies")))
    per = distinct.groupBy("payment_id").agg(
        F.sum("copies").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    return per.where(F.col("n_deliveries") > 1).select(
        "payment_id", "n_deliveries", (F.col("n_deliveries") - F.col("n_distinct")).alias("n_exact_repeats"),
        "statuses", "first_ingested_at", "last_ingested_at")


DUPLICATE_DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM payments GROUP BY ALL)
SELECT payment_id, sum(copies)::BIGINT AS n_deliveries, (sum(copies) - count(*))::BIGINT AS n_exact_repeats,
       list_sort(list(DISTINCT status)) AS statuses, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM d GROUP BY payment_id HAVING sum(copies) > 1
"""


# --------------------------------------------------------------------------
# refund_reason_counts
# --------------------------------------------------------------------------

def refund_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Refunds and refunded amounts per reason, ignoring case and outer white space."""
    (refunds,) = tables(spark, root, "refunds")
    r = F.lower(strip_space("reason"))
    reason = F.when(r.isNull() | (r == ""), F.lit("(none)")).otherwise(r)
    return refunds.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_refunds"), money_sum("amount").alias("amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("n_null_amount"))


REFUND_REASON_COUNTS_SQL = """
SELECT coalesce(nullif(lower(trim(reason)), ''), '(none)') AS reason, count(*) AS n_refunds,
       coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount, count(*) FILTER (WHERE amount IS NULL) AS n_null_amount
FROM refunds GROUP BY 1
"""


# --------------------------------------------------------------------------
# device_channel_mix
# --------------------------------------------------------------------------

#: Keys of the JSON extra field, in column order.
EXTRA_KEYS = ["device", "coupon", "points"]


def parse_extra(col: str = "extra") -> F.Column:
    """The extra JSON object as struct(device, coupon, points); fields are null when not a valid object."""
    return record_struct(col, EXTRA_KEYS)


def device_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Paid payments by device (from the JSON extra field) and normalised channel."""
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "channel", "amount", "extra"])
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("extra"), "$.device", "variant"))
    parsed = paid.select(lower_trim("channel").alias("channel"), "amount", parse_extra().alias("x"),
                         (kind == "STRING").alias("named"))
    device = F.when(F.col("named"), F.col("x.device"))
    return parsed.groupBy(device.alias("device"), "channel").agg(
        F.count(F.lit(1)).alias("n_payments"), money_sum("amount").alias("amount"),
        F.count(F.when(F.col("x.coupon").isNotNull(), 1)).alias("with_coupon"))


DEVICE_CHANNEL_MIX_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
j AS (SELECT *, CASE WHEN json_valid(extra) THEN extra END AS x FROM paid),
o AS (SELECT *, CASE WHEN json_type(x) = 'OBJECT' THEN x END AS obj FROM j),
p AS (SELECT CASE WHEN json_type(obj, '$.device') = 'VARCHAR' THEN obj ->> '$.device' END AS device,
             lower(trim(channel)) AS channel, amount,
             coalesce(json_type(obj, '$.coupon'), 'NULL') <> 'NULL' AS coupon
      FROM o)
SELECT device, channel, count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount,
       count(*) FILTER (WHERE coupon) AS with_coupon
FROM p GROUP BY ALL
"""


# --------------------------------------------------------------------------
# payments_after_shop_close
# --------------------------------------------------------------------------

def payments_after_shop_close(spark: SparkSession, root: str) -> DataFrame:
    """Data quality: payments made at a shop on or after its closing date."""
    payments, shops = tables(spark, root, "payments", "shops")
    latest = latest_payments(payments, ["payment_id", "shop_id", "created_at", "status", "amount"])
    closed = shops.where(F.col("closed_on").isNotNull()).select("shop_id", "closed_on")
    return (latest.join(closed, "shop_id")
                  .where(F.to_date("created_at") >= F.col("closed_on"))
                  .select("payment_id", "shop_id", "closed_on", "created_at", "status", "amount"))


PAYMENTS_AFTER_SHOP_CLOSE_SQL = f"""
WITH {LATEST_CTE}
SELECT l.payment_id, l.shop_id, s.closed_on, l.created_at, l.status, l.amount
FROM latest l JOIN shops s USING (shop_id)
WHERE s.closed_on IS NOT NULL AND l.created_at::DATE >= s.closed_on
"""


# --------------------------------------------------------------------------
# unpaid_aging
# --------------------------------------------------------------------------

def unpaid_aging(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Age buckets of payments still pending at the run date, as known then, per segment."""
    payments, shops = tables(spark, root, "payments", "shops")
    d = parse_day(run_date)
    known = payments.where(F.col("ingested_at") < ts_literal(d))
    pending = (paid_payments(known, ["payment_id", "shop_id", "amount", "created_at"], ("pending",))
               .where(F.col("created_at") < ts_literal(d)))
    age = F.floor(hours_between(ts_literal(d), F.col("created_at")) / 24)
    bucket = (F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+"))
    per_shop = (pending.groupBy("shop_id", bucket.alias("bucket"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    return (per_shop.join(shop_segments(shops), "shop_id", "left")
                    .groupBy("segment", "bucket")
                    .agg(F.sum("n").alias("n_payments"), money_sum("amt").alias("amount")))


UNPAID_AGING_SQL = """
WITH latest AS (SELECT * FROM payments WHERE ingested_at < TIMESTAMP '2026-03-23'
                QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1),
p AS (SELECT upper(trim(s.segment)) AS segment,
             floor((epoch_us(TIMESTAMP '2026-03-23') - epoch_us(l.created_at)) / 86400000000.0) AS age, l.amount
      FROM latest l LEFT JOIN shops s USING (shop_id)
      WHERE lower(trim(l.status)) = 'pending' AND l.created_at < TIMESTAMP '2026-03-23')
SELECT segment, CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS bucket,
       count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM p GROUP BY ALL
"""


# --------------------------------------------------------------------------
# refund_delay_stats
# --------------------------------------------------------------------------

def refund_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """Refund delay after payment per segment: exact median, maximum, share within 7 days.

    The median comes from ``operators.ranks``, which splits each segment's
    delays into value ranges, so no segment is gathered in a single task.
    """
    refunds, payments, shops = tables(spark, root, "refunds", "payments", "shops")
    latest = latest_payments(payments, ["payment_id", "shop_id", "created_at"])
    delays = (refunds.select("payment_id", "refunded_at")
                     .join(latest, "payment_id")
                     .join(shop_segments(shops), "shop_id", "left")
                     .select("segment", hours_between("refunded_at", "created_at").alias("delay")))
    stats = delays.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_refunds"), F.max("delay").alias("max_delay_hours"),
        (F.count(F.when(F.col("delay") <= 168, 1)) / F.count(F.lit(1))).alias("within_7d_share"))
    med = exact_median(delays, ["segment"], "delay", "median_delay_hours")
    return (join_on_keys(stats, med, ["segment"], "left")
                 .select("segment", "n_refunds", "median_delay_hours", "max_delay_hours", "within_7d_share"))


REFUND_DELAY_STATS_SQL = f"""
WITH {LATEST_CTE},
d AS (SELECT upper(trim(s.segment)) AS segment,
             (epoch_us(r.refunded_at) - epoch_us(l.created_at)) / 3600000000.0 AS delay
      FROM refunds r JOIN latest l USING (payment_id) LEFT JOIN shops s ON s.shop_id = l.shop_id)
SELECT segment, count(*) AS n_refunds, median(delay) AS median_delay_hours, max(delay) AS max_delay_hours,
       count(*) FILTER (WHERE delay <= 168)::DOUBLE / count(*) AS within_7d_share
FROM d GROUP BY 1
"""


# --------------------------------------------------------------------------
# distinct payers, exact and approximate
# --------------------------------------------------------------------------

def _paying_members(spark: SparkSession, root: str) -> DataFrame:
    payments, shops = tables(spark, root, "payments", "shops")
    paid = paid_payments(payments, ["payment_id", "shop_id", "member_id", "created_at"])
    paid = paid.where(F.col("member_id").isNotNull())
    return (paid.join(shop_segments(shops, normalise=False), "shop_id", "left")
                .select(week_start("created_at").alias("week_start"), "segment", "member_id"))


def distinct_payers_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct paying members per business week and shop segment (as stored)."""
    rows = _paying_members(spark, root)
    return rows.groupBy("week_start", "segment").agg(
        F.count_distinct("member_id").alias("n_payers"), F.count(F.lit(1)).alias("n_payments"))


def distinct_payers_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct paying members per week and segment from a HyperLogLog++ sketch.

    Each group keeps a fixed-size sketch (about 2^14 registers at 1% rsd),
    merged across tasks, so memory does not grow with the number of payers
    and the estimate does not depend on row order or partitioning.
    """
    rows = _paying_members(spark, root)
    return rows.groupBy("week_start", "segment").agg(
        F.approx_count_distinct("member_id", rsd).alias("n_payers_est"),
        F.count(F.lit(1)).alias("n_payments"))


DISTINCT_PAYERS_WEEKLY_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE}
SELECT date_trunc('week', p.created_at)::DATE AS week_start, s.segment,
       count(DISTINCT p.member_id) AS n_payers, count(*) AS n_payments
FROM paid p LEFT JOIN shops s USING (shop_id) WHERE p.member_id IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# amount_quantiles_approx
# --------------------------------------------------------------------------

def amount_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 2000) -> DataFrame:
    """Median, 90th and 99th percentile of paid amounts per shop, within 1/accuracy rank error.

    ``percentile_approx`` keeps a bounded, mergeable quantile summary per
    shop, so the hot shop is summarised in parts and merged, never sorted
    whole; every returned value is one of the shop's amounts.
    """
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount"]).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = paid.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("shop_id", "n", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                        for i, name in enumerate(["p50", "p90", "p99"])])


# --------------------------------------------------------------------------
# weekly_backfill
# --------------------------------------------------------------------------

def run_times(start: str, end: str, weekday: int = 0, at: str = "09:00") -> tuple[dt.datetime, dt.datetime]:
    """First and last scheduled run in [start, end]: ``weekday`` (0 = Monday) at ``at``."""
    lo, hi = parse_day(start), parse_day(end)
    hh, mm = (int(x) for x in at.split(":"))
    first = dt.datetime.combine(lo.date(), dt.time(hh, mm))
    first += dt.timedelta(days=(weekday - first.weekday()) % 7)
    if first < lo:
        first += dt.timedelta(days=7)
    last = dt.datetime.combine(hi.date(), dt.time(hh, mm))
    last -= dt.timedelta(days=(last.weekday() - weekday) % 7)
    if last > hi:
        last -= dt.timedelta(days=7)
    return first, last


def weekly_backfill(spark: SparkSession, root: str, start: str = "2025-01-13 09:00:00",
                    end: str = "2026-03-30 09:00:00", weekday: int = 0, at: str = "09:00",
                    lookback_days: int = 7, period_days: int = 7) -> DataFrame:
    """The weekly segment report for every scheduled run time in [start, end].

    Run times are every ``weekday`` (0 = Monday) at ``at``.  A payment
    belongs to every run R with R - lookback <= created_at < R.  Those runs
    are computed from created_at by arithmetic (at most ceil(lookback /
    period) of them), so no range join against a calendar is needed.
    """
    payments, shops = tables(spark, root, "payments", "shops")
    first, last = run_times(start, end, weekday, at)
    paid = paid_payments(payments, ["payment_id", "shop_id", "amount", "created_at"])
    period_us = period_days * 86_400_000_000
    anchor = ts_literal(first)
    # index of the first scheduled run strictly after created_at, counted from
    # the first run; wall-clock arithmetic, independent of the session zone
    since_first = F.timestamp_diff("MICROSECOND", anchor, F.col("created_at"))
    k0 = F.floor(since_first / F.lit(period_us)) + 1
    n_runs = -(-lookback_days // period_days)
    ks = F.sequence(k0, k0 + F.lit(n_runs - 1))
    runs = paid.select("shop_id", "amount", "created_at", F.explode(ks).alias("k"))
    runs = runs.withColumn("run_at", F.timestamp_add("MICROSECOND", F.col("k") * F.lit(period_us), anchor))
    runs = runs.where((F.col("run_at") >= ts_literal(first)) & (F.col("run_at") <= ts_literal(last))
                      & (F.col("created_at") >= F.col("run_at") - F.expr(f"INTERVAL {lookback_days} DAYS")))
    per_shop = runs.groupBy("run_at", "shop_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"), F.count("amount").alias("n_amt"))
    out = (per_shop.join(shop_segments(shops, normalise=False), "shop_id", "left")
                   .where(F.col("segment").isNotNull())
                   .groupBy("run_at", "segment")
                   .agg(F.sum("n").alias("n_payments"), F.sum("amt").alias("amt"),
                        F.sum("n_amt").alias("n_amt")))
    return out.select("run_at", "segment", "n_payments", F.coalesce("amt", F.lit(0)).cast(MONEY).alias("amount"),
                      F.when(F.col("n_amt") > 0, F.col("amt").cast("double") / F.col("n_amt")).alias("amount_mean"))


WEEKLY_BACKFILL_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
runs AS (SELECT unnest(generate_series(TIMESTAMP '2025-01-13 09:00:00', TIMESTAMP '2026-03-30 09:00:00', INTERVAL 7 DAY)) AS run_at)
SELECT r.run_at, s.segment, count(*) AS n_payments, coalesce(sum(p.amount), 0)::DECIMAL(22,2) AS amount,
       avg(p.amount)::DOUBLE AS amount_mean
FROM runs r JOIN paid p ON p.created_at >= r.run_at - INTERVAL 7 DAY AND p.created_at < r.run_at
JOIN shops s ON s.shop_id = p.shop_id
WHERE s.segment IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# payment_status_transitions
# --------------------------------------------------------------------------

def payment_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How payments move between statuses across re-deliveries.

    Each payment's deliveries (exact copies once) are ordered by arrival;
    every consecutive pair is a transition from the earlier status to the
    later one, both trimmed and lower-cased.  One row per (from_status,
    to_status) with its count and the number of distinct payments.  The
    window runs per payment, which has only a few deliveries.
    """
    (payments,) = tables(spark, root, "payments")
    deliveries = payments.select("payment_id", "ingested_at", lower_trim("status").alias("status")).distinct()
    prev = F.lag("status").over(Window.partitionBy("payment_id").orderBy("ingested_at"))
    pairs = deliveries.withColumn("from_status", prev).where(F.col("from_status").isNotNull())
    return pairs.groupBy("from_status", F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("n_transitions"), F.count_distinct("payment_id").alias("n_payments"))


PAYMENT_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT payment_id, ingested_at, lower(trim(status)) AS status FROM payments),
k AS (SELECT *, lag(status) OVER (PARTITION BY payment_id ORDER BY ingested_at) AS from_status FROM d)
SELECT from_status, status AS to_status, count(*) AS n_transitions, count(DISTINCT payment_id) AS n_payments
FROM k WHERE from_status IS NOT NULL GROUP BY ALL
"""


# --------------------------------------------------------------------------
# currency_mix_weekly
# --------------------------------------------------------------------------

def currency_mix_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Paid payments and amounts per business week and currency (trimmed, upper case).

    Amounts are stored unconverted, so a week that mixes currencies cannot be
    summed into one total; this report shows where that happens.  share is the
    currency's part of the week's paid payments (by count).
    """
    (payments,) = tables(spark, root, "payments")
    paid = paid_payments(payments, ["payment_id", "currency", "amount", "created_at"])
    mix = (paid.groupBy(week_start("created_at").alias("week_start"), upper_trim("currency").alias("currency"))
               .agg(F.count(F.lit(1)).alias("n_payments"), money_sum("amount").alias("amount")))
    total = F.sum("n_payments").over(Window.partitionBy("week_start"))
    return mix.withColumn("share", F.col("n_payments").cast("double") / total)


CURRENCY_MIX_WEEKLY_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
m AS (SELECT date_trunc('week', created_at)::DATE AS week_start, upper(trim(currency)) AS currency,
             count(*) AS n_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount FROM paid GROUP BY ALL)
SELECT *, n_payments::DOUBLE / sum(n_payments) OVER (PARTITION BY week_start) AS share FROM m
"""


# --------------------------------------------------------------------------
# refund_reconciliation
# --------------------------------------------------------------------------

def refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose refunds disagree with their status or amount, and refunds without a payment.

    One row per payment and issue: ``no_payment``, ``no_refund`` (marked as
    refunded, none booked), ``wrong_status`` (refunds booked, not marked) and
    ``over_refunded``.
    """
    payments, refunds = tables(spark, root, "payments", "refunds")
    latest = latest_payments(payments, ["payment_id", "shop_id", "status", "amount"]).select(
        "payment_id", "shop_id", lower_trim("status").alias("status"), "amount", F.lit(True).alias("known"))
    booked = refunds.groupBy("payment_id").agg(F.count(F.lit(1)).alias("n"), money_sum("amount").alias("sum"))
    both = latest.join(booked, "payment_id", "full").withColumns({
        "n_refunds": F.coalesce("n", F.lit(0)), "refund_amount": F.coalesce("sum", F.lit(0)).cast(MONEY)})
    refunded = F.col("status") == "refunded"
    issues = F.when(F.col("known").isNull(), F.array(F.lit("no_payment"))).otherwise(F.array_compact(F.array(
        F.when(refunded & (F.col("n_refunds") == 0), "no_refund"),
        F.when(~refunded & (F.col("n_refunds") > 0), "wrong_status"),
        F.when(F.col("refund_amount") > F.abs("amount"), "over_refunded"))))
    return both.select("payment_id", F.explode(issues).alias("issue"), "shop_id", "status", "amount",
                       "n_refunds", "refund_amount")


REFUND_RECONCILIATION_SQL = f"""
WITH {LATEST_CTE},
r AS (SELECT payment_id, count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total FROM refunds GROUP BY 1),
b AS (SELECT payment_id, p.payment_id IS NOT NULL AS known, shop_id, lower(trim(status)) AS status, amount,
             coalesce(n, 0) AS n_refunds, coalesce(total, 0)::DECIMAL(22,2) AS refund_amount
      FROM latest p FULL JOIN r USING (payment_id)),
i AS (SELECT 'no_payment' AS issue, * FROM b WHERE NOT known
      UNION ALL SELECT 'no_refund', * FROM b WHERE known AND status = 'refunded' AND n_refunds = 0
      UNION ALL SELECT 'wrong_status', * FROM b WHERE known AND status <> 'refunded' AND n_refunds > 0
      UNION ALL SELECT 'over_refunded', * FROM b WHERE known AND refund_amount > abs(amount))
SELECT payment_id, issue, shop_id, status, amount, n_refunds, refund_amount FROM i
"""
