"""Reports on who pays how often: visits, and distinct payers of any date range
from stored daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import week_start
from tallyspark.plans.common import LATEST_CTE, PAID_CTE, money_sum, paid_payments, tables
from tallyspark.session import new_work_dir

# --------------------------------------------------------------------------
# visits
# --------------------------------------------------------------------------


def _runs(rows: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Rows (began, ended, n, amount) of each key merged where one begins less than the gap after the one before ended."""
    order = Window.partitionBy(*keys).orderBy("began", "ended")
    new = F.lag("ended").over(order)
    apart = (new.isNull() | (F.col("began") >= new + F.expr(f"INTERVAL {gap_minutes} MINUTES"))).cast("int")
    return (rows.withColumn("apart", apart).withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "run").agg(F.min("began").alias("began"), F.max("ended").alias("ended"),
                                       F.sum("n").alias("n"), F.sum("amount").alias("amount")).drop("run"))


def payer_visits(payments: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Each visit of each member: member_id, began, ended, n (payments) and amount.

    Payments are first merged within each day, so that a member who pays all
    the time, such as a company account, is merged by many tasks and leaves few rows.
    """
    paid = paid_payments(payments, ["payment_id", "member_id", "created_at", "amount"]).where("member_id is not null")
    rows = paid.select("member_id", F.to_date("created_at").alias("day"), F.col("created_at").alias("began"),
                       F.col("created_at").alias("ended"), F.lit(1).alias("n"), "amount")
    return _runs(_runs(rows, ["member_id", "day"], gap_minutes).drop("day"), ["member_id"], gap_minutes)


def payer_visits_weekly(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    """Visits per business week; a visit belongs to the week in which it begins."""
    (payments,) = tables(spark, root, "payments")
    return payer_visits(payments, gap_minutes).groupBy(week_start("began").cast("date").alias("week_start")).agg(
        F.count("*").alias("n_visits"), F.sum("n").alias("n_payments"), F.count_if(F.col("n") > 1).alias("n_multi"),
        F.max("n").alias("max_payments"), money_sum("amount").alias("amount"))


PAYER_VISITS_WEEKLY_SQL = f"""
WITH {LATEST_CTE}, {PAID_CTE},
p AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL 60 MINUTE, true) AS apart FROM paid WHERE member_id IS NOT NULL
      WINDOW w AS (PARTITION BY member_id ORDER BY created_at)),
v AS (SELECT *, sum(apart::INT) OVER (PARTITION BY member_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS visit FROM p),
g AS (SELECT min(created_at) AS began, count(*) AS n, sum(amount) AS amount FROM v GROUP BY member_id, visit)
SELECT date_trunc('week', began)::DATE AS week_start, count(*) AS n_visits, sum(n)::BIGINT AS n_payments, count(*) FILTER (WHERE n > 1) AS n_multi,
       max(n) AS max_payments, coalesce(sum(amount), 0)::DECIMAL(22,2) AS amount
FROM g GROUP BY 1
"""

# --------------------------------------------------------------------------
# stored daily summaries of payers
# --------------------------------------------------------------------------

#: Logarithm of a summary's size: at most some 4 KB a day, and a standard error of 1.6%.
SKETCH_SIZE = 12


def daily_payers(payments: DataFrame) -> DataFrame:
    """``day``, ``n_payments`` and ``payers``, a distinct-count sketch of fixed size, for each day with payments."""
    paid = paid_payments(payments, ["payment_id", "member_id", "created_at"]).where("member_id is not null")
    return paid.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count("*").alias("n_payments"), F.hll_sketch_agg("member_id", F.lit(SKETCH_SIZE)).alias("payers"))


def payers_before(summaries: DataFrame, run_dates: Sequence[dt.date], days: Sequence[int]) -> DataFrame:
    """``n_payments`` and ``n_payers_est`` of the ``days`` before each run date, from daily summaries alone."""
    spark = summaries.sparkSession
    ranges = spark.createDataFrame([(r, n) for r in run_dates for n in days], "run_date date, days int")
    covered = ranges.select("run_date", "days", F.explode(F.sequence(F.date_sub("run_date", F.col("days")), F.date_sub("run_date", 1))).alias("day"))
    found = covered.join(summaries, "day").groupBy("run_date", "days").agg(
        F.sum("n_payments").alias("n_payments"), F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("n_payers_est"))
    return ranges.join(found, ["run_date", "days"], "left").fillna(0, ["n_payments", "n_payers_est"])


def payer_sketch_store(spark: SparkSession, root: str, store: str | None = None, first: str = "2025-01-13",
                       last: str = "2026-03-30", days: Sequence[int] = (7, 28, 91)) -> DataFrame:
    """Write the daily summaries to ``store`` and answer from them for every Monday from ``first`` to ``last``."""
    (payments,) = tables(spark, root, "payments")
    store = store or new_work_dir(spark, "daily-payers")
    daily_payers(payments).write.mode("overwrite").parquet(store)
    start = dt.date.fromisoformat(first)
    mondays = [start + dt.timedelta(days=i) for i in range(0, (dt.date.fromisoformat(last) - start).days + 1, 7)]
    return payers_before(spark.read.parquet(store), mondays, days)
