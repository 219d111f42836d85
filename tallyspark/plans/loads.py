"""Loads into base tables: the deduplicated payments table and new versions of
the member snapshot."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.calendar import week_start
from tallyspark.operators.deliveries import latest_payments
from tallyspark.plans.members import last_changes, merge_snapshot
from tallyspark.session import new_work_dir
from tallyspark.sinks.versions import read_latest, write_version
from tallyspark.sources.tables import read_table, schema_of


def latest_payments_table(payments: DataFrame) -> DataFrame:
    """One row per payment_id (its latest delivery), every column as stored, plus week_start."""
    cols = [f.name for f in schema_of("payments").fields]
    return latest_payments(payments, cols).withColumn("week_start", week_start("created_at"))


def load_latest_payments(spark: SparkSession, root: str, target: str,
                         max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write the payments base table to ``target``, partitioned by week_start.

    Fails before writing if the stored files' schema differs from the
    declared one.  A rerun replaces the table.  Rows are rebalanced on the week
    before the write: adaptive execution splits big weeks over several tasks
    and puts small ones together, so each week gets few files and none is
    funnelled through a single task.
    """
    payments = read_table(spark, root, "payments", strict=True)
    table = latest_payments_table(payments).hint("rebalance", "week_start")
    (table.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
          .partitionBy("week_start").parquet(target))
    return spark.read.parquet(target)


def payments_latest_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The loaded payments base table (written to ``target``, a new work folder by default)."""
    target = target or new_work_dir(spark, "payments-latest")
    table = load_latest_payments(spark, root, target)
    cols = [f.name for f in schema_of("payments").fields]
    return table.select(*cols, F.col("week_start").cast("date"))


PAYMENTS_LATEST_LOAD_SQL = """
SELECT *, date_trunc('week', created_at)::DATE AS week_start FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1
"""


# --------------------------------------------------------------------------
# applying new deliveries to the weeks that they touch
# --------------------------------------------------------------------------

def payments_by_week(spark: SparkSession, target: str) -> DataFrame | None:
    """The payments table at ``target`` as of its last load, or None before the first.

    A load writes whole weeks into a folder of its own.  The versioned table
    ``_weeks`` lists for each week the load that holds it, so readers see a load
    once it is complete, and files of other weeks are never touched.
    """
    weeks = read_latest(spark, f"{target}/_weeks")
    if weeks is None:
        return None
    held = [f"{target}/load={r['load']}/week_start={r['week_start']}" for r in
            weeks.where("n_payments > 0").select("load", F.col("week_start").cast("string")).collect()]
    schema = schema_of("payments")
    if not held:
        return spark.createDataFrame([], schema).withColumn("week_start", F.lit(None).cast("date"))
    return (spark.read.schema(schema.add("load", "string").add("week_start", "date")).option("basePath", target)
            .parquet(*held).drop("load"))


def apply_deliveries(spark: SparkSession, deliveries: DataFrame, target: str) -> DataFrame:
    """Bring the payments table at ``target`` up to date with ``deliveries``, rewriting only the weeks they change.

    Afterwards the table equals one made of all deliveries so far, in whatever
    order they were applied; applying some again changes nothing.  Returns, for
    each week held before or afterwards: week_start, n_payments, n_added,
    n_replaced (payments that were held, in any week, with an earlier delivery)
    and whether the week was rewritten.
    """
    new, held = latest_payments_table(deliveries), payments_by_week(spark, target)
    if held is None:
        held = new.limit(0)
    known = held.select(F.col("payment_id").alias("of"), F.col("ingested_at").alias("held_at"), F.col("week_start").alias("held_week"))
    load = uuid.uuid4().hex[:12]
    # kept apart from the table, since the weeks to rewrite and their rows both come from it
    news = f"{target}/_news/{load}"
    new.join(known, F.col("payment_id") == F.col("of"), "left").where("held_at is null or ingested_at > held_at").drop(
        "of", "held_at").write.parquet(news)
    news = spark.read.parquet(news)
    touched = news.select(F.explode(F.array("week_start", "held_week")).alias("week")).where("week is not null").distinct()
    weeks = [r["week"] for r in touched.collect()]  # business weeks, one row each

    rows = held.where(F.col("week_start").isin(weeks)).join(news.select("payment_id"), "payment_id", "left_anti")
    rows = rows.unionByName(news.drop("held_week"))
    if weeks:
        rows.hint("rebalance", "week_start").write.partitionBy("week_start").parquet(f"{target}/load={load}")
    before = read_latest(spark, f"{target}/_weeks")
    kept = None if before is None else before.where(~F.col("week_start").isin(weeks)).select("week_start", "load", "n_payments")
    counts = rows.groupBy("week_start").agg(F.count("*").alias("n")).select(F.col("week_start").alias("of"), "n")
    changed = touched.join(counts, F.col("week") == F.col("of"), "left").select(
        F.col("week").alias("week_start"), F.lit(load).alias("load"), F.coalesce("n", F.lit(0)).cast("long").alias("n_payments"))
    listed = spark.read.parquet(write_version(changed if kept is None else kept.unionByName(changed), f"{target}/_weeks"))

    moves = news.groupBy("week_start").agg(F.count_if(F.col("held_week").isNull()).alias("n_added"), F.count("held_week").alias("n_replaced"))
    stats = listed.join(moves, "week_start", "left").select(
        "week_start", "n_payments", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_added", "n_replaced")],
        (F.col("load") == load).alias("rewritten"))
    # a week that was empty before and still is has no row
    return stats.where("n_payments > 0 or rewritten")


def payments_incremental_load(spark: SparkSession, root: str, target: str | None = None,
                              cutoff: str = "2026-03-16 00:00:00") -> DataFrame:
    """Load the deliveries before ``cutoff``, then apply the others; returns what that changed in each week."""
    payments = read_table(spark, root, "payments", strict=True)
    target = target or new_work_dir(spark, "payments-by-week")
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    apply_deliveries(spark, payments.where(early), target)
    return apply_deliveries(spark, payments.where(~early), target)


PAYMENTS_INCREMENTAL_LOAD_SQL = """
WITH a AS (SELECT payment_id, ingested_at, date_trunc('week', created_at)::DATE AS w FROM payments
           QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1),
b AS (SELECT payment_id, ingested_at, date_trunc('week', created_at)::DATE AS w FROM payments WHERE ingested_at < TIMESTAMP '2026-03-16'
      QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ingested_at DESC) = 1),
j AS (SELECT a.w, b.w AS old_w, b.payment_id IS NULL AS added, b.ingested_at < a.ingested_at AS replaced FROM a LEFT JOIN b USING (payment_id)),
gone AS (SELECT DISTINCT old_w AS w FROM j WHERE replaced AND old_w <> w),
weeks AS (SELECT w FROM a UNION SELECT w FROM b)
SELECT weeks.w AS week_start, count(j.w) AS n_payments, count(*) FILTER (WHERE added) AS n_added, count(*) FILTER (WHERE replaced) AS n_replaced,
       coalesce(bool_or(added OR replaced), false) OR bool_or(gone.w IS NOT NULL) AS rewritten
FROM weeks LEFT JOIN j ON j.w = weeks.w LEFT JOIN gone ON gone.w = weeks.w GROUP BY 1
"""


def write_member_snapshot(spark: SparkSession, root: str, table_dir: str, cutoff: str | None = None) -> str:
    """Write the merged member snapshot as a new version of the table at ``table_dir``.

    The previous version stays intact until the new one is committed.
    Merging the same feed again gives an identical version.
    """
    members = read_table(spark, root, "members")
    updates = read_table(spark, root, "member_updates")
    return write_version(merge_snapshot(members, last_changes(updates, cutoff)), table_dir)
