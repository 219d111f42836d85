"""Weekly totals from the payment delivery stream, emitted when a week closes.

Weeks run from Monday 09:00 to the next Monday 09:00 by created_at.  A
delivery counts toward its week only if it arrives (ingested_at) before
the week's end plus the allowed lateness; a week closes, and is appended to
the output once, when a delivery arrives at or after that instant.

Plan: each micro-batch is first combined per partition and week
(``mapInPandas``), so the stateful step sees a handful of partial rows per
week instead of every delivery.  The arrival watermark (max ingested_at)
drives an event-time timeout per week in ``applyInPandasWithState``; on
timeout the week's totals are emitted and its state is dropped.  The file
sink and the checkpoint make the output exactly-once across restarts.

``late_week_repair`` finds the weeks whose streamed totals missed late
deliveries and gives the corrected totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tallyspark.functions.calendar import as_instant, from_wall_micros, wall_micros, week_start
from tallyspark.functions.text import status_is
from tallyspark.plans.common import MONEY, tables
from tallyspark.session import ensure_checkpoint_dir, new_work_dir, ship_package
from tallyspark.sinks.versions import committed_versions, read_latest, write_version
from tallyspark.sources.tables import schema_of

WEEK_OFFSET = "9 hours"          # weeks start Monday 09:00
LATENESS = "1 hour"              # deliveries count until the week's end plus this

# Weeks and close instants travel as wall-clock microseconds (zone-free); only
# the arrival column is an instant, because watermarks need one.
PARTIAL_SCHEMA = ("week_us bigint, n bigint, n_paid bigint, cents bigint, last_arrival timestamp, "
                  "close_us bigint")
OUTPUT_SCHEMA = "week_us bigint, n_deliveries bigint, n_paid bigint, paid_cents bigint"
STATE_SCHEMA = "n bigint, n_paid bigint, cents bigint"


def shifted_week_start(ts, offset: str = WEEK_OFFSET):
    """Start of the week containing ``ts`` for weeks that begin Monday + ``offset``."""
    shift = F.expr(f"INTERVAL {offset}")
    return (week_start(ts - shift).cast("timestamp_ntz") + shift)


def counted_deliveries(payments: DataFrame, offset: str = WEEK_OFFSET, lateness: str = LATENESS) -> DataFrame:
    """Deliveries with their week, close instant and whether they arrived in time."""
    ws = shifted_week_start(F.col("created_at"), offset)
    close = ws + F.expr("INTERVAL 7 DAYS") + F.expr(f"INTERVAL {lateness}")
    paid = status_is("status", "paid")
    return payments.select(
        ws.alias("week_start"), close.alias("close_at"), "ingested_at",
        paid.alias("paid"), F.when(paid, F.col("amount")).alias("paid_amount"),
        (F.col("ingested_at") < close).alias("in_time"))


#: Week key of heartbeat rows, which only carry arrival progress.
HEARTBEAT_WEEK = -(2 ** 62)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial totals per week within one partition of a micro-batch.

    Every partial row carries the partition's latest arrival, counted or
    not, so deliveries that arrive too late to count still advance the
    watermark; a partition without counted rows sends one heartbeat row.
    """
    cols = ["week_us", "n", "n_paid", "cents", "last_arrival", "close_us"]
    totals, latest = None, None
    for batch in batches:
        if batch.empty:
            continue
        arrived = batch["last_arrival"].max()
        latest = arrived if latest is None else max(latest, arrived)
        counted = batch[batch["in_time"]]
        counted = counted.assign(cents=counted["cents"].fillna(0).astype("int64"))
        totals = pd.concat([totals, counted[["week_us", "n", "n_paid", "cents", "close_us"]]]).groupby(
            "week_us", as_index=False, sort=False).agg(
            n=("n", "sum"), n_paid=("n_paid", "sum"), cents=("cents", "sum"), close_us=("close_us", "max"))
    if latest is None:
        return
    if totals.empty:
        totals = pd.DataFrame({"week_us": [HEARTBEAT_WEEK], "n": [0], "n_paid": [0], "cents": [0],
                               "close_us": [HEARTBEAT_WEEK]})
    yield totals.assign(last_arrival=latest)[cols]


def _close_weeks(key, pdfs: Iterator[pd.DataFrame], state):
    """Accumulate a week's partial totals; emit them once when the week times out."""
    if int(key[0]) == HEARTBEAT_WEEK:
        return
    if state.hasTimedOut:
        n, n_paid, cents = state.get
        state.remove()
        yield pd.DataFrame({"week_us": [int(key[0])], "n_deliveries": [n], "n_paid": [n_paid],
                            "paid_cents": [cents]})
    else:
        n, n_paid, cents = state.get if state.exists else (0, 0, 0)
        close = None
        for pdf in pdfs:
            n += int(pdf["n"].sum())
            n_paid += int(pdf["n_paid"].sum())
            cents += int(pdf["cents"].sum())
            close = int(pdf["close_us"].max())
        # the week closes once the arrival watermark (milliseconds) reaches its close instant, a whole hour
        closes = None if close is None else close // 1000 - 1
        if closes is not None and closes <= state.getCurrentWatermarkMs():
            # A file came out of order.  A week that is still held is put out now; the rows of a
            # week that was put out before are left to ``late_week_repair``.
            if state.exists:
                state.remove()
                yield pd.DataFrame({"week_us": [int(key[0])], "n_deliveries": [n], "n_paid": [n_paid],
                                    "paid_cents": [cents]})
            return
        state.update((n, n_paid, cents))
        if closes is not None:
            state.setTimeoutTimestamp(closes)


def weekly_totals_stream(deliveries: DataFrame, offset: str = WEEK_OFFSET, lateness: str = LATENESS) -> DataFrame:
    """Streaming plan: closed weeks' totals (week_start, n_deliveries, n_paid, paid_amount)."""
    ship_package(deliveries.sparkSession)
    rows = counted_deliveries(deliveries, offset, lateness).select(
        wall_micros("week_start").alias("week_us"), F.lit(1).cast("bigint").alias("n"),
        F.col("paid").cast("bigint").alias("n_paid"),
        (F.coalesce(F.col("paid_amount"), F.lit(0)) * 100).cast("bigint").alias("cents"),
        as_instant("ingested_at").alias("last_arrival"),
        wall_micros("close_at").alias("close_us"), "in_time")
    partial = rows.mapInPandas(_combine, PARTIAL_SCHEMA).withWatermark("last_arrival", "0 seconds")
    closed = partial.groupBy("week_us").applyInPandasWithState(
        _close_weeks, OUTPUT_SCHEMA, STATE_SCHEMA, "Append", GroupStateTimeout.EventTimeTimeout)
    return closed


def _weekly_output(df: DataFrame) -> DataFrame:
    return df.select(from_wall_micros("week_us").alias("week_start"), "n_deliveries", "n_paid",
                     (F.col("paid_cents").cast("decimal(22,0)") / 100).cast(MONEY).alias("paid_amount"))


def run_weekly_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Process every delivery file in ``source_dir`` (in arrival order) and return the
    output table.  Rerunning with the same checkpoint neither repeats nor loses a week."""
    stream = (spark.readStream.schema(schema_of("payments"))
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    query = (weekly_totals_stream(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).trigger(processingTime="200 milliseconds")
             .start(output_dir))
    drain(query)
    return _weekly_output(spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir))


def emitted_weeks(table: DataFrame) -> DataFrame:
    """Each week of the output table once, with the number of rows that it has there (``n_emitted``)."""
    return table.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_emitted"), F.sum("n_deliveries").alias("n_deliveries"), F.sum("n_paid").alias("n_paid"),
        F.sum("paid_amount").cast(MONEY).alias("paid_amount"))


def drain(query, timeout_s: float = 600.0) -> None:
    """Process every available file, then one batch without data so that the
    watermark reached by the last file closes its weeks, then stop."""
    import time
    query.processAllAvailable()
    seen = query.lastProgress["batchId"] if query.lastProgress else -1
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] > seen and progress["numInputRows"] == 0:
            break
        if query.exception() is not None:
            raise query.exception()
        time.sleep(0.2)
    else:
        query.stop()
        raise TimeoutError(f"the stream's closing batch did not end within {timeout_s:.0f} s")
    query.stop()


# --------------------------------------------------------------------------
# batch forms: what the stream emits, and the repair of late weeks
# --------------------------------------------------------------------------

def weekly_totals_batch(payments: DataFrame, offset: str = WEEK_OFFSET, lateness: str = LATENESS) -> DataFrame:
    """Streamed and final totals per week, computed over the whole table in one pass."""
    rows = counted_deliveries(payments, offset, lateness)
    return rows.groupBy("week_start", "close_at").agg(
        F.count(F.when(F.col("in_time"), 1)).alias("streamed_deliveries"),
        F.count(F.lit(1)).alias("final_deliveries"),
        F.count(F.when(F.col("in_time") & F.col("paid"), 1)).alias("streamed_paid"),
        F.count(F.when(F.col("paid"), 1)).alias("final_paid"),
        F.coalesce(F.sum(F.when(F.col("in_time"), F.col("paid_amount"))), F.lit(0)).cast(MONEY)
         .alias("streamed_amount"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY).alias("final_amount"))


def closed_weeks(payments: DataFrame, per_week: DataFrame) -> DataFrame:
    """What the stream has put out once it has read all of ``payments``, from their totals per week."""
    arrived = payments.agg(F.max("ingested_at")).first()[0]
    return (per_week
            .where((F.col("streamed_deliveries") > 0) & (F.col("close_at") <= F.lit(arrived).cast("timestamp_ntz")))
            .select("week_start", F.col("streamed_deliveries").alias("n_deliveries"),
                    F.col("streamed_paid").alias("n_paid"), F.col("streamed_amount").alias("paid_amount")))


def late_week_repair(spark: SparkSession, root: str, weekly_dir: str | None = None) -> DataFrame:
    """Weeks whose streamed totals differ from the totals over every delivery.

    Those weeks' rows in the versioned table at ``weekly_dir`` are replaced by
    the final totals, as a new version.  A table without versions, by default
    in a new work folder, first gets the totals that the stream puts out.
    """
    (payments,) = tables(spark, root, "payments")
    weekly_dir = weekly_dir or new_work_dir(spark, "weekly")
    ensure_checkpoint_dir(spark)
    per_week = weekly_totals_batch(payments).checkpoint(eager=True)  # one row per week, read several times
    differs = ((F.col("streamed_deliveries") != F.col("final_deliveries"))
               | (F.col("streamed_paid") != F.col("final_paid"))
               | (F.col("streamed_amount") != F.col("final_amount")))
    corrections = per_week.where(differs).select(
        "week_start", "streamed_deliveries", "final_deliveries", "streamed_paid", "final_paid",
        "streamed_amount", "final_amount")
    if not committed_versions(weekly_dir):
        write_version(closed_weeks(payments, per_week), weekly_dir)
    write_version(repair_weekly_table(spark, read_latest(spark, weekly_dir), corrections), weekly_dir)
    return corrections


def repair_weekly_table(spark: SparkSession, weekly: DataFrame, corrections: DataFrame) -> DataFrame:
    """The weekly output with the corrected weeks' rows replaced by their final values."""
    fixed = corrections.select("week_start", F.col("final_deliveries").alias("n_deliveries"),
                               F.col("final_paid").alias("n_paid"), F.col("final_amount").alias("paid_amount"))
    kept = weekly.join(fixed.select("week_start"), "week_start", "left_anti")
    present = fixed.join(weekly.select("week_start"), "week_start", "left_semi")
    return kept.unionByName(present)


LATE_WEEK_REPAIR_SQL = """
WITH d AS (SELECT date_trunc('week', created_at - INTERVAL 9 HOUR) + INTERVAL 9 HOUR AS week_start,
                  lower(trim(status)) = 'paid' AS paid, amount,
                  ingested_at < date_trunc('week', created_at - INTERVAL 9 HOUR) + INTERVAL 9 HOUR + INTERVAL 7 DAY + INTERVAL 1 HOUR AS in_time
           FROM payments),
w AS (SELECT week_start, count(*) FILTER (WHERE in_time) AS streamed_deliveries, count(*) AS final_deliveries,
             count(*) FILTER (WHERE in_time AND paid) AS streamed_paid, count(*) FILTER (WHERE paid) AS final_paid,
             coalesce(sum(amount) FILTER (WHERE in_time AND paid), 0)::DECIMAL(22,2) AS streamed_amount,
             coalesce(sum(amount) FILTER (WHERE paid), 0)::DECIMAL(22,2) AS final_amount
      FROM d GROUP BY 1)
SELECT * FROM w WHERE streamed_deliveries <> final_deliveries OR streamed_paid <> final_paid
   OR streamed_amount <> final_amount
"""

WEEKLY_STREAM_SQL = """
WITH d AS (SELECT date_trunc('week', created_at - INTERVAL 9 HOUR) + INTERVAL 9 HOUR AS week_start,
                  lower(trim(status)) = 'paid' AS paid, amount, ingested_at FROM payments),
c AS (SELECT *, week_start + INTERVAL 7 DAY + INTERVAL 1 HOUR AS close_at FROM d),
last AS (SELECT max(ingested_at) AS t FROM payments)
SELECT week_start, count(*) AS n_deliveries, count(*) FILTER (WHERE paid) AS n_paid,
       coalesce(sum(amount) FILTER (WHERE paid), 0)::DECIMAL(22,2) AS paid_amount
FROM c, last WHERE ingested_at < close_at AND last.t >= close_at GROUP BY week_start
"""
