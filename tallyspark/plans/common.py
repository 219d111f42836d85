"""Shared pieces of the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.text import status_is
from tallyspark.operators.deliveries import latest_payments
from tallyspark.sources.tables import read_table

MONEY = "decimal(22,2)"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def paid_payments(payments: DataFrame, columns: Sequence[str],
                  statuses: Sequence[str] = ("paid",)) -> DataFrame:
    """Latest delivery of each payment, kept when its status is one of ``statuses``.

    The status test is evaluated on every delivery before the dedup, so the
    dedup carries a boolean instead of the status text.
    """
    flagged = payments.withColumn("_keep", status_is("status", *statuses))
    cols = list(dict.fromkeys([*columns, "_keep"]))
    return latest_payments(flagged, cols).where(F.col("_keep")).drop("_keep")


def money_sum(col: str | Column) -> Column:
    """Sum of non-null amounts, 0 if there are none, as decimal(22,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as doubles; null when den is 0 or null."""
    return F.when(den.cast("double") != 0, num.cast("double") / den.cast("double"))


# DuckDB building blocks for the statements that the tests compare each report with.
LATEST_CTE = ("latest AS (SELECT * FROM payments QUALIFY row_number() OVER "
              "(PARTITION BY payment_id ORDER BY ingested_at DESC) = 1)")
PAID_CTE = "paid AS (SELECT * FROM latest WHERE lower(trim(status)) = 'paid')"
