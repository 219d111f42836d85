"""Base tables: one Parquet file (or folder) per table under a root path.

Each table has a declared schema.  ``read_table`` projects to it by name so
that later column pruning reaches the scan; ``strict=True`` makes a read
fail when the stored schema differs from the declaration, which a loader
into a base table wants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Declared schemas of the report runner's tables (DDL, in stored order).
SCHEMAS: dict[str, str] = {
    "payments": (
        "payment_id BIGINT, order_no STRING, member_id BIGINT, shop_id BIGINT, "
        "channel STRING, status STRING, amount DECIMAL(12,2), currency STRING, "
        "created_at TIMESTAMP_NTZ, paid_at TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, "
        "extra STRING, note STRING"),
    "refunds": (
        "refund_id BIGINT, payment_id BIGINT, amount DECIMAL(12,2), "
        "refunded_at TIMESTAMP_NTZ, reason STRING, operator STRING"),
    "members": (
        "member_id BIGINT, member_no STRING, nickname STRING, gender STRING, "
        "city STRING, level STRING, signup_at TIMESTAMP_NTZ, birth_date DATE, "
        "referrer_id BIGINT"),
    "member_updates": (
        "change_id BIGINT, member_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ, "
        "level STRING, city STRING, nickname STRING"),
    "member_import": (
        "row_no BIGINT, batch STRING, member_no STRING, signup_date STRING, "
        "age STRING, score STRING, level STRING, city STRING"),
    "shops": (
        "shop_id BIGINT, shop_code STRING, shop_name STRING, segment STRING, "
        "city STRING, opened_on DATE, closed_on DATE"),
    "report_scripts": (
        "path STRING, folder STRING, file_name STRING, content STRING, "
        "modified_at TIMESTAMP_NTZ"),
    "template_files": (
        "file_name STRING, folder STRING, modified_at TIMESTAMP_NTZ, content BINARY"),
    "run_log": (
        "run_id BIGINT, script STRING, run_at TIMESTAMP_NTZ, run_date DATE, "
        "status STRING, n_rows BIGINT, file_name STRING, error STRING"),
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """The stored files do not have the declared schema."""


def _same_fields(actual: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    d = [(f.name, f.dataType) for f in declared.fields]
    return a == d


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` in its declared column order.

    Tables without a declaration are read as stored.  With ``strict`` the
    stored schema must equal the declared one (names, order and types).
    """
    df = spark.read.parquet(table_path(root, name))
    if name not in SCHEMAS:
        return df
    declared = schema_of(name)
    if strict and not _same_fields(df.schema, declared):
        raise SchemaMismatch(
            f"{name}: stored schema {df.schema.simpleString()} differs from "
            f"declared {declared.simpleString()}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
