"""Layouts, loads and run-log queries against their DuckDB statements."""

import pytest

from tallyspark.plans import  loads


def test_latest_load_rejects_a_different_schema(spark, tmp_path):
    from tallyspark.sources.tables import SchemaMismatch
    # a made-up payments file missing most columns
    spark.createDataFrame([(1, "x")], "payment_id bigint, order_no string").write.parquet(
        str(tmp_path / "payments.parquet"))
    with pytest.raises(SchemaMismatch):
        loads.load_latest_payments(spark, str(tmp_path), str(tmp_path / "out"))


def test_snapshot_merge_twice_is_unchanged(spark, sf001, tmp_path):
    from tallyspark.sinks.versions import committed_versions, version_path
    table = str(tmp_path / "members")
    loads.write_member_snapshot(spark, sf001, table)
    loads.write_member_snapshot(spark, sf001, table)
    assert committed_versions(table) == [1, 2]
    first = spark.read.parquet(version_path(table, 1))
    second = spark.read.parquet(version_path(table, 2))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_latest_load_is_partitioned_by_week_and_replaced_on_rerun(spark, sf001, tmp_path):
    import os
    target = str(tmp_path / "payments_latest")
    first = loads.load_latest_payments(spark, sf001, target).count()
    second = loads.load_latest_payments(spark, sf001, target).count()
    assert first == second == spark.read.parquet(f"{sf001}/payments.parquet").select("payment_id").distinct().count()
    folders = [d for d in os.listdir(target) if d.startswith("week_start=")]
    assert len(folders) > 50
