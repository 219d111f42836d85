"""Row changes on Parquet tables: delete and update as rewrites.

Parquet tables accept appends (``INSERT`` through ``spark.sql``) but not
in-place changes.  ``delete_where`` and ``update_where`` write the changed
table as a new version (``sinks.versions``): the old version stays intact
until the new one is committed, and the number of affected rows is
counted with ``DataFrame.observe`` in the same pass that writes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.sinks.versions import read_latest, write_version


def _as_col(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def delete_where(spark: SparkSession, table_dir: str, condition: Column | str) -> int:
    """Remove the rows matching ``condition``; returns how many were removed."""
    current = read_latest(spark, table_dir)
    if current is None:
        raise FileNotFoundError(table_dir)
    hit = F.coalesce(_as_col(condition), F.lit(False))
    obs = Observation("deleted")
    kept = current.observe(obs, F.count(F.when(hit, 1)).alias("n")).where(~hit)
    write_version(kept, table_dir)
    return obs.get["n"]


def update_where(spark: SparkSession, table_dir: str, condition: Column | str,
                 assignments: Mapping[str, Column | str]) -> int:
    """Set ``assignments`` on the rows matching ``condition``; returns how many changed."""
    current = read_latest(spark, table_dir)
    if current is None:
        raise FileNotFoundError(table_dir)
    hit = F.coalesce(_as_col(condition), F.lit(False))
    obs = Observation("updated")
    cols = [F.when(hit, _as_col(assignments[c]).cast(current.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in assignments else F.col(c) for c in current.columns]
    changed = current.observe(obs, F.count(F.when(hit, 1)).alias("n")).select(*cols)
    write_version(changed, table_dir)
    return obs.get["n"]
