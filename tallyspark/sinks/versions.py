"""Versioned Parquet tables: each write is a new version folder.

A table folder holds ``v=00000001``, ``v=00000002`` ...; a version counts
once Spark's commit has written its ``_SUCCESS`` marker, so readers never
see a half-written version and the previous one stays intact until the
new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.storage import filesystem as filesystem_of


def committed_versions(table_dir: str) -> list[int]:
    from pyarrow import fs
    filesystem, base = filesystem_of(table_dir)
    if filesystem.get_file_info(base).type != fs.FileType.Directory:
        return []
    out = []
    for entry in filesystem.get_file_info(fs.FileSelector(base, recursive=False)):
        name = entry.base_name
        if entry.type == fs.FileType.Directory and name.startswith("v="):
            if filesystem.get_file_info(f"{entry.path}/_SUCCESS").type == fs.FileType.File:
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:08d}"


def write_version(df: DataFrame, table_dir: str, version: int | None = None) -> str:
    """Write ``df`` as a new version (the next number unless given); returns its path.

    Writing the same version number again replaces it, which makes a
    retried step idempotent.
    """
    if version is None:
        done = committed_versions(table_dir)
        version = (done[-1] + 1) if done else 1
    path = version_path(table_dir, version)
    df.write.mode("overwrite").parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version (optionally the latest below ``before``), or None."""
    done = [v for v in committed_versions(table_dir) if before is None or v < before]
    if not done:
        return None
    return spark.read.parquet(version_path(table_dir, done[-1]))
