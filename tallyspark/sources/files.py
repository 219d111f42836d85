"""File listings and whole-file reads.

``file_catalog`` lists the files of one folder with one extension, not
recursively, and reads each file whole.  Spark's file sources skip names
starting with ``_`` and empty files, which a script folder must keep, so
the listing is taken from the file system (metadata only, on the driver,
as any file index does) and the contents are read inside tasks with
``pyarrow.fs``, which serves local paths and object stores alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.session import ship_package
from tallyspark.storage import filesystem as filesystem_of

CATALOG_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("stem", T.StringType()), T.StructField("content", T.StringType())])

_LISTING_SCHEMA = "path string, name string, stem string, uri string"


def list_folder(folder: str, extension: str) -> list[tuple[str, str, str, str]]:
    """(path, name, stem, uri) of files directly in ``folder`` whose name ends with ``extension``.

    ``path`` is ``folder/name`` as given; a missing folder gives no entries.
    """
    from pyarrow import fs
    filesystem, base = filesystem_of(folder)
    info = filesystem.get_file_info(base)
    if info.type != fs.FileType.Directory:
        return []
    out = []
    for entry in filesystem.get_file_info(fs.FileSelector(base, recursive=False)):
        if entry.type != fs.FileType.File or not entry.base_name.endswith(extension):
            continue
        name = entry.base_name
        stem = name.rsplit(".", 1)[0] if "." in name else name
        out.append((f"{folder.rstrip('/')}/{name}", name, stem, entry.path))
    return sorted(out)


def _read_texts(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    filesystem, _ = filesystem_of(folder)
    for batch in batches:
        contents = []
        for uri in batch["uri"]:
            with filesystem.open_input_stream(uri) as f:
                contents.append(f.read().decode("utf-8"))
        yield pd.DataFrame({"path": batch["path"], "name": batch["name"], "stem": batch["stem"],
                            "content": contents})


def file_catalog(spark: SparkSession, folder: str, extension: str = ".sql",
                 display_folder: str | None = None) -> DataFrame:
    """One row per file directly in ``folder`` ending with ``extension`` (case-sensitive):
    path, name, stem (name without its last extension) and the whole UTF-8 text,
    byte-order mark and line ends kept.  A missing folder gives no rows.

    ``display_folder`` replaces ``folder`` in the returned paths (for example a
    relative name of the folder).
    """
    ship_package(spark)
    listing = list_folder(folder, extension)
    shown = (display_folder or folder).rstrip("/")
    rows = [(f"{shown}/{name}", name, stem, uri) for _, name, stem, uri in listing]
    if not rows:
        return spark.createDataFrame([], CATALOG_SCHEMA)
    paths = spark.createDataFrame(rows, _LISTING_SCHEMA).repartition(len(rows))
    return paths.mapInPandas(lambda it: _read_texts(it, folder), CATALOG_SCHEMA)
