"""Workbook decoding as a Spark source: XLSX bytes in, cell rows out.

Files are decoded in parallel with ``mapInPandas``, one task per batch of
files.  Unreadable files (not a ZIP, truncated, a legacy binary format)
add no cells and are reported with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import ship_package
from tallyspark.sinks import xlsx

CELLS_SCHEMA = ("file_name string, sheet string, sheet_idx int, row int, col int, kind string, "
                "text string, num double, num_fmt string, style int")
SHEETS_SCHEMA = "file_name string, sheet_idx int, sheet string, is_active boolean"
ERRORS_SCHEMA = "file_name string, reason string"

_DECODED_SCHEMA = ("file_name string, what string, sheet string, sheet_idx int, row int, col int, "
                   "kind string, text string, num double, num_fmt string, style int, is_active boolean, "
                   "reason string")


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file_name", "what", "sheet", "sheet_idx", "row", "col", "kind", "text", "num", "num_fmt",
            "style", "is_active", "reason"]
    for batch in batches:
        out = []
        for name, content in zip(batch["file_name"], batch["content"]):
            try:
                wb = xlsx.decode(bytes(content))
            except Exception as exc:
                out.append((name, "error", None, None, None, None, None, None, None, None, None, None,
                            f"{type(exc).__name__}: {exc}"))
                continue
            for sh in wb.sheets:
                out.append((name, "sheet", sh.name, sh.index, None, None, None, None, None, None, None,
                            sh.index == wb.active, None))
                for c in sh.cells:
                    fmt = wb.formats[c.style] if c.style < len(wb.formats) else "General"
                    out.append((name, "cell", sh.name, sh.index, c.row, c.col, c.kind, c.text, c.num, fmt,
                                c.style, None, None))
        frame = pd.DataFrame(out, columns=cols)
        for c in ("sheet_idx", "row", "col", "style"):
            frame[c] = frame[c].astype("Int32")
        yield frame


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode every (file_name, content) row; one row per cell, sheet or error."""
    ship_package(files.sparkSession)
    return files.select("file_name", "content").mapInPandas(_decode_batches, _DECODED_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("what") == "cell").select(
        "file_name", "sheet", "sheet_idx", "row", "col", "kind", "text", "num", "num_fmt", "style")


def workbook_sheets(decoded: DataFrame) -> DataFrame:
    """Each readable file's sheet names in order, with its active sheet marked."""
    return decoded.where(F.col("what") == "sheet").select("file_name", "sheet_idx", "sheet", "is_active")


def unreadable_workbooks(decoded: DataFrame) -> DataFrame:
    """Files that could not be decoded, with the reason."""
    return decoded.where(F.col("what") == "error").select("file_name", "reason")
