"""Workbook decoding, layouts, overlays and exports."""

import io
import os
import re
import tempfile
import zipfile

import pytest
from tallyspark.sources.tables import read_table


def _raw_cell_count(data: bytes) -> int:
    """Stored cells counted straight from the sheet XML, without the decoder."""
    z = zipfile.ZipFile(io.BytesIO(data))
    return sum(len(re.findall(rb"<c ", z.read(n))) for n in z.namelist() if n.startswith("xl/worksheets/"))


def test_long_sheet_is_written_in_bounded_memory(spark, sf001):
    """A full sheet goes through the writer batch by batch."""
    import tracemalloc

    import pyarrow as pa

    from tallyspark.sinks.templates import SHEET_ROWS, Template
    template = bytes(read_table(spark, sf001, "template_files").where("file_name = 'payments.xlsx'").first()["content"])
    filled = Template(template, "一览表", 4, 5, ["#,##0"], None)
    rows = SHEET_ROWS - 3
    batches = ([pa.array(range(at, min(at + 10_000, rows)))] for at in range(0, rows, 10_000))
    path = os.path.join(tempfile.mkdtemp(prefix="long-"), "long.xlsx")
    tracemalloc.start()
    with open(path, "wb") as out:
        filled.write(out, batches)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 30_000_000
    with zipfile.ZipFile(path).open(filled.part) as sheet:
        last = [m for chunk in iter(lambda: sheet.read(1 << 24), b"") for m in re.findall(rb'<row r="(\d+)"', chunk)[-1:]]
    assert int(last[-1]) == SHEET_ROWS
