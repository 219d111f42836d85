"""Filled copies of a spreadsheet template, written by the executors row by row.

A report's rows reach one task in order and leave it as they come: the sheet is
compressed and written while it is read, so a task never holds more than one
batch of rows, however long the report.  A report with more rows than a sheet
holds goes on in further files, each written by a task of its own.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.operators.layout import FLOAT_FORMAT, INT_FORMAT, PERCENT_FORMAT, PERCENT_MARKER
from tallyspark.session import ship_package
from tallyspark.sinks import xlsx
from tallyspark.storage import filesystem as filesystem_of

#: The last row of a sheet.
SHEET_ROWS = 1_048_576

#: Seconds from 1899-12-30, day 0 of spreadsheets, to 1970; and the day of March 1, 1900, before which their days differ.
DAY_0, FIRST_DAY = 25569 * 86400, 61

WHOLE, FRACTION = (T.ByteType, T.ShortType, T.IntegerType, T.LongType), (T.FloatType, T.DoubleType, T.DecimalType)

_odd_text = re.compile("[&<>\x00-\x08\x0B-\x1F]|_x").search


def _format(field: T.StructField) -> str | None:
    """The number format of a column's values; None for text, which keeps the template's."""
    if isinstance(field.dataType, WHOLE):
        return INT_FORMAT
    if isinstance(field.dataType, FRACTION):
        return PERCENT_FORMAT if PERCENT_MARKER in field.name else FLOAT_FORMAT
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return xlsx.DATE_FORMATS["timestamp"]
    return xlsx.DATE_FORMATS["date"] if isinstance(field.dataType, T.DateType) else None


def _contents(column: pa.Array, number: str, other: str) -> list[str]:
    """The XML of a column's cells from behind their reference on, with the style of numbers and of other cells."""
    blank, end = f'"{other}/>', "</v></c>"

    def text(v: str) -> str:
        v = escape(xlsx.escape_controls(v)) if _odd_text(v) else v
        return f'"{other} t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    if pa.types.is_boolean(column.type):
        return [blank if v is None else f'"{other} t="b"><v>{int(v)}{end}' for v in column.to_pylist()]
    if pa.types.is_date(column.type) or pa.types.is_timestamp(column.type):
        day = pa.types.is_date(column.type)
        seconds = column.cast(pa.int32()).cast(pa.int64()).fill_null(0).to_numpy() * 86400 if day else np.floor_divide(
            column.cast(pa.timestamp("us")).cast(pa.int64()).fill_null(0).to_numpy(), 1_000_000)
        days = (seconds + DAY_0) // 86400 if day else (seconds + DAY_0) / 86400
        # dates that spreadsheets can't count stay text
        return [blank if not known else f'"{number}><v>{d}{end}' if d >= FIRST_DAY else text(str(column[i].as_py())[:19])
                for i, (d, known) in enumerate(zip(days.tolist(), column.is_valid().to_pylist()))]
    if pa.types.is_integer(column.type):
        return [blank if v is None else f'"{number}><v>{v}{end}' for v in column.to_pylist()]
    if pa.types.is_floating(column.type):
        finite = pc.fill_null(pc.is_finite(column), False).to_pylist()
        return [f'"{number}><v>{v!r}{end}' if known else blank for v, known in zip(column.to_pylist(), finite)]
    return [blank if v is None else text(v) for v in column.to_pylist()]


class Template:
    """A template whose data sheet is emptied where results go."""

    def __init__(self, data: bytes, sheet: str, start_row: int, start_col: int, formats: Sequence[str | None],
                 stamp: tuple[int, int, str] | None) -> None:
        last = start_col + len(formats) - 1
        emptied, self.n_sheets = xlsx.overlay(data, sheet, [], start_row, (start_col, last), stamp)
        self.files = zipfile.ZipFile(io.BytesIO(emptied))
        target = next(s for s in xlsx.decode(emptied).sheets if s.name == sheet)
        self.part, self.start_row, self.start_col, self.formats = target.part, start_row, start_col, formats
        self.rows: dict[int, dict[int, xlsx.Cell]] = {}
        for cell in target.cells:
            self.rows.setdefault(cell.row, {})[cell.col] = cell
        xml = self.files.read(self.part).decode("utf-8")
        # without the sheet's extent, which isn't known before the last row
        xml = re.sub(r"<(\w+:)?dimension\b[^>]*/>", "", xml)
        self.head, self.tail = re.split(r"(?s)<(?:\w+:)?sheetData\s*/>|<(?:\w+:)?sheetData\b.*</(?:\w+:)?sheetData>", xml)
        self.styles = xlsx.TemplateStyles(self.files.read("xl/styles.xml"))

    def _number_style(self, style: int, column: int) -> str:
        code = self.formats[column]
        return _style(self.styles.with_format(style, code) if code else style)

    def _own_row(self, row: int, values: list[pa.Array] | None) -> str:
        """A row that the template has cells in, with one result row laid on top."""
        cells = {col: xlsx.cell_xml(cell) for col, cell in self.rows[row].items()}
        for j, value in enumerate(values or ()):
            col = self.start_col + j
            style = self.rows[row][col].style if col in self.rows[row] else 0
            (rest,) = _contents(value, self._number_style(style, j), _style(style))
            cells[col] = f'<c r="{xlsx.col_letters(col)}{row}{rest}'
        return f'<row r="{row}">{"".join(cells[c] for c in sorted(cells))}</row>'

    def sheet(self, batches: Iterator[list[pa.Array]]) -> Iterator[str]:
        """The data sheet's XML, as the columns of the result's rows come in."""
        yield f'{self.head}<sheetData xmlns="{xlsx.NS}">'
        own = sorted(self.rows)
        yield from (self._own_row(r, None) for r in own if r < self.start_row)
        letters = [xlsx.col_letters(self.start_col + j) for j in range(len(self.formats))]
        line = '<row r="{0}">' + "".join(f'<c r="{x}{{0}}{{{j}}}' for j, x in enumerate(letters, 1)) + "</row>"
        styles = [self._number_style(0, j) for j in range(len(letters))]
        row, last_own = self.start_row, own[-1] if own else 0
        for columns in batches:
            n = len(columns[0])
            few = max(0, min(n, last_own + 1 - row))
            for i in range(few):
                values = [c.slice(i, 1) for c in columns]
                yield self._own_row(row + i, values) if row + i in self.rows else line.format(
                    row + i, *[_contents(v, s, "")[0] for v, s in zip(values, styles)])
            rest = [_contents(c.slice(few), s, "") for c, s in zip(columns, styles)]
            yield "".join(map(line.format, range(row + few, row + n), *rest))
            row += n
        yield from (self._own_row(r, None) for r in own if r >= row)
        yield f"</sheetData>{self.tail}"

    def write(self, out, batches: Iterator[list[pa.Array]]) -> None:
        """Write a filled copy to the stream ``out``."""
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as z:
            with z.open(self.part, "w", force_zip64=True) as part:
                for xml in self.sheet(batches):
                    part.write(xml.encode("utf-8"))
            for name in self.files.namelist():
                if name != self.part:
                    z.writestr(name, self.styles.xml() if name == "xl/styles.xml" else self.files.read(name))


def _style(style: int) -> str:
    return f' s="{style}"' if style else ""


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with the same report and part."""
    for batch in batches:
        if not batch.num_rows:
            continue
        report = pc.fill_null(batch.column(0).dictionary_encode().indices, -1).to_numpy(zero_copy_only=False)
        part = batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero((report[1:] != report[:-1]) | (part[1:] != part[:-1])) + 1).tolist(), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            yield (batch.column(0)[a].as_py(), int(part[a])), batch.slice(a, b - a)


def write_filled_templates(rows: DataFrame, values: Sequence[str], template: bytes, out_dir: str, report: str,
                           file_name: Callable[[object, int], str], index: str = "_i", edge: str | None = None,
                           sheet: str = "一览表", start_row: int = 4, start_col: int = 5,
                           stamp: tuple[int, int, str] | None = None, max_rows: int | None = None) -> DataFrame:
    """Write the ``values`` of each report's rows into copies of ``template``.

    ``index`` numbers the rows of a report from 0.  Each copy: the data sheet
    (``sheet``, or the active sheet renamed), values cleared from ``start_row``
    down in the result's columns, rows laid on top, dates as date values, and
    ``stamp`` (row, column, text) in bold; all else is kept.  A copy takes
    ``max_rows`` rows, by default as many as fit; ``file_name(report, part)``
    names it, with parts from 1.  A file is written under another name and then
    renamed, so it is there whole or not at all, also if a task is repeated.

    Returns one row per file: report, part, file_name, n_sheets, n_rows, and
    with ``edge`` that column's value in the first and last row.
    """
    ship_package(rows.sparkSession)
    most = max_rows or SHEET_ROWS - start_row + 1
    if not 0 < most <= SHEET_ROWS - start_row + 1:
        raise ValueError(f"a sheet can't take {most} rows from row {start_row} on")
    fields = {f.name: f for f in rows.schema.fields}
    formats = [_format(fields[v]) for v in values]

    def plain(name: str) -> str:
        kind = fields[name].dataType
        if isinstance(kind, WHOLE):
            return "bigint"
        if isinstance(kind, FRACTION):
            return "double"
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            return "timestamp_ntz"
        return kind.simpleString() if isinstance(kind, (T.BooleanType, T.DateType)) else "string"

    kinds = {name: fields[name].dataType.simpleString() for name in [report, *([edge] if edge else [])]}
    edges = [F.col(f"`{edge}`").alias("edge")] if edge else []
    data = rows.select(F.col(f"`{report}`").alias("report"), F.expr(f"`{index}` div {most}").cast("int").alias("part"), *edges,
                       F.col(f"`{index}`").alias("at"), *[F.col(f"`{v}`").cast(plain(v)).alias(f"v{j}") for j, v in enumerate(values)])
    first = 4 if edge else 3
    names = ["report", "part", "file_name", "n_sheets", "n_rows", *(["first", "last"] if edge else [])]
    schema = f"report {kinds[report]}, part int, file_name string, n_sheets int, n_rows bigint" + (
        f", first {kinds[edge]}, last {kinds[edge]}" if edge else "")

    report_type = to_arrow_schema(data.select("report").schema).field("report").type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = filesystem_of(out_dir)
        filled = None
        for (key, part), stretches in groupby(_runs(batches), key=lambda run: run[0]):
            if filled is None:
                filled = Template(template, sheet, start_row, start_col, formats, stamp)
                filesystem.create_dir(base, recursive=True)
            seen = {"n": 0, "first": None, "last": None}

            def columns() -> Iterator[list[pa.Array]]:
                for _, rows in stretches:
                    if not seen["n"]:
                        seen["first"] = rows.column(2).slice(0, 1)
                    seen["n"], seen["last"] = seen["n"] + rows.num_rows, rows.column(2).slice(rows.num_rows - 1)
                    yield rows.columns[first:]

            name = file_name(key, part + 1)
            staging = f"{base.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(staging) as out:
                filled.write(out, columns())
            filesystem.move(staging, f"{base.rstrip('/')}/{name}")
            made = [pa.array([key], report_type), pa.array([part + 1], pa.int32()), pa.array([name]),
                    pa.array([filled.n_sheets], pa.int32()), pa.array([seen["n"]], pa.int64())]
            yield pa.RecordBatch.from_arrays([*made, *([seen["first"], seen["last"]] if edge else [])], names=names)

    return data.repartition("report", "part").sortWithinPartitions("report", "part", "at").mapInArrow(write, schema)
