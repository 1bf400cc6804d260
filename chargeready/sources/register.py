"""Readers for the charging-station register.

A register arrives as workbooks (``.xlsx``), one per month, possibly re-issued
under the same name later. Two entry points load it:

* :func:`read_register` reads a register already landed as a table (Parquet),
  the usual input of the batch jobs.
* :func:`read_register_workbooks` reads a folder of workbooks directly. Files are
  listed and fetched by Spark's ``binaryFile`` source and decoded by
  ``mapInPandas`` on the executors, one workbook per row, so parallelism is per
  file and no workbook passes through the driver.

Both apply the missing-cell rule to the text cells and keep every row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import cache
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeready.functions.text import missing_cell
from chargeready.session import ship_by_value

# Text cells of a register row.
TEXT_COLUMNS = ("station_name", "charger_type", "address", "operator")

REGISTER_SCHEMA = T.StructType([
    T.StructField("workbook", T.StringType(), False),
    T.StructField("sheet_row", T.IntegerType(), False),
    T.StructField("station_name", T.StringType()),
    T.StructField("charger_type", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("operator", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("received_at", T.TimestampType(), False),
])

# Workbook header of each register column. The first three are required.
WORKBOOK_HEADERS: dict[str, str] = {
    "station_name": "Nama Stasiun",
    "charger_type": "Tipe Charger",
    "address": "Alamat",
    "operator": "Operator",
    "latitude": "Latitude",
    "longitude": "Longitude",
}
REQUIRED_HEADERS = ("station_name", "charger_type", "address")

ship_by_value(__name__)


def apply_missing_cells(df: DataFrame) -> DataFrame:
    """Turn placeholder text cells into nulls; all other columns and all rows pass through."""
    return df.withColumns({c: missing_cell(F.col(c)) for c in TEXT_COLUMNS})


def select_register_columns(df: DataFrame) -> DataFrame:
    """Bind the register columns by name and cast them to the register schema."""
    missing = [f.name for f in REGISTER_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"register input lacks column(s): {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in REGISTER_SCHEMA.fields])


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Load a landed register table (Parquet) with the missing-cell rule applied."""
    return apply_missing_cells(select_register_columns(spark.read.parquet(path)))


# --- workbook decoding -------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is", "t"))
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ET.Element) -> str:
    # Plain and rich-text strings: the concatenation of every <t> below the node.
    return "".join([t.text or "" for t in node.iter(_TEXT)])


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        inline = c.find(_INLINE)
        return _text_of(inline) if inline is not None else None
    value = c.findtext(_VALUE) or None
    if value is None or kind not in ("s", "n"):
        return value
    return shared[int(value)] if kind == "s" else _number_text(value)


def _sheet_rows(sheet: IO[bytes]) -> Iterator[ET.Element]:
    """The row elements of a sheet, each emptied once the next one is asked for, so that the sheet is never held whole."""
    for _, node in ET.iterparse(sheet):
        if node.tag == _ROW:
            yield node
            node.clear()


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(_REL_NS)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship target")


def _number_text(stored: str) -> str:
    """A number in its shortest decimal form, whatever form it is stored in."""
    number = float(stored)
    if number.is_integer():
        return str(int(number))
    text = repr(number)
    return format(Decimal(text), "f") if "e" in text else text


def workbook_cells(content: bytes) -> list[list[str | None]]:
    """Text of every cell of a workbook's first sheet, as rows of cells.

    Shared, inline and rich-text strings are resolved, numbers are in their shortest form, and a formula
    gives its stored result. Skipped cells and error values are None. Rows run from
    the first sheet row to the last row with a cell that isn't empty, so trailing blank
    rows are dropped and inner blank rows kept.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.findall("m:si", _NS)]
        rows: dict[int, dict[int, str | None]] = {}
        with zf.open(_first_sheet_path(zf)) as sheet:
            for row in _sheet_rows(sheet):
                r_attr = row.get("r")
                row_no = int(r_attr) if r_attr else (max(rows) + 1 if rows else 1)
                cells = rows.setdefault(row_no, {})
                col_next = 0
                for c in row:
                    if c.tag != _CELL:
                        continue
                    ref = c.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else col_next
                    col_next = col + 1
                    value = _cell_text(c, shared)
                    if value:
                        cells[col] = None if c.get("t") == "e" else value
    filled = [r for r, cells in rows.items() if cells]
    if not filled:
        return []
    last = max(filled)
    width = max((max(cells) + 1 for cells in rows.values() if cells), default=0)
    columns, blank = range(width), {}
    return [list(map(rows.get(r, blank).get, columns)) for r in range(1, last + 1)]


def _workbook_rows(name: str, received_at, content: bytes) -> pd.DataFrame:
    grid = workbook_cells(content)
    header = [h.strip() if isinstance(h, str) else h for h in (grid[0] if grid else [])]
    position = {h: i for i, h in reversed(list(enumerate(header))) if h is not None}
    for col in REQUIRED_HEADERS:
        if WORKBOOK_HEADERS[col] not in position:
            raise ValueError(f"workbook {name} lacks the required column '{WORKBOOK_HEADERS[col]}' ({col})")
    body = grid[1:]
    out = {"workbook": [name] * len(body), "sheet_row": list(range(2, len(body) + 2))}
    for col, head in WORKBOOK_HEADERS.items():
        i = position.get(head)
        out[col] = [row[i] if i is not None and i < len(row) else None for row in body]
    frame = pd.DataFrame(out)
    for col in ("latitude", "longitude"):
        frame[col] = pd.to_numeric(frame[col], errors="coerce")
    frame["received_at"] = received_at
    return frame


def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in REGISTER_SCHEMA.fields]
    for batch in batches:
        for path, modified, content in zip(batch["path"], batch["modificationTime"], batch["content"]):
            frame = _workbook_rows(posixpath.basename(path), modified, bytes(content))
            if len(frame):
                yield frame[columns]


def read_register_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Load every workbook of a register folder, first sheet only, cells bound by header.

    ``workbook`` is the file name, ``sheet_row`` the sheet row number (the header
    is row 1) and ``received_at`` the file's modification time. A workbook lacking
    a required header fails the job with an error naming the column.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "modificationTime", "content")
    )
    return apply_missing_cells(files.mapInPandas(_decode_workbooks, REGISTER_SCHEMA))
