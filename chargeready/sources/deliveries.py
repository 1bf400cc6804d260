"""Files as delivered: workbooks and a price list in one table of names and contents.

Any file may be broken. Each workbook is decoded for itself by the tasks, and one that can't be used
gives a row with the reason instead of stopping the others.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.functions.text import missing_cell
from chargeready.session import ship_by_value
from chargeready.sources.catalog import bind_catalog, default_catalog
from chargeready.sources.register import REQUIRED_HEADERS, WORKBOOK_HEADERS, workbook_cells

LOADED, MISSING_COLUMN, UNREADABLE = "loaded", "missing_column", "unreadable"
# What a damaged zip archive or its XML parts can raise on the way.
BROKEN = (zipfile.BadZipFile, zipfile.LargeZipFile, ET.ParseError, KeyError, ValueError, IndexError, EOFError, OSError, NotImplementedError, AttributeError, RuntimeError, OverflowError, zlib.error)
DECODED = "file_name string, status string, reason string, missing_columns string, sheet_row int, " + ", ".join(f"{c} string" for c in REQUIRED_HEADERS)
ROWS_AT_ONCE = 10_000
PRICE_LIST, PRICE_COLUMNS = "ev_catalog.csv", ("model", "harga_juta", "sumber")


def _file_row(name: str, status: str, reason: str | None = None, missing: str | None = None) -> pd.DataFrame:
    return pd.DataFrame({"file_name": [name], "status": [status], "reason": [reason], "missing_columns": [missing], "sheet_row": pd.array([None], "Int32"), **{c: [None] for c in REQUIRED_HEADERS}})


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every workbook a row with its status, then its sheet rows."""
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            try:
                cells = workbook_cells(bytes(content or b""))
            except BROKEN as fault:
                yield _file_row(name, UNREADABLE, f"{type(fault).__name__}: {fault}")
                continue
            header = cells[0] if cells else []
            missing = [WORKBOOK_HEADERS[c] for c in REQUIRED_HEADERS if WORKBOOK_HEADERS[c] not in header]
            if missing:
                yield _file_row(name, MISSING_COLUMN, f"no column {', '.join(missing)}", ",".join(missing))
                continue
            yield _file_row(name, LOADED)
            at = [header.index(WORKBOOK_HEADERS[c]) for c in REQUIRED_HEADERS]
            rows = enumerate(cells[1:], 2)
            while part := list(islice(rows, ROWS_AT_ONCE)):
                frame = pd.DataFrame([[k, *(row[i] for i in at)] for k, row in part], columns=["sheet_row", *REQUIRED_HEADERS], dtype=object)
                frame["sheet_row"] = frame["sheet_row"].astype("Int32")
                yield frame.assign(file_name=name, status=LOADED, reason=None, missing_columns=None)[[c.split()[0] for c in DECODED.split(", ")]]


def decode_workbooks(files: DataFrame) -> DataFrame:
    """All workbooks of ``files`` (``file_name, content``), by file name ending: one row with ``sheet_row`` null for each file, and one for each sheet row.

    Only the first sheet counts, with its header in row 1, and columns are bound by name. ``status`` is ``loaded``; ``missing_column``, with their names;
    or ``unreadable``, with the fault as ``reason``. The missing-cell rule applies to the cells.
    """
    books = files.where(F.lower("file_name").endswith(".xlsx")).select("file_name", "content")
    # A file is one row, which may take seconds to decode; so the rows are dealt out.
    parts = max(files.sparkSession.sparkContext.defaultParallelism, books.select("file_name").count() // 50)
    decoded = books.repartition(parts, "file_name").mapInPandas(_decode, DECODED)
    return decoded.withColumns({c: missing_cell(F.col(c)) for c in REQUIRED_HEADERS})


def intake_report(decoded: DataFrame) -> DataFrame:
    """One row for each workbook: its status and how many rows and filled cells it holds."""
    of_file = F.col("sheet_row").isNull()
    counts = [F.count("sheet_row").alias("rows"), *(F.count(c).alias(n) for c, n in zip(REQUIRED_HEADERS, ("named_rows", "typed_rows", "addressed_rows"), strict=True))]
    return decoded.groupBy("file_name").agg(F.max(F.when(of_file, F.col("status"))).alias("status"), F.max("missing_columns").alias("missing_columns"), *counts)


def delivered_stations(decoded: DataFrame) -> DataFrame:
    """The station rows of all usable workbooks."""
    return decoded.where("sheet_row is not null").select(F.col("file_name").alias("workbook"), "sheet_row", *REQUIRED_HEADERS)


def unusable_workbooks(decoded: DataFrame) -> DataFrame:
    """The workbooks that were set aside, with the reason."""
    return decoded.where(F.col("status") != LOADED).select("file_name", "status", "reason")


def _parse_prices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for content in batch["content"]:
            lines = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""))
            header = next(lines, [])
            for column in PRICE_COLUMNS:
                if column not in header:
                    raise ValueError(f"{PRICE_LIST} lacks the column '{column}'")
            at = [header.index(c) for c in PRICE_COLUMNS]
            rows = (row for row in lines if row)
            while part := list(islice(rows, ROWS_AT_ONCE)):
                yield pd.DataFrame([[row[i] if i < len(row) else None for i in at] for row in part], columns=list(PRICE_COLUMNS), dtype=object)


def delivered_catalog(files: DataFrame) -> DataFrame:
    """The price list among the files; the built-in catalog only if there is no such file. A list without a needed column is an error that names it."""
    lists = files.where(F.col("file_name") == PRICE_LIST)
    if lists.isEmpty():
        return default_catalog(files.sparkSession)
    raw = lists.select("content").mapInPandas(_parse_prices, ", ".join(f"{c} string" for c in PRICE_COLUMNS))
    return bind_catalog(raw.select(*(missing_cell(F.col(c)).alias(c) for c in PRICE_COLUMNS)))


ship_by_value(__name__)
