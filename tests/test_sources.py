"""Readers: register workbooks decoded on executors, and the catalog with its fallback."""

from __future__ import annotations

import os
import tempfile
import tracemalloc
import zipfile

import pytest

from chargeready.sources.catalog import DEFAULT_CATALOG, read_catalog
from chargeready.sources.register import read_register_workbooks, workbook_cells

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value):
    if value is None:
        return ""
    kind, v = value
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{v}</v></c>'
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def write_workbook(path, rows, shared, second_sheet_rows=None):
    """A minimal workbook. rows: {row_number: [(kind, value) or None per column]}."""
    sheet_xml = "".join(
        f'<row r="{r}">' + "".join(_cell(f"{chr(65 + i)}{r}", v) for i, v in enumerate(cells)) + "</row>"
        for r, cells in sorted(rows.items())
    )
    sst = "".join(f"<si>{s if s.startswith('<r>') else f'<t>{s}</t>'}</si>" for s in shared)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                    f'<sheet name="Notes" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId8" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                    '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        zf.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
        other = second_sheet_rows or '<row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row>'
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {NS}><sheetData>{other}</sheetData></worksheet>")


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="wb-", dir="/tmp")


def test_workbook_folder(spark, folder):
    # Station names, types and addresses below are made up for the test.
    shared = ["Nama Stasiun", "Tipe Charger", "Alamat", "SPKLU Satu", "<r><t>Fast </t></r><r><t>50 kW</t></r>", "N/A"]
    write_workbook(os.path.join(folder, "register_202601_a.xlsx"), {
        1: [("s", 0), ("s", 1), ("s", 2)],
        2: [("s", 3), ("s", 4), ("inline", "Jl. A, Kota Bogor, Jabar")],
        3: [None, ("n", "22"), ("s", 5)],
        5: [("inline", "SPKLU Dua"), ("e", "#N/A"), None],
    }, shared)
    # Different column order, extra columns.
    write_workbook(os.path.join(folder, "register_202602_b.xlsx"), {
        1: [("inline", "Alamat"), ("inline", "Latitude"), ("inline", "Nama Stasiun"), ("inline", "Tipe Charger")],
        2: [("inline", "Kota Batam"), ("n", "1.5"), ("inline", "SPKLU Tiga"), ("inline", "Medium")],
    }, [])
    rows = read_register_workbooks(spark, folder).orderBy("workbook", "sheet_row").collect()
    got = [(r.workbook, r.sheet_row, r.station_name, r.charger_type, r.address, r.latitude) for r in rows]
    assert got == [
        ("register_202601_a.xlsx", 2, "SPKLU Satu", "Fast 50 kW", "Jl. A, Kota Bogor, Jabar", None),
        ("register_202601_a.xlsx", 3, None, "22", None, None),
        ("register_202601_a.xlsx", 4, None, None, None, None),
        ("register_202601_a.xlsx", 5, "SPKLU Dua", None, None, None),
        ("register_202602_b.xlsx", 2, "SPKLU Tiga", "Medium", "Kota Batam", 1.5),
    ]
    assert all(r.received_at is not None for r in rows)


def test_workbook_is_read_row_by_row(folder):
    """Only the texts of a sheet are kept, not its elements, which take several times as much."""
    path = os.path.join(folder, "large.xlsx")
    write_workbook(path, {n: [("s", 0), ("inline", f"Jl. {n}"), ("n", n + 0.5), ("n", "1E-7")] for n in range(1, 3001)}, ["Fast"])
    with open(path, "rb") as f:
        content = f.read()
    tracemalloc.start()
    try:
        cells = workbook_cells(content)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cells == [["Fast", f"Jl. {n}", f"{n}.5", "0.0000001"] for n in range(1, 3001)]
    assert most < 1000 * len(cells)


def test_workbook_missing_header_names_the_column(spark, folder):
    write_workbook(os.path.join(folder, "bad.xlsx"), {
        1: [("inline", "Nama Stasiun"), ("inline", "Alamat")],
        2: [("inline", "X"), ("inline", "Y")],
    }, [])
    with pytest.raises(Exception, match="Tipe Charger"):
        read_register_workbooks(spark, folder).collect()


def test_catalog_fallback_only_when_missing(spark, folder):
    got = [tuple(r) for r in read_catalog(spark, os.path.join(folder, "absent.csv")).collect()]
    assert got == list(DEFAULT_CATALOG)


def test_catalog_csv_bound_by_header(spark, folder):
    path = os.path.join(folder, "catalog.csv")
    with open(path, "w") as f:
        f.write('sumber,harga_juta,model\n"Dealer, Jakarta",243.5,"Model ""A"", trim"\nX,NaN,B\nY,,C\n')
    got = [tuple(r) for r in read_catalog(spark, path).collect()]
    assert got == [('Model "A", trim', 243.5, "Dealer, Jakarta"), ("B", None, "X"), ("C", None, "Y")]


def test_catalog_without_price_is_an_error(spark, folder):
    path = os.path.join(folder, "noprice.csv")
    with open(path, "w") as f:
        f.write("model,sumber\nA,X\n")
    with pytest.raises(ValueError, match="price"):
        read_catalog(spark, path)


def test_catalog_parquet(spark, sf001):
    cat = read_catalog(spark, os.path.join(sf001, "ev_catalog.parquet"))
    assert cat.columns == ["model", "price", "source"]
    assert cat.count() == 468


def test_catalog_csv_placeholders_are_missing(spark, folder):
    path = os.path.join(folder, "placeholders.csv")
    with open(path, "w") as f:
        f.write("model,harga_juta,sumber\nA,N/A,NA\nB,100,-\n")
    assert [tuple(r) for r in read_catalog(spark, path).collect()] == [("A", None, None), ("B", 100.0, "-")]
