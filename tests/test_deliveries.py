"""Delivered files: usable, incomplete and broken workbooks side by side, and price lists. All contents are made up for the tests."""

from __future__ import annotations

import io

import pytest
from chargeready.sources import deliveries
from chargeready.sources.catalog import DEFAULT_CATALOG
from helpers import requests
from test_sources import write_workbook


def workbook(rows, shared=()):
    out = io.BytesIO()
    write_workbook(out, rows, list(shared))
    return out.getvalue()


def text(*values):
    return [None if v is None else ("inline", v) for v in values]


HEADER = text("Nama Stasiun", "Tipe Charger", "Alamat")
GOOD = workbook({
    1: text("No", "Alamat", "Tipe Charger", "Nama Stasiun"),
    2: [("n", "1"), *text("Jl. A, Kota Bogor, Jabar", None, "SPKLU Satu")],
    3: [("n", "2"), ("inline", "N/A"), ("n", "22.0"), ("inline", " ")],
    5: [None, ("e", "#DIV/0!"), ("n", "7.4000000000000004"), None],
    6: [None, None, None, ("e", "#N/A")],
    8: text("", "", "", ""),
})


@pytest.fixture()
def files(spark):
    rows = [
        ("good.xlsx", GOOD), ("UPPER.XLSX", workbook({1: HEADER, 2: text("SPKLU Dua", "Ultrafast", "Kota Batam")})), ("only_header.xlsx", workbook({1: HEADER})),
        ("no_columns.xlsx", workbook({1: text("nama stasiun", "Alamat ", "Tipe Charger"), 2: text("a", "b", "c")})), ("blank.xlsx", workbook({})),
        ("cut.xlsx", GOOD[: len(GOOD) // 2]), ("empty.xlsx", b""), ("~$good.xlsx", b"\x05user"), ("text.xlsx", b"just text"), ("notes.txt", b"no workbook"),
        ("ev_catalog.csv", 'harga_juta,sumber,model\n300.5,"Toko, Satu",Mobil A\nN/A,NA," Mobil ""B"""\n'.encode()),
    ]
    return spark.createDataFrame(rows, "file_name string, content binary")


def test_price_lists(spark, files):
    assert {tuple(r) for r in deliveries.delivered_catalog(files).collect()} == {("Mobil A", 300.5, "Toko, Satu"), (' Mobil "B"', None, None)}
    assert [tuple(r) for r in deliveries.delivered_catalog(files.where("file_name like '%.xlsx'")).collect()] == list(DEFAULT_CATALOG)
    lacking = spark.createDataFrame([("ev_catalog.csv", b"model,sumber\nA,B\n")], "file_name string, content binary")
    with pytest.raises(Exception, match="harga_juta"):
        deliveries.delivered_catalog(lacking).collect()
