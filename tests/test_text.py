"""Parsing of charger types and addresses, against worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chargeready.functions import text

# Charger types and addresses below are made up for the tests.
CHARGER_TYPES = [
    ("Ultrafast 200 kW", 200.0, "ultrafast"),
    ("FAST (50 kW)", 50.0, "fast"),
    ("Standard 7.4 kW", 7.0, "standard"),
    ("Ultra Fast 120 kW", 120.0, "ultra"),
    ("50 kW Fast", 50.0, "kw"),
    ("CCS2 150 kW", 2.0, "ccs"),
    ("Medium", None, "medium"),
    ("22", 22.0, None),
    (None, None, None),
    ("ÜLTRAFAST 200 kW", 200.0, "ltrafast"),
    ("Fast ５０ kW", 50.0, "fast"),
]

ADDRESSES = [
    ("Jl. Jakarta, Kota Bandung", "Jakarta", "keyword"),
    ("Jl. Poros Majene, Mamuju", "Mamuju", "keyword"),
    ("POLEWALI", "Polewali Mandar", "keyword"),
    ("Kota Batam", "Batam", "keyword"),
    ("Kab. Pasangkayu", "Pasangkayu", "keyword"),
    ("Jl. A, Kota Bogor, Jabar", "Kota Bogor", "prefix"),
    ("Kota Depok Jawa Barat 16424", "Kota Depok Jawa Barat 16424", "prefix"),
    ("Kab. Bogor, Jabar", "Kab. Bogor", "prefix"),
    ("Kabupaten Bogor", "Kabupaten Bogor", "prefix"),
    ("Kab.Bogor", "Lainnya", "none"),
    ("Kota Bau-Bau, Sultra", "Kota Bau", "prefix"),
    ("Ibukota Nusantara, Kaltim", "Kota Nusantara", "prefix"),
    ("Kabupaten Tegal, Kota Slawi", "Kabupaten Tegal", "prefix"),
    ("Jl. A,  bau-bau , Sultra", "Bau-Bau", "segment"),
    ("jl.merdeka 2a, Medan", "Jl.Merdeka 2A", "segment"),
    ("a,,b", "", "segment"),
    ("Medan,", "Medan", "segment"),
    ("Rest Area KM 57", "Lainnya", "none"),
    (None, "Lainnya", "none"),
    ("Jl. X,\tKota Ular\t, Prov", "Kota Ular\t", "prefix"),
    ("Jl. Y, \t Lemho  , Prov. Z", "Lemho", "segment"),
]


def test_charger_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CHARGER_TYPES], "t string")
    got = df.select("t", text.power_kw(F.col("t")).alias("p"), text.charger_category(F.col("t")).alias("c")).collect()
    assert [(r.t, r.p, r.c) for r in got] == CHARGER_TYPES


def test_city_resolution(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in ADDRESSES], "a string")
    got = df.select(
        "a", text.resolve_city(F.col("a")).alias("city"), text.city_rule(F.col("a")).alias("rule")
    ).collect()
    assert [(r.a, r.city, r.rule) for r in got] == ADDRESSES


@pytest.mark.parametrize(
    "raw, titled",
    [
        ("bau-bau", "Bau-Bau"),
        ("jl.merdeka 2a", "Jl.Merdeka 2A"),
        ("kota sari 12 timur", "Kota Sari 12 Timur"),
        ("ëlo şar", "Ëlo Şar"),
        ("o'neil", "O'Neil"),
        ("", ""),
    ],
)
def test_title_case_matches_python(spark, raw, titled):
    assert titled == raw.title()
    row = spark.createDataFrame([(raw,)], "s string").select(text.title_case(F.col("s")).alias("t")).first()
    assert row.t == titled


def test_missing_cell_tokens(spark):
    # Placeholder tokens become null; look-alikes stay as typed.
    values = ["N/A", "NULL", "nan", "NA", "None", "#N/A", "null", "", "-", "--", "n.a.", " ", "Jakarta", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(text.missing_cell(F.col("v")).alias("m")).collect()]
    assert got == [None] * 8 + ["-", "--", "n.a.", " ", "Jakarta", None]


def test_admin_prefix_and_segment(spark):
    df = spark.createDataFrame([("Jl. A, Kota Bau-Bau, Sultra",), ("Kab.Bogor",), ("no comma",)], "a string")
    got = df.select(
        text.city_by_admin_prefix(F.col("a")).alias("p"), text.city_by_segment(F.col("a")).alias("s"),
        text.city_by_keyword(F.col("a")).alias("k"),
    ).collect()
    assert [(r.p, r.s, r.k) for r in got] == [("Kota Bau", "Kota Bau-Bau", None), (None, None, None), (None, None, None)]


def test_title_form_of_special_letters(spark):
    from pyspark.sql import functions as F

    from chargeready.functions.text import title_case

    for word, expected in (("ßeta", "Sseta"), ("ǆungla", "ǅungla"), ("ﬁn-ﬁn", "Fin-Fin")):
        assert spark.range(1).select(title_case(F.lit(word))).first()[0] == expected
