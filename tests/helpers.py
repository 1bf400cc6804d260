"""Builders of small literal tables for tests. Every value in them is made up for the tests."""

from __future__ import annotations

import datetime as dt

from chargeready.sources.catalog import CATALOG_SCHEMA
from chargeready.sources.register import REGISTER_SCHEMA, apply_missing_cells
from chargeready.sources.requests import REQUEST_SCHEMA

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def register(spark, rows, workbook="register_202601_0000001.xlsx", received_at=T0):
    """Register rows from (station_name, charger_type, address) triples, numbered from sheet row 2."""
    data = [
        (workbook, i + 2, name, ctype, addr, None, None, None, received_at)
        for i, (name, ctype, addr) in enumerate(rows)
    ]
    return apply_missing_cells(spark.createDataFrame(data, REGISTER_SCHEMA))


def register_rows(spark, rows):
    """Register rows from full tuples in register column order."""
    return apply_missing_cells(spark.createDataFrame(rows, REGISTER_SCHEMA))


def catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def requests(spark, rows):
    """Requests from (request_id, city, budget) triples."""
    data = [(rid, city, budget, T0, "web") for rid, city, budget in rows]
    return spark.createDataFrame(data, REQUEST_SCHEMA)
