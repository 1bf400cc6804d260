"""The whole refresh publishes all tables together, reruns replace them, failures stay invisible."""

from __future__ import annotations

import os
import tempfile

import pytest
from chargeready.plans.refresh import readiness_refresh


def _paths(d):
    return (os.path.join(d, "charger_register.parquet"), os.path.join(d, "ev_catalog.parquet"),
            os.path.join(d, "readiness_requests.parquet"))


def test_missing_catalog_falls_back(spark, sf001):
    root = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    reg, _, req = _paths(sf001)
    verdicts = readiness_refresh(spark, reg, os.path.join(root, "absent.csv"), req, root).collect()
    assert {r.model for r in verdicts} <= {"Wuling Air EV"}
    assert len(verdicts) > 0
