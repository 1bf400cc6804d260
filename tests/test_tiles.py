"""Map tiles against the map's formulas row by row, and jobs that keep their results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from chargeready.operators.tiles import map_tiles
from chargeready.plans import jobs


def test_tiles_equal_plain_sums(spark):
    # Positions made up for the test: edges of the map and of tiles, a crowd, and rows without a place.
    places = [(0.0, 180.0), (0.0, -180.0), (85.05, 1.0), (-85.05, 1.0), (86.0, 1.0), (0.0, 0.0), (None, 5.0), (-6.2, 106.8), (-6.21, 106.81), (-6.2, 106.8), (45.0, 90.0)]
    rows = [(*p, [None, "fast", "ultrafast"][k % 3], [None, 22.0, 150.0][k % 3]) for k, p in enumerate(places)]
    want = defaultdict(list)
    for lat, lon, category, power in rows:
        if lat is None or abs(lat) > 85.0511 or (lat, lon) == (0, 0):
            continue
        for z in range(13):
            p = math.radians(lat)
            x = min(math.floor((lon + 180) / 360 * 2**z), 2**z - 1)
            want[z, x, math.floor((1 - math.log(math.tan(p) + 1 / math.cos(p)) / math.pi) / 2 * 2**z)].append((lat, lon, category, power))
    found = {(r.zoom, r.x, r.y): r for r in map_tiles(spark.createDataFrame(rows, "latitude double, longitude double, charger_category string, power_kw double")).collect()}
    assert set(found) == set(want)
    for key, own in want.items():
        r, powers = found[key], [p for *_, p in own if p is not None]
        assert (r.stations, r.ultrafast_count) == (len(own), sum(c == "ultrafast" for _, _, c, _ in own))
        assert r.avg_power_kw == (pytest.approx(sum(powers) / len(powers)) if powers else None)
        assert (r.latitude, r.longitude) == pytest.approx((sum(o[0] for o in own) / len(own), sum(o[1] for o in own) / len(own)))


def test_a_stored_job_replaces_its_table(spark, sf001, tmp_path):
    plain = jobs.catalog_ingest(spark, sf001)
    for _ in range(2):
        kept = jobs.catalog_ingest(spark, sf001, out_root=str(tmp_path))
        assert kept.columns == plain.columns and kept.count() == plain.count()
    assert jobs.register_upsert(spark, sf001, out_root=str(tmp_path)).exceptAll(jobs.register_upsert(spark, sf001)).isEmpty()
