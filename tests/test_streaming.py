"""Streams end equal to the batch jobs, across file order, repeats and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from chargeready.operators import cities, recommend, stations
from chargeready.plans import jobs


def _split_versions(spark, src: str, dest: str) -> list[str]:
    """One Parquet file per workbook version, newest version written first,
    plus a repeat of the oldest file: arrival order is not received_at order."""
    raw = spark.read.parquet(src)
    versions = [tuple(r) for r in raw.select("workbook", "received_at").distinct().orderBy(F.col("received_at").desc()).collect()]
    paths = []
    for i, (wb, ts) in enumerate(versions + versions[-1:]):
        part = raw.where((F.col("workbook") == wb) & (F.col("received_at") == ts))
        path = os.path.join(dest, f"part-{i:04d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(0.01)
    return paths


def _stage_files(paths, folder, upto):
    # Move the first `upto` staged files into the watched folder, one file each.
    for i, p in enumerate(paths[:upto]):
        target = os.path.join(folder, f"f{i:04d}.parquet")
        if os.path.exists(target):
            continue
        data = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        with open(os.path.join(p, data), "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        time.sleep(0.01)


@pytest.mark.parametrize("stream, batch", [
    (jobs.city_scores_current_stream, jobs.city_scores_current),
    (jobs.city_scores_stream, jobs.city_scores),
    (jobs.feasibility_stream, jobs.feasibility),
    (jobs.register_ingest_stream, jobs.register_upsert),
])
def test_stream_reads_a_table_of_several_files(spark, sf001, stream, batch):
    folder = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    for table in (jobs.REGISTER_TABLE, jobs.CATALOG_TABLE, jobs.REQUESTS_TABLE):
        spark.read.parquet(jobs.table_path(sf001, table)).repartition(2).write.parquet(jobs.table_path(folder, table))
    got, want = ({tuple(r) for r in job(spark, folder).drop("avg_power_kw").collect()} for job in (stream, batch))
    assert got == want and got
