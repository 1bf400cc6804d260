"""Jobs over a folder of files as delivered. Each run publishes its tables together under ``out_root``; a rerun replaces them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chargeready.operators import cities, recommend, stations
from chargeready.plans import publish
from chargeready.sources import deliveries


def _stage(df: DataFrame, out_root: str, run_id: str, table: str) -> DataFrame:
    return df.sparkSession.read.parquet(publish.write_table(df, out_root, run_id, table))


def _take_in(files: DataFrame, out_root: str, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Decode every workbook once; write the stations and the unusable files. Returns the decoded rows and the stations."""
    decoded = _stage(deliveries.decode_workbooks(files), out_root, run_id, "decoded")
    _stage(deliveries.unusable_workbooks(decoded), out_root, run_id, "quarantine")
    return decoded, _stage(deliveries.delivered_stations(decoded), out_root, run_id, "stations")


def workbook_intake(files: DataFrame, out_root: str) -> DataFrame:
    """Load all workbooks of ``files`` (``file_name, content``) into the table ``stations``, list the unusable ones in ``quarantine``, and report on each in ``intake``."""
    run_id = publish.new_run_id()
    decoded, _ = _take_in(files, out_root, run_id)
    report = _stage(deliveries.intake_report(decoded), out_root, run_id, "intake")
    publish.publish(files.sparkSession, out_root, run_id)
    return report


def readiness_from_files(files: DataFrame, requests: DataFrame, out_root: str) -> DataFrame:
    """From delivered files to verdicts: the tables ``stations``, ``quarantine``, ``city_scores`` and ``verdicts``, of which the last is returned.

    Every row of every usable workbook counts, repeats included.
    """
    run_id = publish.new_run_id()
    catalog = deliveries.delivered_catalog(files)
    _, rows = _take_in(files, out_root, run_id)
    scores = _stage(cities.city_scores(stations.enrich_stations(rows)), out_root, run_id, "city_scores")
    verdicts = _stage(recommend.feasibility(requests, scores, catalog), out_root, run_id, "verdicts")
    publish.publish(files.sparkSession, out_root, run_id)
    return verdicts
