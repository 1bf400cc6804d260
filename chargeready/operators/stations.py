"""Operators over station rows: enrichment, merging versions, and register audits.

Input is a register DataFrame as produced by :mod:`chargeready.sources.register`
(missing-cell rule applied). Nothing here collects rows to the driver: audits
are grouped aggregates, per-text parsing runs once per distinct text after a
map-side-combined ``groupBy``, and version merging is a semi-join against the
(small) per-workbook latest-version table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.functions import text
from chargeready.sources.register import TEXT_COLUMNS

ROW_KEY = ("workbook", "sheet_row", "received_at")
CELL_COLUMNS = ("station_name", "charger_type", "address", "operator", "latitude", "longitude")


def enrich_stations(stations: DataFrame) -> DataFrame:
    """Add ``power_kw``, ``charger_category`` and ``city`` to every station row.

    A narrow projection: no row is dropped and no shuffle happens.
    """
    return stations.withColumns({
        "power_kw": text.power_kw(F.col("charger_type")),
        "charger_category": text.charger_category(F.col("charger_type")),
        "city": text.resolve_city(F.col("address")),
    })


def distinct_rows(stations: DataFrame) -> DataFrame:
    """One row per (workbook, sheet_row, received_at); such rows are copies of each other,
    so a plain ``distinct`` (a hash aggregate, no sort) keeps one of each."""
    return stations.distinct()


def power_by_row(stations: DataFrame) -> DataFrame:
    """Parsed power of each distinct register row."""
    return (
        stations.select(*ROW_KEY, "charger_type").distinct()
        .withColumn("power_kw", text.power_kw(F.col("charger_type")))
    )


def category_by_row(stations: DataFrame) -> DataFrame:
    """Parsed charger category of each distinct register row."""
    return (
        stations.select(*ROW_KEY, "charger_type").distinct()
        .withColumn("charger_category", text.charger_category(F.col("charger_type")))
    )


def distinct_addresses(stations: DataFrame) -> DataFrame:
    """Distinct non-null address texts."""
    return stations.select("address").where(F.col("address").isNotNull()).distinct()


def keyword_cities(stations: DataFrame) -> DataFrame:
    """City named by a keyword in each distinct address (null if none)."""
    return distinct_addresses(stations).withColumn("keyword_city", text.city_by_keyword(F.col("address")))


def admin_prefix_cities(stations: DataFrame) -> DataFrame:
    """Leftmost administrative-prefix phrase of each distinct address, title-cased."""
    return distinct_addresses(stations).withColumn("prefix_city", text.city_by_admin_prefix(F.col("address")))


def segment_cities(stations: DataFrame) -> DataFrame:
    """Second-to-last comma part of each distinct address, title-cased."""
    return distinct_addresses(stations).withColumn("segment_city", text.city_by_segment(F.col("address")))


def titled_addresses(stations: DataFrame) -> DataFrame:
    """Each distinct address lower-cased, then title-cased as city names are."""
    return distinct_addresses(stations).withColumn("titled", text.title_case(F.lower(F.col("address"))))


def address_city_map(stations: DataFrame) -> DataFrame:
    """Every distinct address (nulls as one) with its city, the rule that decided it, and its row count.

    Rows are counted first, so the parsing runs once per distinct address.
    """
    counts = stations.groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "address",
        text.resolve_city(F.col("address")).alias("city"),
        text.city_rule(F.col("address")).alias("rule"),
        "rows",
    )


def city_resolution_rules(stations: DataFrame) -> DataFrame:
    """How many rows, and how many distinct cities, each city rule decided."""
    return (
        address_city_map(stations)
        .groupBy("rule")
        .agg(F.sum("rows").alias("rows"), F.count_distinct("city").alias("cities"))
    )


def charger_type_catalog(stations: DataFrame, weights: Mapping[str, int] = scoring.CATEGORY_WEIGHTS) -> DataFrame:
    """Every distinct charger-type text with its parse, weight and row count."""
    counts = stations.groupBy("charger_type").agg(F.count(F.lit(1)).alias("rows"))
    category = text.charger_category(F.col("charger_type"))
    return counts.select(
        "charger_type",
        text.power_kw(F.col("charger_type")).alias("power_kw"),
        category.alias("charger_category"),
        scoring.category_weight(category, weights).cast("int").alias("weight"),
        F.coalesce(category == F.lit(scoring.ULTRAFAST), F.lit(False)).alias("ultrafast"),
        "rows",
    )


def latest_versions(stations: DataFrame) -> DataFrame:
    """The newest ``received_at`` of each workbook: one small row per workbook."""
    return stations.groupBy("workbook").agg(F.max("received_at").alias("received_at"))


def register_upsert(stations: DataFrame) -> DataFrame:
    """Merge workbook versions: per workbook, only the rows of its newest version, copies once.

    Order-independent and idempotent: the result depends only on the set of
    input rows, so merging the same input again changes nothing. The newest
    version per workbook is a small aggregate; the semi-join keeps the station
    rows in place, and only the final de-duplication shuffles them.
    """
    newest = stations.join(latest_versions(stations), ["workbook", "received_at"], "left_semi")
    # Within one version, rows sharing a sheet row are copies: distinct keeps one.
    return newest.distinct().select(stations.columns)


def duplicate_register_rows(stations: DataFrame) -> DataFrame:
    """Register rows loaded more than once, with their number of copies."""
    return (
        stations.groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def workbook_versions(stations: DataFrame) -> DataFrame:
    """Per workbook: versions, first and last arrival, rows of the newest version, and
    rows that changed between the previous and the newest version (null equals null).

    ``stations`` is the register as loaded, so cells are compared as typed.
    """
    rows = distinct_rows(stations)
    versions = (
        rows.groupBy("workbook")
        .agg(F.array_sort(F.collect_set("received_at")).alias("vs"))
        .select(
            "workbook",
            F.size("vs").cast("long").alias("versions"),
            F.element_at("vs", 1).alias("first_received_at"),
            F.element_at("vs", -1).alias("last_received_at"),
            F.when(F.size("vs") > 1, F.element_at("vs", -2)).alias("previous_received_at"),
        )
    )
    latest = rows.join(
        versions.select("workbook", F.col("last_received_at").alias("received_at")), ["workbook", "received_at"], "left_semi"
    )
    latest_rows = latest.groupBy("workbook").agg(F.count_distinct("sheet_row").alias("latest_rows"))
    previous = rows.join(
        versions.where(F.col("previous_received_at").isNotNull())
        .select("workbook", F.col("previous_received_at").alias("received_at")),
        ["workbook", "received_at"],
        "left_semi",
    )
    cur = latest.select("workbook", "sheet_row", *[F.col(c).alias(f"cur_{c}") for c in CELL_COLUMNS])
    prev = previous.select("workbook", "sheet_row", *[F.col(c).alias(f"prev_{c}") for c in CELL_COLUMNS])
    differs = F.lit(False)
    for c in CELL_COLUMNS:
        differs = differs | ~F.col(f"cur_{c}").eqNullSafe(F.col(f"prev_{c}"))
    changed = (
        cur.join(prev, ["workbook", "sheet_row"])
        .where(differs)
        .groupBy("workbook")
        .agg(F.count_distinct("sheet_row").alias("changed_rows"))
    )
    return (
        versions.join(latest_rows, "workbook", "left")
        .join(changed, "workbook", "left")
        .select(
            "workbook", "versions", "first_received_at", "last_received_at",
            F.coalesce("latest_rows", F.lit(0)).cast("long").alias("latest_rows"),
            F.coalesce("changed_rows", F.lit(0)).cast("long").alias("changed_rows"),
        )
    )


def register_quality_report(raw: DataFrame) -> DataFrame:
    """Per loaded workbook version: missing and placeholder cells, unparsable charger
    types, unresolved addresses and copied rows.

    ``raw`` is the register before the missing-cell rule. Rows are first folded per
    (workbook, received_at, sheet_row), so distinct sheet rows are counted without
    a separate distinct aggregate.
    """
    placeholder = sum(
        (F.when(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull(), 1).otherwise(0) for c in TEXT_COLUMNS),
        F.lit(0),
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    per_row = (
        raw.select(*ROW_KEY, *[F.col(c).alias(f"raw_{c}") for c in TEXT_COLUMNS], *TEXT_COLUMNS)
        .withColumns({c: text.missing_cell(F.col(c)) for c in TEXT_COLUMNS})
    )
    per_row = enrich_stations(per_row)
    folded = per_row.groupBy("workbook", "received_at", "sheet_row").agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("station_name").isNull()).alias("missing_name"),
        n(F.col("charger_type").isNull()).alias("missing_type"),
        n(F.col("address").isNull()).alias("missing_address"),
        F.sum(placeholder).alias("placeholder_cells"),
        n(F.col("charger_type").isNotNull() & F.col("power_kw").isNull()).alias("no_power"),
        n(F.col("charger_type").isNotNull() & F.col("charger_category").isNull()).alias("no_category"),
        n(F.col("city") == F.lit(text.OTHER_CITY)).alias("other_city"),
    )
    measures = ["rows", "missing_name", "missing_type", "missing_address", "placeholder_cells",
                "no_power", "no_category", "other_city"]
    return (
        folded.groupBy("workbook", "received_at")
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures], F.count(F.lit(1)).alias("distinct_rows"))
        .select("workbook", "received_at", *measures,
                (F.col("rows") - F.col("distinct_rows")).alias("copy_rows"))
    )


def coordinate_issues(stations: DataFrame) -> DataFrame:
    """Per loaded workbook version: rows whose position cannot be mapped as given.

    ``missing_position``: latitude or longitude null or NaN. ``zero_position``:
    either is exactly 0 (a placeholder, not a place). ``swapped_position``: the
    latitude is outside -90..90 while the longitude would be a valid latitude,
    so swapping the two repairs the row. ``out_of_range``: any other latitude
    outside -90..90 or longitude outside -180..180. Each row counts in at most
    one column, in that order.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    zero = ~missing & ((lat == 0) | (lon == 0))
    swapped = ~missing & ~zero & (F.abs(lat) > 90) & (F.abs(lon) <= 90)
    out_of_range = ~missing & ~zero & ~swapped & ((F.abs(lat) > 90) | (F.abs(lon) > 180))

    def n(cond):
        return F.count(F.when(cond, 1))

    return stations.groupBy("workbook", "received_at").agg(
        F.count(F.lit(1)).alias("rows"),
        n(missing).alias("missing_position"),
        n(zero).alias("zero_position"),
        n(swapped).alias("swapped_position"),
        n(out_of_range).alias("out_of_range"),
    )
