"""Stations summed up per tile of a web map, at every zoom level."""

from __future__ import annotations

from math import pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.functions import scoring
from chargeready.operators.distances import valid_position

DEEPEST = 12
# The map's projection ends at this latitude, where the world is a square.
MOST_LATITUDE = 85.0511
SUMS = ("stations", "ultrafast_count", "power", "powered", "latitude", "longitude")


def map_tiles(enriched: DataFrame, deepest: int = DEEPEST) -> DataFrame:
    """``zoom, x, y`` with the station rows there, the ultrafast ones, their mean power and mean position, for zoom 0 to ``deepest``.

    Rows are added up once, in the smallest tiles; each larger tile is the sum of those inside it. Rows without a valid position, or beyond the map's edge, are left out.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    size, angle = 1 << deepest, F.radians(lat)
    x = F.least(F.floor((lon + 180) / 360 * size), F.lit(size - 1))
    y = F.floor((1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / pi) / 2 * size)
    smallest = enriched.where(valid_position(lat, lon) & lat.between(-MOST_LATITUDE, MOST_LATITUDE)).groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(
        F.count("*").alias("stations"), F.count(F.when(F.col("charger_category") == scoring.ULTRAFAST, 1)).alias("ultrafast_count"),
        F.sum("power_kw").alias("power"), F.count("power_kw").alias("powered"), F.sum(lat).alias("latitude"), F.sum(lon).alias("longitude"),
    )
    larger = F.array(*(F.struct(F.lit(z).alias("zoom"), F.shiftright("x", deepest - z).alias("x"), F.shiftright("y", deepest - z).alias("y")) for z in range(deepest + 1)))
    tiles = smallest.select(F.explode(larger).alias("tile"), *SUMS).select("tile.*", *SUMS).groupBy("zoom", "x", "y").agg(*(F.sum(c).alias(c) for c in SUMS))
    mean_power = F.try_divide("power", "powered").alias("avg_power_kw")
    return tiles.select("zoom", "x", "y", "stations", "ultrafast_count", mean_power, *((F.col(c) / F.col("stations")).alias(c) for c in ("latitude", "longitude")))
