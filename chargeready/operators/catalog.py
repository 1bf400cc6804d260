"""Catalog audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.functions.text import PY_SPACE

CATALOG_GROUP = ("model", "price", "source", "battery_kwh", "range_km")


def catalog_issues(raw: DataFrame) -> DataFrame:
    """Catalog row groups that would distort rankings.

    Rows equal in every catalog column form a group (NaN equals NaN, null equals
    null). A group is reported when it is repeated, lacks a price, has a price
    at most 0, or has a model name with leading or trailing white space.
    """
    cols = [c for c in CATALOG_GROUP if c in raw.columns]
    price = F.col("price")
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .select(
            "model",
            F.when(~F.isnan(price), price).alias("price"),
            "source",
            "copies",
            (price.isNull() | F.isnan(price)).alias("price_missing"),
            F.coalesce(price <= 0, F.lit(False)).alias("price_nonpositive"),
            F.col("model").rlike(f"^{PY_SPACE}|{PY_SPACE}\\z").alias("model_untrimmed"),
        )
        .where(
            (F.col("copies") > 1) | F.col("price_missing") | F.col("price_nonpositive") | F.col("model_untrimmed")
        )
    )
