"""Reader for the EV price catalog, with a built-in fallback."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chargeready.functions.text import missing_cell

CATALOG_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("price", T.DoubleType()),
    T.StructField("source", T.StringType()),
])

# The five built-in catalog rows used only when no catalog file exists:
# model, price in million rupiah, and where the price was quoted.
DEFAULT_CATALOG: tuple[tuple[str, float, str], ...] = (
    ("Wuling Air EV", 243.0, "SEVA.id"),
    ("Wuling Binguo EV", 348.0, "SEVA.id"),
    ("MG 4 EV", 433.0, "Moladin"),
    ("BYD Atto 3", 515.0, "Kompas"),
    ("Hyundai Ioniq 5", 782.0, "AstraOtoshop"),
)

# Accepted header names of each catalog column, English first.
CATALOG_HEADERS: dict[str, tuple[str, ...]] = {
    "model": ("model",),
    "price": ("price", "harga_juta"),
    "source": ("source", "sumber"),
}


def default_catalog(spark: SparkSession) -> DataFrame:
    """The built-in catalog."""
    return spark.createDataFrame(list(DEFAULT_CATALOG), CATALOG_SCHEMA)


def bind_catalog(raw: DataFrame) -> DataFrame:
    """Select model, price and source by header name, typed; NaN prices become null.

    Rows pass through unchanged otherwise: duplicates and text variants stay.
    A missing price (or model) column is an error.
    """
    cols = {}
    for name, headers in CATALOG_HEADERS.items():
        found = next((h for h in headers if h in raw.columns), None)
        if found is None:
            if name == "source":
                cols[name] = F.lit(None).cast("string")
                continue
            raise ValueError(f"catalog lacks the '{name}' column (header one of {', '.join(headers)})")
        cols[name] = F.col(found)
    price = cols["price"].cast("double")
    return raw.select(
        cols["model"].cast("string").alias("model"),
        F.when(~F.isnan(price), price).alias("price"),
        cols["source"].cast("string").alias("source"),
    )


def read_catalog(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load the catalog from CSV (with header) or Parquet; the built-in rows only if the file is missing."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "true")
    try:
        raw = reader.format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return default_catalog(spark)
        raise
    if fmt == "csv":
        # Cells of a CSV file are text as typed, placeholders included.
        raw = raw.select(*(missing_cell(F.col(f"`{c}`")).alias(c) for c in raw.columns))
    return bind_catalog(raw)
