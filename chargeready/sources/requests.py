"""Reader for feasibility requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("city", T.StringType()),
    T.StructField("budget", T.DoubleType()),
    T.StructField("requested_at", T.TimestampType(), False),
    T.StructField("channel", T.StringType()),
])


def bind_requests(raw: DataFrame) -> DataFrame:
    """Select the request columns by name, typed. Rows, retried copies included, pass through."""
    missing = [f.name for f in REQUEST_SCHEMA.fields if f.name not in raw.columns and f.name != "channel"]
    if missing:
        raise ValueError(f"request input lacks column(s): {', '.join(missing)}")
    return raw.select([
        (F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in REQUEST_SCHEMA.fields
    ])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Load a request table (Parquet)."""
    return bind_requests(spark.read.parquet(path))
