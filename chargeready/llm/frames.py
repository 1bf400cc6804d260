"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """Mark a frame of a few numeric columns for broadcasting if it has at most ``max_rows`` rows.

    Beyond that the join that follows shuffles. ``df`` should be checkpointed:
    its rows are counted here. If ``df`` gathers the rows of another frame in lists,
    give that one as ``counted``.
    """
    return F.broadcast(df) if (counted or df).limit(max_rows + 1).count() <= max_rows else df


def without(docs: DataFrame, removed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in the one-column frame ``removed``; rows without an id stay."""
    gone = broadcast_if_small(removed.toDF("__gone"))
    return docs.join(gone, docs[id_col] == gone["__gone"], "left_anti")
