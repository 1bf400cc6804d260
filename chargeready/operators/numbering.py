"""Global row numbers without moving a table into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeready.session import reliable_checkpoint


def _in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` dealt into ranges of ``order``, with the number of each row's range in ``_part``.

    Range bounds come from a sample, so two shuffles may set them differently. The rows are
    written with their range after one shuffle, and every later pass reads these. The input
    is checkpointed before, so that sampling doesn't compute it again.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable_checkpoint(df).repartitionByRange(parts, *order)
    return reliable_checkpoint(ranged.withColumn("_part", F.spark_partition_id()))


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``.

    The table is range-partitioned on the order, each range is numbered locally,
    and each partition's offset comes from a tiny table of per-partition counts
    (one row per partition). Rows tied on the whole order take their places in
    either order. No task holds more than one range.

    """
    ranged = _in_ranges(df, order)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )


def running_totals(df: DataFrame, group: str, order: str, value: str) -> DataFrame:
    """Add ``cum`` (running sum of ``value`` within ``group`` in ``order``, ties
    by position) and ``total`` (the group's sum), without one task per group.

    Rows are range-partitioned on (group, order), so a group larger than a range
    is split over several tasks. Running sums are taken inside each range, and
    each (range, group) gets the sum of the same group's earlier ranges from a
    small table with at most one row per range and group. Null groups count as
    one group.
    """
    ranged = _in_ranges(df, [F.col(group), F.col(order)])
    local = ranged.withColumn(
        "_local",
        F.sum(value).over(
            Window.partitionBy("_part", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    per_range = ranged.groupBy("_part", group).agg(F.sum(value).alias("_range_sum"))
    offsets = per_range.select(
        F.col("_part").alias("_o_part"),
        F.col(group).alias("_o_group"),
        F.coalesce(
            F.sum("_range_sum").over(
                Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_range_sum").over(Window.partitionBy(group)).alias("total"),
    )
    joined = local.join(
        offsets, (F.col("_part") == F.col("_o_part")) & F.col(group).eqNullSafe(F.col("_o_group"))
    )
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias("cum"), "total")
