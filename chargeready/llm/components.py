"""Connected components of a graph that may have billions of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.session import reliable_checkpoint


# Links that one task handles: 16 MB. Small graphs then need no shuffles in their many short rounds.
LINKS_PER_TASK = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has two long columns. Alternating star contraction: each round ties
    the larger neighbours of every node, then its smaller ones, to the smallest node
    around it. The links stay in Spark; only a row count and a checksum of each
    round reach the driver. Links with a null end or from a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = reliable_checkpoint(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    seen = _checksum(edges)
    while seen[0]:
        edges = edges.coalesce(seen[0] // LINKS_PER_TASK + 1)
        both = _pairs(edges, ("u", "v"), ("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = reliable_checkpoint(_pairs(larger.join(least, "u"), ("v", "m"), ("u", "m")).where("u != v").distinct())
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    return _pairs(edges, ("u", "v"), ("v", "v")).distinct().toDF("node", "component")


def _pairs(df: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """``(u, v)``: of each row one pair for each two columns named."""
    return df.select(F.inline(F.array(*(F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in columns))))


def _checksum(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
