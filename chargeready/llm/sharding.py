"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential time from a hash of the document's id and
the child's name, at the rate of the child's weight, and the earliest draw wins. A changed
weight therefore moves documents only between the changed child and its siblings, and
nothing moves inside the other subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks that the rows of a shard are numbered in; 1,024 keep a block of a shard with billions of rows small.
BLOCKS = 1024


@dataclass(frozen=True)
class Node:
    """A region or rack with children, or a shard with a number."""

    name: str
    weight: float
    children: tuple["Node", ...] = field(default=())
    shard: int | None = None


def group(name: str, children: list[Node]) -> Node:
    """A node that weighs what its children weigh."""
    return Node(name, sum(c.weight for c in children), tuple(children))


def shard_tree(regions: int = 3, racks: int = 2, shards: int = 4, added: int = 0) -> Node:
    """``regions * racks * shards`` equal shards, and ``added`` later ones.

    A later shard forms a region of its own. So it takes documents only into itself, however many were added before.
    """
    base = [
        group(f"region-{r}", [
            group(f"region-{r}/rack-{k}", [Node(f"shard-{n}", 1.0, shard=n) for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)])
            for k in range(racks)
        ])
        for r in range(regions)
    ]
    first = regions * racks * shards
    return group("root", base + [group(f"region-of-{n}", [Node(f"shard-{n}", 1.0, shard=n)]) for n in range(first, first + added)])


def shard_of(key: Column, tree: Node) -> Column:
    """The shard of a key; all null keys share one. A child of weight 0 gets nothing."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    children = [c for c in tree.children if c.weight > 0]
    if len(children) == 1:
        return shard_of(key, children[0])
    # Every draw is in the plan once, whatever the branches: the code that Spark makes of it stays small enough to be compiled.
    return F.least(*(F.struct(_draw(key, c), F.lit(k).alias("child"), shard_of(key, c).alias("shard")) for k, c in enumerate(children)))["shard"]


def _draw(key: Column, node: Node) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11).cast("double") + 0.5) / float(1 << 53)
    return (-F.log(uniform) / node.weight).alias("time")


def assign_shards(docs: DataFrame, tree: Node, key_col: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``: the rows of a shard are numbered from 0 without gaps.

    The id and the tree decide the shard alone. Slots follow blocks of hashed ids and, in a
    block, the ids; each block is numbered on its own and starts where the one before it ends, so
    no task holds a whole shard. Rows with the same id, or none, get slots next to each other. An own
    ``shard`` or ``slot`` column is replaced.
    """
    key = F.col(key_col)
    placed = docs.withColumns({"shard": shard_of(key, tree).cast("int"), "__block": F.pmod(F.xxhash64(key, F.lit("block")), F.lit(BLOCKS)).cast("int")})
    before = Window.partitionBy("shard").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "__block").agg(F.count("*").alias("n"))
        .select("shard", "__block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "__block").orderBy(key))
    # One short row for each shard and block.
    numbered = placed.withColumn("__place", place).join(F.broadcast(starts), ["shard", "__block"])
    columns = [F.col(c) for c in docs.columns if c not in ("shard", "slot")]
    return numbered.select(*columns, "shard", (F.col("__start") + F.col("__place") - 1).alias("slot"))
