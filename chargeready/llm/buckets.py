"""Classes of similar sets, from candidate buckets that may hold a large part of all rows.

A bucket's members are not expanded into all pairs. They are compared with the bucket's first
member, then those outside its largest class with a few others, and at last those still outside
it with all. So no link between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.llm.components import connected_components
from chargeready.llm.frames import broadcast_if_small
from chargeready.llm.texts import U64
from chargeready.session import reliable_checkpoint, ship_by_value

SIMILARITY = 0.8
HUBS = 16


def sketches(items: np.ndarray, owner: np.ndarray, n: int, longs: int) -> pa.Array:
    """The sketch of each of ``n`` sets of hashed items: ``longs`` 64-bit words with a bit for each hash bucket in use."""
    present = np.zeros((n, longs * 64), bool)
    present[owner, (items % U64(longs * 64)).astype(np.int64)] = True
    words = pa.array(np.packbits(present, axis=1).reshape(-1).view(np.int64))
    return pa.FixedSizeListArray.from_arrays(words, longs).cast(pa.list_(pa.int64()))


def similar_sizes(size: Column, place: Column, other_size: Column, other_place: Column) -> Column:
    """Sets of more different sizes than this can't be similar enough."""
    return F.least(size, other_size) >= SIMILARITY * F.greatest(size, other_size) - 1e-9


def _sketches_overlap(size: Column, sketch: Column, other_size: Column, other_sketch: Column, longs: int) -> Column:
    """Each bit that differs stands for an item that only one set has; this bounds the similarity from above."""
    apart = sum((F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other_sketch, F.lit(i)))) for i in range(longs)), F.lit(0))
    return apart <= (1 - SIMILARITY) / (1 + SIMILARITY) * (size + other_size) + 1e-9


def linked_classes(
    buckets: DataFrame, sets: DataFrame, verify: Callable[[DataFrame], DataFrame], may_match: Callable[[Column, Column, Column, Column], Column], longs: int
) -> DataFrame:
    """``(node, component)`` of every set that is similar to another one.

    ``buckets`` has ``band, id, size, place``: similar sets share a band; ``sets`` has ``id, sketch`` of each set, with ``longs`` words.
    ``may_match`` tells from two members' sizes and places whether they can be similar, and ``verify`` returns
    those pairs ``(x, y)`` that are.
    """
    shared = reliable_checkpoint(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    members = reliable_checkpoint(buckets.join(broadcast_if_small(shared), "band"))
    hubs = members.groupBy("band").agg(F.min(F.struct("id", "size", "place")).alias("hub"))
    c = F.col
    spokes = members.join(hubs, "band").where((c("id") != c("hub.id")) & may_match(c("size"), c("place"), c("hub.size"), c("hub.place")))
    links = verify(reliable_checkpoint(spokes.select(c("id").alias("x"), c("hub.id").alias("y")).distinct()))
    for some in (HUBS, None):
        pairs = _across(members, connected_components(links), sets, may_match, some, longs)
        links = reliable_checkpoint(links.union(verify(reliable_checkpoint(pairs))))
    return connected_components(links)


def _across(members: DataFrame, classes: DataFrame, sets: DataFrame, may_match: Callable[[Column, Column, Column, Column], Column], hubs: int | None, longs: int) -> DataFrame:
    """Pairs from one bucket but two classes: nodes outside the bucket's largest class with all others, or with some ``hubs`` of them."""
    labelled = members.join(classes, F.col("id") == F.col("node"), "left").select("band", "n", "id", "size", "place", F.coalesce("component", "id").alias("class"))
    counts = labelled.groupBy("band", "class").agg(F.count("*").alias("m"))
    mixed = counts.groupBy("band").agg(F.max(F.struct("m", "class")).alias("main"), F.count("*").alias("classes")).where("classes > 1").select("band", F.col("main.class").alias("main"))
    labelled = reliable_checkpoint(labelled.join(mixed, "band").join(sets, "id"))
    few = labelled.where(F.col("class") != F.col("main")).drop("n", "main")
    few = few.select("band", *(F.col(c).alias(f"its_{c}") for c in ("id", "size", "place", "class", "sketch")))
    others = labelled.where(F.pmod(F.xxhash64("id"), F.col("n")) < hubs) if hubs else labelled
    c = F.col
    close = may_match(c("size"), c("place"), c("its_size"), c("its_place")) & _sketches_overlap(c("size"), c("sketch"), c("its_size"), c("its_sketch"), longs)
    pairs = few.join(others, "band").where((c("class") != c("its_class")) & close)
    return pairs.select(F.greatest("its_id", "id").alias("x"), F.least("its_id", "id").alias("y")).distinct()


ship_by_value(__name__)
