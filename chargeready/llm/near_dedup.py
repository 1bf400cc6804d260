"""Near-duplicate documents by weighted MinHash.

A document is the weighted set of its five-word shingles. A shingle found n times weighs as much as
n has binary digits, so that a phrase repeated all over a text doesn't outweigh the rest of it. BagMinHash signatures give an
unbiased estimate of the weighted Jaccard similarity of two multisets: each shingle
owns Poisson processes over dyadic ranges of weight, a point counts while it lies
below the shingle's weight, and every signature component keeps its earliest point.
Signatures are cut into bands; documents that share a band are compared exactly, by
the overlap of their multisets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.llm.buckets import SIMILARITY, linked_classes, similar_sizes, sketches
from chargeready.llm.frames import broadcast_if_small, without
from chargeready.llm.texts import ALNUM, CHUNK_BYTES, NOT_SPACE, U64, groups, mix, salt, shingle_hashes, span_hashes, text_chunks, word_spans
from chargeready.session import reliable_checkpoint, ship_by_value

SHINGLE = 5
# 24 bands of 5 components find a pair of similarity 0.8 with probability 0.99993.
BANDS, ROWS = 24, 5
SKETCH_LONGS = 16


def shingles(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a chunk and the text of each. Words are runs of letters, digits and bytes beyond ASCII,
    whatever their case; a text with none of these has its whole content, split at white space, as its words."""
    starts, ends, first = word_spans(data, bounds, ALNUM)
    found, text = shingle_hashes(span_hashes(data, starts, ends), first, size)
    bare = np.flatnonzero((np.diff(first) == 0) & (np.diff(bounds) > 0))
    if len(bare):
        starts, ends, first = word_spans(data, bounds, NOT_SPACE)
        more, its = shingle_hashes(span_hashes(data, starts, ends), first, size)
        own = np.isin(its, bare)
        found, text = np.concatenate([found, more[own]]), np.concatenate([text, its[own]])
    return found, text


def weigh(count: np.ndarray) -> np.ndarray:
    """Binary digits of each count."""
    return np.frexp(count.astype(np.float64))[1].astype(np.int64)


def bag_minhash(items: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signatures, ``n_texts`` by ``size``, of weighted sets: ``items[i]`` has integer ``weight[i] > 0`` in set ``text[i]``.

    A set's time horizon is set so that nearly always every component has a point by
    then; the few sets with a component left open are done again with a longer one.
    A set without items keeps infinite components.
    """
    signature = np.full(n_texts * size, np.inf)
    total = np.bincount(text, weight, n_texts)
    open_texts = total > 0
    horizon = np.where(open_texts, size * (np.log(size) + 3) / np.maximum(total, 1), 0)
    # Dyadic weight ranges [0, 1), [1, 2), [2, 4), ...: an item has a process for each range that its weight reaches into.
    top = int(weight.max(initial=0))
    spans = [(0, 1)] + [(1 << k, 1 << k) for k in range(top.bit_length()) if 1 << k < top]
    while open_texts.any():
        for level, (low, width) in enumerate(spans):
            own = np.flatnonzero((weight > low) & open_texts[text])
            seed = mix(items[own] + salt(level + 1))
            at, covered, limit = text[own], (weight[own] - low) / width, horizon[text[own]]
            time, step = np.zeros(len(own)), 0
            while len(seed):
                step += 1
                draw = mix(seed + salt(step))
                time = time - np.log(((draw >> U64(11)).astype(np.float64) + 0.5) / 2.0**53) / width
                live = time <= limit
                seed, at, covered, limit, time, draw = (x[live] for x in (seed, at, covered, limit, time, draw))
                draw = mix(draw)
                # The point's place in the range decides, as a walk down its halves would, whether the weight covers it.
                inside = (draw >> U64(32)).astype(np.float64) / 2.0**32 < covered
                slot = at * size + ((draw & U64(0xFFFFFFFF)) % U64(size)).astype(np.int64)
                np.minimum.at(signature, slot[inside], time[inside])
        open_texts = open_texts & np.isinf(signature.reshape(n_texts, size)).any(1)
        horizon = horizon * 2
    return signature.reshape(n_texts, size)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_chunks(batch["text"]):
            n = len(bounds) - 1
            found, text = shingles(data, bounds)
            order, begin = groups(text, found)
            items, of, weight = found[order][begin], text[order][begin], weigh(np.diff(np.append(begin, len(order))))
            signature = bag_minhash(items, of, weight, n, BANDS * ROWS).reshape(n, BANDS, ROWS).view(U64)
            bands = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=U64)), (n, BANDS))
            for k in range(ROWS):
                bands = mix(bands * U64(31) + signature[:, :, k])
            # Equal multisets have equal sums.
            sums = []
            for k in (1, 2):
                s = np.zeros(n, U64)
                np.add.at(s, of, mix(items + salt(k)) * weight.astype(U64))
                sums.append(pa.array(s.view(np.int64)))
            size = np.bincount(of, weight, n).astype(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, n), *sums, pa.array(size), lists, sketches(items, of, n, SKETCH_LONGS)], ["id", "a", "b", "size", "bands", "sketch"])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose multisets are similar enough."""
    for batch in batches:
        pairs = [np.zeros(0, np.int64)]
        step = max(1, int(len(batch) * CHUNK_BYTES / max(batch.nbytes, 1)))
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            pair, item, side = [], [], []
            for k, column in enumerate(("text_a", "text_b")):
                for at, data, bounds in text_chunks(part[column]):
                    found, text = shingles(data, bounds)
                    pair.append(text + at)
                    item.append(found)
                    side.append(np.full(len(found), k))
            pair, item, side = np.concatenate(pair), np.concatenate(item), np.concatenate(side)
            order, begin = groups(pair, item)
            if len(begin):
                of, right = pair[order][begin], np.add.reduceat(side[order], begin)
                left, right = weigh(np.diff(np.append(begin, len(order))) - right), weigh(right)
                least, most = np.bincount(of, np.minimum(left, right)), np.bincount(of, np.maximum(left, right))
                pairs.append(np.flatnonzero((most > 0) & (least >= SIMILARITY * most - 1e-9)) + first)
        yield batch.select(["x", "y"]).take(pa.array(np.concatenate(pairs)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, class_id, n_shingles)`` for every row: documents linked by a similarity of at least 0.8 share a class.

    ``class_id`` is the smallest id of the class. Texts with the same shingles are one
    node from the start, so copies cost nothing further. In each band bucket all nodes are
    compared with the smallest one. Nodes outside the bucket's largest class are then compared with
    about 16 others, and those still outside it with all. So no link between classes is missed, while
    a large group of near copies is never expanded into all pairs.

    A null text and a row without an id are alone in their class (``class_id`` is the own id).
    Equal empty or blank texts share a class. Repeated rows get equal results. Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = reliable_checkpoint(
        rows.where("id is not null and text is not null").mapInArrow(_sign, "id long, a long, b long, size long, bands array<long>, sketch array<long>")
    )
    sets = reliable_checkpoint(signed.groupBy("a", "b").agg(F.min(F.struct("id", "size", "bands", "sketch")).alias("s")).select("a", "b", "s.*"))
    buckets = sets.where("size > 0").select("id", "size", F.lit(0).alias("place"), F.explode("bands").alias("band"))
    classes = linked_classes(buckets, sets.select("id", "sketch"), lambda pairs: similar_pairs(pairs, rows), similar_sizes, SKETCH_LONGS)

    nodes = sets.select("a", "b", F.col("id").alias("node")).join(classes, "node", "left").select("a", "b", F.coalesce("component", "node").alias("class_id"))
    found = signed.select("id", "a", "b", "size").join(nodes, ["a", "b"]).select(F.col("id").alias("doc_id"), "class_id", F.col("size").alias("n_shingles"))
    rest = rows.where("id is null or text is null").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_shingles"))
    return found.union(rest)


def similar_pairs(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of the id pairs ``(x, y)`` whose texts have a weighted Jaccard similarity of at least 0.8."""
    texts = wanted_texts(pairs, rows)
    full = pairs.join(texts.toDF("x", "text_a"), "x").join(texts.toDF("y", "text_b"), "y")
    return reliable_checkpoint(full.mapInArrow(_overlaps, "x long, y long"))


def wanted_texts(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Id and text, once each, of the rows in any pair."""
    ids = reliable_checkpoint(pairs.select("x").union(pairs.select("y")).distinct().toDF("id"))
    return reliable_checkpoint(rows.join(broadcast_if_small(ids), "id").dropDuplicates(["id"]))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays, with all its columns.

    Rows without an id stay. A repeated row stays as often as it occurs, as one document.
    """
    removed = near_duplicates(docs, id_col, text_col).where("doc_id != class_id").select("doc_id")
    return without(docs, reliable_checkpoint(removed), id_col)


ship_by_value(__name__)
