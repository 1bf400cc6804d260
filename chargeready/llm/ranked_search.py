"""Ranked lexical search: the best documents for each item of a query set.

The index is split by term among a few owners, rarest terms first, and by document into blocks.
An item's bundle carries a sparse accumulator for each block: the documents found so far with their
integer scores. It goes through the owners one after another; each adds what its terms
contribute. Scores only grow, so an owner also knows which documents can't come among an item's best any more, and drops them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeready.llm.texts import ALNUM, U64, groups, span_hashes, text_chunks, word_spans
from chargeready.session import reliable_checkpoint, ship_by_value

OWNERS = 3
# Documents of a block, and items times documents in it: these bound what a task holds.
BLOCK_DOCS, BLOCK_SCORES = 2048, 1 << 24
# Every task holds the query terms; a larger query set is answered in parts.
TERMS_AT_ONCE = 1_000_000

BUNDLE = "block int, item int, docs array<int>, scores array<long>, best array<struct<score: long, doc_id: long>>"
POSTINGS = "block int, owner int, ids array<long>, terms array<int>, starts array<int>, docs array<int>, points array<int>"


def _lists(sizes: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values, kind))


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of a chunk and where each text's begin. A term is a run of letters, digits and characters beyond ASCII; A-Z count as a-z."""
    starts, ends, first = word_spans(data, bounds, ALNUM)
    return span_hashes(data, starts, ends), first


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, data, bounds in text_chunks(batch["text"]):
            terms, first = _terms(data, bounds)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(text + at)), pa.array(terms.view(np.int64))], ["item", "term"])


def rank_documents(
    docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``(item, rank, doc_id, score)``: each item's ``top`` documents with the highest scores above 0; equal scores by ascending id.

    A term in df of N documents weighs floor(1000 ln((2N + 2) / (2 df + 1))). Found tf times in a document, it adds its weight
    times tf 10^9 div (1000 tf + 8 m), where m grows from 10 with the document's length, to 100 at the average length.
    A null text has no terms; texts without a term count nowhere. Rows without an id are left out, in both
    tables. Texts of items with the same id are one item. A repeated document row is a document of its own. Ids of documents are integers.
    """
    named = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    kind = named.schema["item"].dataType.simpleString()
    terms = reliable_checkpoint(named.mapInArrow(_item_terms, f"item {kind}, term long").distinct())
    parts = terms.count() // TERMS_AT_ONCE + 1
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return reduce(DataFrame.union, (_rank(rows, terms.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == k), top) for k in range(parts)))


def _rank(rows: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    spark = rows.sparkSession
    wanted = terms.toArrow()
    item_ids = wanted["item"].combine_chunks().dictionary_encode()
    known, term_of = np.unique(wanted["term"].to_numpy().view(U64), return_inverse=True)
    item_of, n_items = item_ids.indices.to_numpy(), len(item_ids.dictionary)
    shared = spark.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each text its number of terms, and the query terms in it with their counts."""
        for batch in batches:
            for at, data, bounds in text_chunks(batch["text"]):
                found, first = _terms(data, bounds)
                n = np.diff(first)
                place = np.searchsorted(shared.value, found)
                hit = np.flatnonzero(np.append(shared.value, U64(0))[place] == found) if len(shared.value) else np.zeros(0, np.int64)
                packed = np.sort(np.repeat(np.arange(len(n)), n)[hit] << 32 | place[hit])
                begin = np.flatnonzero(np.diff(packed, prepend=-1))
                own = np.bincount(packed[begin] >> 32, minlength=len(n))
                columns = [_lists(own, packed[begin] & 0xFFFFFFFF, pa.int32()), _lists(own, np.diff(np.append(begin, len(packed))), pa.int32())]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(n)), pa.array(n), *columns], ["id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten(), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int32()), pa.array(total[total > 0])], ["term", "df"])

    texts = reliable_checkpoint(rows.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = texts.agg(F.count("*"), F.sum("n")).first()
    held = texts.select("terms").mapInArrow(holders, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(known), np.int64)
    df[held["term"].to_numpy()] = held["df"].to_numpy()
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)

    # Owners take the terms from rare to common, with about equal weights in the items.
    rare_first = np.argsort(-weight, kind="stable")
    mass = np.cumsum((weight * np.bincount(term_of, minlength=len(known)))[rare_first])
    owner = np.zeros(len(known), np.int64)
    owner[rare_first] = np.minimum((mass - 1) * OWNERS // max(int(mass[-1]) if len(mass) else 1, 1), OWNERS - 1).clip(0)
    plan = spark.sparkContext.broadcast((owner, weight, [_split(item_of, term_of, owner == k, n_items) for k in range(OWNERS)]))

    def invert(block: pa.Table) -> pa.Table:
        """The posting lists of a block of documents, one row for each owner. Documents are numbered in the order of their ids."""
        block = block.sort_by("id").combine_chunks()
        lists = block["terms"].combine_chunks()
        doc = np.repeat(np.arange(len(block)), lists.value_lengths())
        term, tf = lists.flatten().to_numpy(), block["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = 10 + 90 * block["n"].to_numpy() * n_docs // n_terms
        points = 10**9 * tf // (1000 * tf + 8 * m[doc])
        out = []
        for k in range(OWNERS):
            own = np.flatnonzero(plan.value[0][term] == k)
            order, begin = groups(term[own])
            own = own[order]
            out.append({
                "block": block["block"][0].as_py(), "owner": k, "ids": block["id"].to_numpy(), "terms": term[own][begin],
                "starts": np.append(begin, len(own)).astype(np.int32), "docs": doc[own].astype(np.int32), "points": points[own].astype(np.int32),
            })
        return pa.Table.from_pylist(out, schema)

    schema = spark.createDataFrame([], POSTINGS).toArrow().schema
    docs_each = max(1, min(BLOCK_DOCS, BLOCK_SCORES // max(n_items, 1)))
    block = F.pmod(F.xxhash64("id"), F.lit(n_docs // docs_each + 1)).cast("int").alias("block")
    postings = reliable_checkpoint(texts.select(block, "*").groupBy("block").applyInArrow(invert, POSTINGS))

    bundles, least = spark.createDataFrame([], BUNDLE), np.zeros(n_items, np.int64)
    for k in range(OWNERS):
        stage = bundles.groupBy("block").cogroup(postings.where(F.col("owner") == k).groupBy("block"))
        bundles = reliable_checkpoint(stage.applyInArrow(_add(plan, k, least, top), BUNDLE))
        best = _best(bundles, top)
        if k < OWNERS - 1:
            full = best.where(F.col("rank") == top).select("item", "score").toArrow()
            least = np.zeros(n_items, np.int64)
            least[full["item"].to_numpy()] = full["score"].to_numpy()
    names = spark.createDataFrame(pa.table({"item": pa.array(np.arange(n_items, dtype=np.int32)), "name": item_ids.dictionary})) if n_items else terms.select(F.lit(0).alias("item"), F.col("item").alias("name"))
    return best.join(F.broadcast(names), "item").select(F.col("name").alias("item"), "rank", "doc_id", "score")


def _split(item_of: np.ndarray, term_of: np.ndarray, own: np.ndarray, n_items: int) -> list[np.ndarray]:
    """The terms of each item that one owner has."""
    mine = np.flatnonzero(own[term_of])
    mine = mine[np.argsort(item_of[mine], kind="stable")]
    return np.split(term_of[mine], np.searchsorted(item_of[mine], np.arange(1, n_items))) if n_items else []


def _add(plan, k: int, least: np.ndarray, top: int):
    """The owner's step on one block: add its terms' contributions to every item's accumulator, then drop what can't reach the score ``least`` of its item."""

    def add(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        _, weight, terms_of = plan.value
        (lists,) = postings.to_pylist() if len(postings) else ({"ids": [], "terms": [], "starts": [0], "docs": [], "points": []},)
        ids, starts, docs, points = (np.array(lists[c], np.int64) for c in ("ids", "starts", "docs", "points"))
        span = {t: slice(starts[i], starts[i + 1]) for i, t in enumerate(lists["terms"])}
        before = {r["item"]: r for r in bundles.select(["item", "docs", "scores"]).to_pylist()}
        out = []
        for item in range(len(least)):
            own, had = [t for t in terms_of[k][item] if t in span], before.get(item)
            # What an item's terms can add at most: a term gives less than a million times its weight.
            later = sum(int(weight[terms_of[j][item]].sum()) for j in range(k + 1, OWNERS)) * 10**6
            fresh = later + int(weight[terms_of[k][item]].sum()) * 10**6 >= least[item]
            if not had and not (own and fresh):
                continue
            score = np.zeros(len(ids), np.int64)
            if had:
                score[had["docs"]] = had["scores"]
            for t in own:
                score[docs[span[t]]] += weight[t] * points[span[t]]
            found = np.flatnonzero(score) if fresh else np.array(had["docs"])
            found = found[(score[found] > 0) & (score[found] + later >= least[item])]
            if len(found):
                lead = found[np.argsort(-score[found], kind="stable")[:top]]
                best = [{"score": s, "doc_id": d} for s, d in zip(score[lead].tolist(), ids[lead].tolist(), strict=True)]
                out.append({"block": postings["block"][0].as_py(), "item": item, "docs": found, "scores": score[found], "best": best})
        return pa.Table.from_pylist(out, schema)

    pair = pa.struct([("score", pa.int64()), ("doc_id", pa.int64())])
    schema = pa.schema([("block", pa.int32()), ("item", pa.int32()), ("docs", pa.list_(pa.int32())), ("scores", pa.list_(pa.int64())), ("best", pa.list_(pair))])
    return add


def _best(bundles: DataFrame, top: int) -> DataFrame:
    """Each item's leading documents over all blocks. Spark keeps only ``top`` rows an item in each task before it shuffles."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return bundles.select("item", F.inline("best")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


ship_by_value(__name__)
