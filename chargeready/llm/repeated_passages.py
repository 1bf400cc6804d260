"""Remove passages of a hundred bytes or more that occur earlier in the corpus.

Texts are cut into pieces at anchors: the places whose next 32 bytes hash lowest in a stretch of a hundred. Equal
passages have equal anchors. A piece that occurs as a whole elsewhere needs no comparison by bytes. Where different pieces
have an anchor in common, they are dealt to shards by it. Each shard builds the suffix array of its pieces by induced
sorting, and neighbours with a common prefix of a hundred bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.llm.frames import broadcast_if_small
from chargeready.llm.suffixes import common_prefixes, suffix_array
from chargeready.llm.texts import BASE, U64, groups, mix, span_hashes, text_chunks
from chargeready.session import job_folder, ship_by_value

PASSAGE, ANCHOR = 100, 32
# Pieces of one shard: about 2 MB.
SHARD_PIECES = 16_000
# Places of pieces and passages are broadcast up to this many rows of a few numbers.
BROADCAST_PLACES = 4_000_000
BYTE = mix(np.arange(1001, 1257, dtype=U64))

PIECE = "key long, content long, doc_id long, start long, n long, known boolean"
PLACES = "key long, doc_id long, start long, n long"


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The pieces of a chunk of texts: hash of the anchor, hash of the content, text, place in the chunk, and how many passages start in it."""
    starts_in = np.maximum(np.diff(bounds) - PASSAGE + 1, 0)
    if not starts_in.any():
        none = np.zeros(0, np.int64)
        return none.view(U64), none.view(U64), none, none, none
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,)).copy()
    n, hashes = len(data) - ANCHOR + 1, U64(0)
    for k in range(0, ANCHOR, 8):
        hashes = hashes * U64(BASE) + words[k : k + n]
    hashes = mix(hashes)
    # The lowest hash of each stretch and, in the lower half of the number, its place; of equal ones the first.
    low = hashes & U64(0xFFFFFFFF00000000) | np.arange(n, dtype=U64)
    width, left = 1, PASSAGE - ANCHOR
    while left:
        step = min(width, left)
        low = np.minimum(low[:-step], low[step:])
        width, left = width + step, left - step
    text = np.repeat(np.arange(len(starts_in)), starts_in)
    start = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(starts_in) - starts_in, starts_in)
    anchor = (low[start] & U64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    size, start = np.diff(np.append(begin, len(text))), start[begin]
    return hashes[anchor[begin]], span_hashes(data, start, start + size + PASSAGE - 1, BYTE), text[begin], start, size


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of the texts. Those that occur earlier in the same chunk are known repeats; neighbours among them become one row."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        for at, data, bounds in text_chunks(batch["text"]):
            key, content, text, start, size = pieces(data, bounds)
            doc, start = ids[text + at], start - bounds[text]
            order, begin = groups(content, doc, start)
            one = np.flatnonzero(np.diff(content[order[begin]], prepend=~content[order[begin[:1]]]) != 0)
            first = np.zeros(len(order), bool)
            first[order[begin[one]]] = True
            # A copy of the whole row has the same id and place: it is no repeat.
            distinct = np.zeros(len(order), bool)
            distinct[order[begin]] = True
            known = distinct & ~first
            ends = np.flatnonzero(known)
            opens = ends[(np.diff(ends, prepend=-2) != 1) | (np.diff(text[ends], prepend=-1) != 0)]
            run = np.diff(np.append(0, np.cumsum(size[ends]))[np.append(np.searchsorted(ends, opens), len(ends))])
            firsts = np.flatnonzero(first)
            every = np.concatenate([firsts, opens])
            columns = [
                np.concatenate([key[firsts], mix(doc[opens].astype(U64))]).view(np.int64), content[every].view(np.int64), doc[every], start[every],
                np.concatenate([size[firsts], run]), np.arange(len(every)) >= len(firsts),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "content", "doc_id", "start", "n", "known"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From pieces in the order of anchor, content and place: repeats of a whole piece (``key`` null), and the first of each content where an anchor has several."""
    last = None  # the latest first piece, and whether it has been returned
    returned = False
    for batch in batches:
        table = np.stack([batch[c].to_numpy() for c in ("key", "content", "doc_id", "start", "n")], axis=1)
        known = batch["known"].to_numpy(zero_copy_only=False)
        repeats, table = [table[known]], table[~known]
        if len(table):
            rows = table if last is None else np.concatenate([last[None], table])
            new = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
            firsts = np.flatnonzero(new)
            own = rows[firsts[np.cumsum(new) - 1]]
            repeats.append(rows[~new & (rows[:, 2:4] != own[:, 2:4]).any(1)])
            same = rows[firsts[1:], 0] == rows[firsts[:-1], 0]
            shared = np.append(False, same) | np.append(same, False)
            last_shared = bool(shared[-1]) or (returned and len(firsts) == 1)
            shared[0] &= not returned
            last, returned = rows[firsts[-1]], last_shared
            found = rows[firsts[shared]]
        else:
            found = table
        gone = np.concatenate(repeats)
        key = pa.array(np.concatenate([gone[:, 0], found[:, 0]]), mask=np.arange(len(gone) + len(found)) < len(gone))
        places = np.concatenate([gone, found])
        yield pa.RecordBatch.from_arrays([key, *(pa.array(places[:, c]) for c in (2, 3, 4))], ["key", "doc_id", "start", "n"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        for row in range(len(batch)):
            text, wanted = batch["text"][row].as_buffer().to_pybytes(), batch["wanted"][row].values
            key, start, n = (wanted.field(c).to_numpy() for c in ("key", "start", "n"))
            found = [text[a:b] for a, b in zip(start.tolist(), (start + n + PASSAGE - 1).tolist(), strict=True)]
            doc = pa.array(np.full(len(found), batch["id"][row].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(key), doc, pa.array(start), pa.array(found, pa.binary())], ["key", "doc_id", "start", "bytes"])


def shard_repeats(shard: pa.Table) -> pa.Table:
    """The passages of a shard's pieces that occur earlier among them, as ``doc_id, start, n``.

    Where an anchor's pieces are dealt to several shards (``split``), the other passages follow one by one with their hash as ``passage``.
    """
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    doc, start = shard["doc_id"].to_numpy(), shard["start"].to_numpy()
    split = shard["split"].to_numpy()
    size = np.array([len(b) for b in shard["bytes"].to_pylist()], np.int64)
    # 0xFF ends each piece: it is no part of UTF-8.
    text = np.frombuffer(b"\xff".join([*shard["bytes"].to_pylist(), b""]), np.uint8)
    begin = np.cumsum(size + 1) - size - 1
    piece = np.repeat(np.arange(len(size)), size + 1)
    whole = begin[piece] + size[piece] - np.arange(len(text)) >= PASSAGE
    order = suffix_array(text, PASSAGE)
    shared = common_prefixes(text, order, PASSAGE)[order] >= PASSAGE
    own = np.flatnonzero(whole[order])
    shared, order = shared[own], order[own]
    heads = np.flatnonzero(~shared)
    # Pieces lie in the order of their documents, so the lowest place of equal passages is the earliest.
    repeat = np.zeros(len(text), bool)
    if len(order):
        heads = np.union1d(heads, [0])
        repeat[order] = order != np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    at = np.flatnonzero(repeat)
    opens = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0))
    first, n = at[opens], np.diff(np.append(opens, len(at)))
    alone = np.flatnonzero(whole & ~repeat & split[piece])
    every = np.concatenate([first, alone])
    passage = np.concatenate([np.zeros(len(first), U64), span_hashes(text, alone, alone + PASSAGE, BYTE)]).view(np.int64)
    columns = [doc[piece[every]], start[piece[every]] + every - begin[piece[every]], np.concatenate([n, np.ones(len(alone), np.int64)])]
    return pa.table([*map(pa.array, columns), pa.array(passage, mask=np.arange(len(every)) < len(first))], ["doc_id", "start", "n", "passage"])


def repeated_places(docs: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``doc_id, start, n``: passages start at ``n`` bytes from ``start`` on that occur earlier. ``docs`` has ``id, text`` without nulls; places may repeat."""
    folder = job_folder(docs.sparkSession, "passages")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    cut = docs.mapInArrow(_cut, PIECE).repartition("key").sortWithinPartitions("key", "content", "doc_id", "start")
    found = stored(cut.mapInArrow(_compare, PLACES), "pieces")
    open_pieces = found.where("key is not null")
    wanted = open_pieces.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "n")).alias("wanted"))
    texts = docs.join(broadcast_if_small(wanted, BROADCAST_PLACES, open_pieces), F.col("id") == F.col("doc_id")).dropDuplicates(["id"]).select("id", "text", "wanted")
    # A key with more pieces than a shard holds is dealt to several.
    counts = open_pieces.groupBy("key").agg((F.count("*") / shard_pieces).cast("int").alias("parts")).where("parts > 0")
    spread = texts.mapInArrow(_fetch, "key long, doc_id long, start long, bytes binary").join(counts, "key", "left")
    part = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts") + 1)
    shards = open_pieces.count() // shard_pieces + 1
    spread = spread.select(F.pmod(F.xxhash64("key", F.coalesce(part, F.lit(0))), F.lit(shards)).alias("shard"), "doc_id", "start", "bytes", F.col("parts").isNotNull().alias("split"))
    compared = stored(spread.groupBy("shard").applyInArrow(shard_repeats, "doc_id long, start long, n long, passage long"), "compared")

    alone = compared.where("passage is not null")
    place = F.struct("doc_id", "start")
    firsts = alone.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("m")).where("m > 1")
    across = alone.join(firsts, "passage").where(place != F.col("first"))
    repeats = [found.where("key is null"), compared.where("passage is null"), across]
    return repeats[0].select("doc_id", "start", "n").union(repeats[1].select("doc_id", "start", "n")).union(repeats[2].select("doc_id", "start", "n"))


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of bytes that each document's repeats cover."""
    for batch in batches:
        places = batch["places"]
        doc = np.repeat(np.arange(len(batch)), places.value_lengths())
        start, n = (places.flatten().field(c).to_numpy() for c in ("start", "n"))
        order = np.lexsort((start, doc))
        doc, start, end = doc[order], start[order], (start + n + PASSAGE - 1)[order]
        # Ends grow over all documents once each is moved behind the one before.
        shift = doc * (int(end.max(initial=0)) + 1)
        reach = np.maximum.accumulate(end + shift)
        opens = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1])) if len(doc) else np.zeros(0, np.int64)
        last = np.append(opens[1:], len(doc)) - 1
        own = np.concatenate([[0], np.cumsum(np.bincount(doc[opens], minlength=len(batch)))]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(own), pa.array(v)) for v in (start[opens], reach[last] - shift[last])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "starts", "ends"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            part, kept, removed = batch.slice(first, 256), [], []
            for text, starts, ends in zip(part["text"].cast(pa.binary()), part["starts"].to_pylist(), part["ends"].to_pylist(), strict=True):
                text = text.as_py() or b""
                left = zip([0, *(ends or [])], [*(starts or []), len(text)], strict=True)
                kept.append(b"".join(text[a:b] for a, b in left))
                removed.append(len(text) - len(kept[-1]))
            spans = np.array([len(s or []) for s in part["starts"].to_pylist()], np.int64)
            n_bytes = pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([part["id"], n_bytes, pa.array(removed, pa.int64()), pa.array(spans), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """For every row: ``doc_id, n_bytes, n_removed, n_spans, kept``, the UTF-8 bytes left of its text.

    A byte goes if any run of 100 bytes over it also starts earlier: in a document with a smaller id, or further to the front of the same one. Runs
    may overlap, and are judged on the texts as they came. A cut may split a character. A null text counts as empty. Rows without an id stay whole
    and are compared with none. Repeated rows are one document. Ids are integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    places = repeated_places(rows.where("id is not null and text is not null"), shard_pieces)
    united = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("places")).mapInArrow(_unite, "doc_id long, starts array<long>, ends array<long>")
    path = f"{job_folder(docs.sparkSession, 'passages')}/stretches"
    united.write.parquet(path)
    gone = docs.sparkSession.read.parquet(path)
    found = rows.join(broadcast_if_small(gone), F.col("id") == F.col("doc_id"), "left").select("id", "text", "starts", "ends")
    return found.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


ship_by_value(__name__)
