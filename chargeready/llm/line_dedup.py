"""Remove lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join: a line is the set of its words, in the order of their
rarity. Two sets with a Jaccard similarity of at least 0.8 share one of their rarest
items, so only such prefixes are matched. A word that no other line has is left out of the index. Sizes,
the places of the shared item and a sketch of each set rule out most pairs; the rest are compared in full.

One similar line before it is enough to remove a line. So each is compared with the first few candidates, and with more of
them only while none is similar: the comparisons grow with the lines, not with the square of a group of near copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.llm.buckets import SIMILARITY
from chargeready.llm.frames import broadcast_if_small
from chargeready.llm.ranges import MERGE_AT, dealt, in_ranges, range_of, values_of, whole_ranges
from chargeready.llm.texts import ALNUM, U64, mix, salt, span_hashes, text_chunks, word_spans
from chargeready.session import job_folder, reliable_checkpoint, ship_by_value

PAIRS_AT_ONCE = 1 << 16
# Words are counted by this many hash buckets. The counts order them and tell which occur once, so a shared bucket costs no match.
RARITY_BUCKETS = 1 << 21
# Sets of fewer words are similar only if they are equal.
SMALLEST = 4
# With how many earlier sets of a bucket a set is compared at first, and how many times as many each further time.
FEW = 4
MORE = 16
POSITION = "struct<doc_id:long,line:int>"
# An entry of the index: an item of a set, the set's position, size and sketch, the item's place in it and the item before.
INDEX = {"item": "int", "doc_id": "long", "line": "int", "size": "int", "place": "int", "before": "int", "sketch": "long", "more": "long", "open": "tinyint"}


def line_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line of a chunk its text, its number there, a key that lines of the same words share, and how many distinct words it has; then all these, line by line, as 32-bit hashes."""
    breaks = np.flatnonzero(data == 10)
    # A line runs from a text's start or a line break to the next one.
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(breaks, bounds)) + 1)
    begin = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    number = np.arange(len(text)) - np.searchsorted(text, text)
    starts, ends, _ = word_spans(data, bounds, ALNUM)
    found = span_hashes(data, starts, ends)
    line = np.repeat(np.arange(len(text)), np.diff(np.searchsorted(starts, np.append(begin, len(data)))))
    packed = np.sort(line.astype(U64) << U64(32) | found >> U64(32))
    packed = packed[np.diff(packed, prepend=~packed[:1]) != 0]
    size = np.bincount((packed >> U64(32)).astype(np.int64), minlength=len(text))
    total = np.concatenate([np.zeros(1, U64), np.cumsum(mix((packed & U64(0xFFFFFFFF)) + salt(3)))])
    last = np.cumsum(size)
    return text, number, total[last] - total[last - size], size, packed.astype(np.uint32)


def prefix_size(size: np.ndarray) -> np.ndarray:
    """How many of a set's first items hold one in common with any similar set."""
    return size - np.ceil(SIMILARITY * size - 1e-9).astype(np.int64) + 1


def may_match(size: np.ndarray, place: np.ndarray, sketch: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the sets ``a`` and ``b`` of a bucket can be similar enough.

    The words that only one of them has are few then. Each of these changes one bit of the sketch. And what can still be shared before and after
    the common word must suffice.
    """
    both = size[a] + size[b]
    apart = sum(np.bitwise_count(s[a] ^ s[b]) for s in sketch) <= (1 - SIMILARITY) / (1 + SIMILARITY) * both + 1e-9
    most = np.minimum(place[a], place[b]) + np.minimum(size[a] - place[a], size[b] - place[b])
    return apart & (most >= SIMILARITY / (1 + SIMILARITY) * both - 1e-9)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values.view(np.int32)))


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word. Of equal lines in a chunk only the earliest brings its words along."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        for first, data, bounds in text_chunks(batch["text"]):
            text, number, key, size, items = line_sets(data, bounds)
            doc = ids[text + first]
            order = np.lexsort((number, doc, key))
            earliest = np.zeros(len(order), bool)
            earliest[order[np.diff(key[order], prepend=~key[order[:1]]) != 0]] = True
            words = _lists(np.where(earliest, size, 0), items[np.repeat(earliest, size)])
            columns = [pa.array(doc), pa.array(number.astype(np.int32)), pa.array(key.view(np.int64)), pa.array(earliest), words]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "id", "earliest", "items"]).filter(pa.array(size > 0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in batches:
        total += np.bincount(batch["items"].flatten().to_numpy().view(np.uint32) % RARITY_BUCKETS, minlength=RARITY_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def _match(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs ``(x, y)`` of sets that share an item of the index and may be similar, ``x`` the earlier one. All entries of an item come in one range.

    Of each bucket a set gets the first ``most`` partners; ``more`` tells that there may be others. Only open sets get any.
    Two sets with the same item before the shared one meet in that item's bucket too, so they are paired only where a run of common items begins.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_ranges(batches):
            columns = [values_of(rows, c) for c in INDEX]
            order = np.lexsort((columns[2], columns[1], columns[0]))
            columns = [c[order].astype(np.int64) for c in columns]
            # A repeated row of the documents is one set.
            new = np.any([np.diff(c, prepend=~c[:1]) != 0 for c in columns], axis=0)
            item, doc, line, size, place, before, *sketch, is_open = (c[new] for c in columns)
            # Signed numbers would have the bits of their absolute value counted.
            sketch = [s.view(U64) for s in sketch]
            # Similar sets are of the same class of sizes or of neighbouring ones. Each class is in the order of positions.
            group = np.cumsum(np.diff(item, prepend=item[:1]) != 0) * 128 + (np.log(size) / np.log(1 / SIMILARITY)).astype(np.int64) + 1
            age = np.arange(len(item))
            order = np.argsort(group * len(item) + age)
            ranks = (group * len(item) + age)[order]
            hits = np.zeros(len(item), np.int64)
            # Half of the sketch rules out most pairs: similar sets of the classes differ in a quarter of the words at most.
            half, loose = sketch[0][order], (size * (1 / SIMILARITY - 1) + 1e-9).astype(np.int64)
            for other in (0, -1, 1):
                first = np.searchsorted(ranks, (group + other) * len(item))
                earlier = np.searchsorted(ranks, (group + other) * len(item) + age) - first
                seen, left = 0, np.flatnonzero((earlier > 0) & (is_open > 0) & (hits < most))
                while len(left):
                    # Few at first, since most sets of a group of near copies need no more.
                    step = min(max(seen, 2 * FEW), PAIRS_AT_ONCE // len(left) + 1)
                    count = np.minimum(earlier[left] - seen, step)
                    x = np.arange(count.sum()) + np.repeat(first[left] + seen - np.cumsum(count) + count, count)
                    near = np.flatnonzero(np.bitwise_count(half[x] ^ np.repeat(sketch[0][left], count)) <= np.repeat(loose[left], count))
                    x, y = order[x[near]], left[np.searchsorted(np.cumsum(count), near, "right")]
                    begins = (before[x] != before[y]) | (place[x] == 0) | (place[y] == 0)
                    x, y = x[begins], y[begins]
                    close = may_match(size, place, sketch, x, y) & ((doc[x] != doc[y]) | (line[x] != line[y]))
                    x, y = x[close], y[close]
                    nth = hits[y] + np.arange(len(y)) - np.searchsorted(y, y)
                    np.add.at(hits, y, 1)
                    x, y, nth = x[nth < most], y[nth < most], nth[nth < most]
                    ends = [pa.StructArray.from_arrays([pa.array(doc[i]), pa.array(line[i].astype(np.int32))], ["doc_id", "line"]) for i in (x, y)]
                    yield pa.RecordBatch.from_arrays([*ends, pa.array(nth == most - 1)], ["x", "y", "more"])
                    seen += step
                    left = left[(earlier[left] > seen) & (hits[left] < most)]

    return match


def similar_to_earlier(sets: DataFrame, entries: Callable[..., DataFrame]) -> DataFrame:
    """``at``: the position of every set with a similar one before it. ``sets`` has ``at, id, items``, and ``entries`` gives their rows of the index, on request only those of some buckets of words."""
    rows, most, found = entries(sets.withColumn("open", F.lit(True))), FEW, []
    while True:
        pairs = dealt(rows).mapInArrow(_match(most), f"x {POSITION}, y {POSITION}, more boolean")
        pairs = reliable_checkpoint(pairs.groupBy("x", "y").agg(F.max("more").alias("more")))
        ends = reliable_checkpoint(pairs.select("x").union(pairs.select("y")).distinct().toDF("at"))
        # Rows with the same document id may have different texts, and so several sets at one position.
        items = reliable_checkpoint(sets.join(broadcast_if_small(ends), "at").dropDuplicates(["at", "id"]).select("at", "items"))
        full = pairs.join(items.toDF("x", "a"), "x").join(items.toDF("y", "b"), "y")
        both = F.size(F.array_intersect("a", "b"))
        similar = full.where(both >= SIMILARITY * (F.size("a") + F.size("b") - both) - 1e-9)
        found.append(reliable_checkpoint(similar.select(F.col("y").alias("at")).distinct()))
        still = reliable_checkpoint(pairs.where("more").select(F.col("y").alias("at")).distinct().join(found[-1], "at", "left_anti"))
        if still.isEmpty():
            return reduce(DataFrame.union, found)
        most *= MORE
        # Only the words of sets that are still open are looked up again.
        still = broadcast_if_small(still)
        words = entries(sets.join(still, "at", "left_semi").withColumn("open", F.lit(True))).select(F.explode("item").alias("item")).select(F.pmod(F.col("item").cast("long"), F.lit(RARITY_BUCKETS)).alias("bucket")).distinct()
        wanted = np.zeros(RARITY_BUCKETS, bool)
        wanted[words.toArrow()["bucket"].to_numpy()] = True
        marked = sets.join(still.withColumn("open", F.lit(True)), "at", "left").withColumn("open", F.coalesce("open", F.lit(False)))
        rows = entries(marked, wanted)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line``: every line with an earlier one like it, numbered from 0 in its text. ``docs`` has ``id, text`` without nulls; rows may repeat."""
    path = f"{job_folder(docs.sparkSession, 'lines')}/lines"
    docs.mapInArrow(_split, "doc_id long, line int, id long, earliest boolean, items array<int>").write.parquet(path)
    lines = docs.sparkSession.read.parquet(path)
    lines = lines.withColumn("at", F.struct("doc_id", "line"))
    firsts = lines.where("earliest").groupBy("id").agg(F.min("at").alias("first"))
    copies = reliable_checkpoint(lines.select("at", "id", "earliest").join(firsts, "id").where("at != first").select("at", "id", "earliest"))
    # An equal line of another chunk that comes first stands for all.
    known = reliable_checkpoint(copies.where("earliest").select("at", "id"))
    sets = lines.where("earliest").select("at", "id", "items").join(broadcast_if_small(known), ["at", "id"], "left_anti")
    counts = sets.select("items").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(RARITY_BUCKETS, np.int32)
    rarity[counts["bucket"].to_numpy()] = np.minimum(counts["n"].to_numpy(), (1 << 20) - 1)
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def index(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def gathered() -> pa.RecordBatch:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            held.clear()
            part = range_of(columns[0])
            order = np.argsort(part.astype(np.int16), kind="stable")
            return in_ranges(part[order], {name: c[order] for name, c in zip(INDEX, columns, strict=True)})

        for whole in batches:
            if wanted is not None:
                length = whole["items"].value_lengths().to_numpy()
                has = wanted[whole["items"].flatten().to_numpy().view(np.uint32) % RARITY_BUCKETS]
                whole = whole.filter(pa.array(np.bincount(np.repeat(np.arange(len(length)), length), has, len(length)) > 0))
            for start in range(0, len(whole), 1 << 12):
                batch = whole.slice(start, 1 << 12)
                size = batch["items"].value_lengths().to_numpy().astype(np.int64)
                items = batch["items"].flatten().to_numpy().view(np.uint32)
                # Line, count and item in one number: one sort puts each line's rarest items first.
                line = np.repeat(np.arange(len(size)), size)
                packed = np.sort(line.astype(U64) << U64(52) | shared.value[items % RARITY_BUCKETS].astype(U64) << U64(32) | items)
                place = np.arange(len(items)) - np.repeat(np.cumsum(size) - size, size)
                own = np.flatnonzero((place < prefix_size(size)[line]) & (packed >> U64(32) & U64(0xFFFFF) > U64(1)))
                if wanted is not None:
                    own = own[wanted[packed[own].astype(np.uint32) % RARITY_BUCKETS]]
                # The sketch has a bit for each of 128 groups of items: whether the set has an odd number of them.
                odd = np.bincount(line * 128 + (items >> 8) % 128, minlength=len(size) * 128) & 1
                sketch = np.packbits(odd.astype(bool)).view(np.int64).reshape(-1, 2)
                found = packed.astype(np.uint32).view(np.int32)
                doc, number = (c.to_numpy()[line[own]] for c in batch["at"].flatten())
                columns = [found[own], doc, number, size[line[own]].astype(np.int32), place[own].astype(np.int32), found[own - 1], *sketch[line[own]].T]
                is_open = batch["open"].to_numpy(zero_copy_only=False).astype(np.int8)[line[own]]
                held.append([*columns, is_open])
                if sum(len(x[0]) for x in held) > MERGE_AT // 2:
                    yield gathered()
        if held:
            yield gathered()

    def entries(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
        shared_wanted = rows.sparkSession.sparkContext.broadcast(wanted)
        return rows.mapInArrow(lambda batches: index(batches, shared_wanted.value), ", ".join(["part long", *(f"{name} array<{kind}>" for name, kind in INDEX.items())]))

    # What is left of a set of words is its first line, unless a line before that is similar.
    return copies.select("at").union(similar_to_earlier(sets.where(F.size("items") >= SMALLEST), entries)).select("at.*").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: ``doc_id, text, n_lines, n_removed``, without the lines that repeat an earlier one.

    A line goes if any earlier line, removed or not, has a Jaccard similarity of at least 0.8 with it by their sets of words, whatever the case. Lines
    come in the order of document ids, then of their place. Lines without a word
    stay, as do all lines of rows without an id. Repeated rows are one document. A null text stays null.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    removed = reliable_checkpoint(repeated_lines(rows))
    gone = broadcast_if_small(removed.groupBy("doc_id").agg(F.collect_set("line").alias("gone")), counted=removed)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).join(gone, F.col("id") == F.col("doc_id"), "left")
    split = F.split("t", "\n")

    def left(parts: Column) -> Column:
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone"), lambda i: F.get(parts, i)), "\n")

    # The one-element array has the text split once, not for each line.
    text = F.when(F.col("gone").isNull(), F.col("t")).otherwise(F.get(F.transform(F.array(split), left), F.lit(0)))
    return rows.select(F.col("id").alias("doc_id"), text.alias("text"), F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


ship_by_value(__name__)
