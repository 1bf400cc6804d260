"""Score texts with an n-gram language model, a weighted backoff automaton.

Its states are the n-grams that words follow. An arc carries the log probability of the next word, and a failure arc
the backoff weight towards the next shorter context. The weight of a text's path is a sum over
the n-grams in the text: each adds what it changes against the path that knows only shorter ones. So the automaton
needs no single place: all of it is a Spark table, its commonest part is held by every task, and the rest comes from a join.

Probabilities use absolute discounting with interpolation, so they sum to one over the
vocabulary and one unknown word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from chargeready.llm.frames import broadcast_if_small
from chargeready.llm.ranges import MERGE_AT, RANGE_BITS, dealt, in_ranges, range_of, values_of, whole_ranges
from chargeready.llm.texts import BASE, NOT_SPACE, U64, mix, salt, span_hashes, text_chunks, word_spans
from chargeready.session import compact_checkpoint, passing_folder, reliable_checkpoint, ship_by_value

ORDER = 3
MIN_GRAM_COUNT = 3
DISCOUNT = 0.75
# How many words and n-grams each task holds. All others are looked up by a join, with the same result.
FREQUENT = 1 << 19
# Bits of the filter that spares n-grams that can't be in the model the shuffle. A full filter spares none and loses none.
FILTER_BITS = 26
END = salt(1_000_003).view(np.int64)
# Sums of texts are shuffled in lists, one for each block of so many bits of row numbers.
BLOCK_BITS = 8


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, A-Z as a-z, with an end token after the last; and where each text begins."""
    starts, ends, first = word_spans(data, bounds, NOT_SPACE)
    return np.insert(span_hashes(data, starts, ends).view(np.int64), first[1:], END), first + np.arange(len(first))


def joined(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Keys of n-grams, from the keys of all their words but the last and of all but the first."""
    return mix(head.view(U64) * U64(BASE) + tail.view(U64)).view(np.int64)


def grams(words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, head and tail of every n-gram inside a text. An end token closes its text; no n-gram goes on from it."""
    keys, whole = words, words != END
    for _ in range(order - 2):
        keys, whole = joined(keys[:-1], keys[1:]), whole[:-1] & whole[1:]
    at = np.flatnonzero(whole[:-1])
    return at, keys[at], keys[at + 1]


def may_have(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set in the filter."""
    bit = keys.view(U64) >> U64(64 - FILTER_BITS)
    return (bits[bit >> U64(6)] >> (bit & U64(63)) & U64(1)).astype(bool)


def filter_of(table: DataFrame) -> np.ndarray:
    """A filter with the bits of all keys of a table."""
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    rows = table.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits.view(U64)


def count(docs: DataFrame, text_col: str, order: int, bits: np.ndarray | None = None, folder: str | None = None) -> DataFrame:
    """``key, head, tail, n`` of the n-grams of one order: all words, or the longer ones seen ``MIN_GRAM_COUNT`` times.

    ``bits`` has the n-grams one word shorter that were seen so often; no other one is part of a longer one that was.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum up a task's n-grams before they are shuffled."""
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            key, head, tail, n = (np.concatenate(x) for x in zip(*held, strict=True))
            every, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            return every, head[first], tail[first], np.bincount(inverse, n).astype(np.int64)

        def batch_of(key: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
            return in_ranges(range_of(key), {name: x for name, x in zip(("head", "tail", "n"), columns, strict=True) if name in names})

        for batch in batches:
            for _, data, bounds in text_chunks(batch["text"]):
                words, _ = tokens(data, bounds)
                if order == 1:
                    key = tail = words
                    head = np.zeros(len(words), np.int64)
                else:
                    _, head, tail = grams(words, order)
                    kept = may_have(shared.value, head) & may_have(shared.value, tail)
                    head, tail = head[kept], tail[kept]
                    key = joined(head, tail)
                every, first, n = np.unique(key, return_index=True, return_counts=True)
                held.append((every, head[first], tail[first], n))
            if sum(len(x[0]) for x in held) > MERGE_AT:
                held = [merged()]
                if len(held[0][0]) > MERGE_AT // 2:
                    yield batch_of(*held.pop())
        if held:
            yield batch_of(*merged())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_ranges(batches):
            columns = {name: values_of(rows, name) for name in names}
            key = joined(columns["head"], columns["tail"]) if order > 1 else columns["tail"]
            every, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            n = np.bincount(inverse, columns.pop("n"), len(every)).astype(np.int64)
            kept = n >= (MIN_GRAM_COUNT if order > 1 else 1)
            parts = [columns[name][first[kept]] for name in ("head", "tail") if order > 1]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (every[kept], n[kept], *parts)], ["key", "n", "head", "tail"][: 2 + len(parts)])

    names = ["head", "tail", "n"] if order > 1 else ["tail", "n"]
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(tally, ", ".join(["part long", *(f"{name} array<long>" for name in names)]))
    return compact_checkpoint(dealt(rows).mapInArrow(add_up, "key long, n long" + (", head long, tail long" if order > 1 else "")), "counts", folder)


def automaton(vocabulary: DataFrame, longer: list[DataFrame], total: int, discount: float, folder: str | None = None) -> DataFrame:
    """``key, n, order, arc, fail``: what each word or n-gram adds to the log10 probability of its last word, and of the word after it.

    ``vocabulary`` has ``key, n``; ``longer`` has ``key, head, tail, n`` for each order from 2 on.
    """
    level = vocabulary.select("key", "n", ((F.col("n") - discount) / max(total, 1)).alias("p")).withColumn("gain", F.log10("p"))
    parts = []
    for order, table in enumerate(longer, 1):
        # An n-gram is no commoner than its parts.
        parts_of = broadcast_if_small(reliable_checkpoint(level.where(F.col("n") >= MIN_GRAM_COUNT)))
        heads, tails = parts_of.select(F.col("key").alias("head"), F.col("n").alias("context")), parts_of.select(F.col("key").alias("tail"), F.col("p").alias("shorter"))
        found = table.join(heads, "head").join(tails, "tail")
        # What the known next words leave of a context's probability goes to the next shorter context.
        left = reliable_checkpoint(found.groupBy("head").agg(((F.max("context") - F.sum(F.col("n") - DISCOUNT)) / F.max("context")).alias("left")))
        parts.append(level.join(broadcast_if_small(left), F.col("key") == F.col("head"), "left").select(
            "key", "n", F.lit(order).alias("order"), F.col("gain").alias("arc"), F.coalesce(F.log10("left"), F.lit(0.0)).alias("fail")
        ))
        lower = F.col("left") * F.col("shorter")
        found = found.join(broadcast_if_small(left), "head").select("key", "n", ((F.col("n") - DISCOUNT) / F.col("context") + lower).alias("p"), lower.alias("lower"))
        level = compact_checkpoint(found.select("key", "n", "p", F.log10(F.col("p") / F.col("lower")).alias("gain")), "gains", folder)
    parts.append(level.select("key", "n", F.lit(len(longer) + 1).alias("order"), F.col("gain").alias("arc"), F.lit(0.0).alias("fail")))
    return reduce(DataFrame.union, parts)


def commonest(model: DataFrame, most: int) -> DataFrame:
    """The rows with the highest counts, ``most`` at most; rows of about equal counts are in or out together."""
    level = F.floor(8 * F.log2("n"))
    room, least = most, None
    for at, rows in sorted(model.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= rows
        if room < 0:
            break
        least = at
    return model.where(level >= least) if least is not None else model.where("false")


def places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted ones, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def filled(columns: dict[str, pa.Array], schema: pa.Schema) -> pa.RecordBatch:
    """The columns as rows of the schema; all others are null."""
    n = len(next(iter(columns.values())))
    # Numpy's sums over nothing are integers.
    return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema.names)


def looked_up(scored: DataFrame, model: DataFrame, sums: list[str], schema: str) -> DataFrame:
    """``doc_id, n_tokens`` and the sums of every text, with those of its keys in the model.

    ``scored`` has a row for each text, with ``row`` and what is summed up so far; and rows with lists of keys and of the texts they are from, counted from ``start``.
    """
    lists = [f"{c}_of" for c in sums]
    kinds = to_arrow_schema(scored.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            held.clear()
            # Equal weights side by side are compressed to next to nothing.
            part = range_of(rows["key"].to_numpy())
            order = np.lexsort((rows["weight"].to_numpy(), part))
            return in_ranges(part[order], {name: rows[c].to_numpy()[order] for name, c in zip(["key", *lists], ["key", *sums], strict=True)})

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) > MERGE_AT:
                yield packed()
        if held:
            yield packed()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def merged() -> list[np.ndarray]:
            row, *values = (np.concatenate(x) for x in zip(*held, strict=True))
            every, inverse = np.unique(row, return_inverse=True)
            return [every, *(np.bincount(inverse, x, len(every)) for x in values)]

        def in_blocks(row: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
            part = row >> BLOCK_BITS
            found = in_ranges(part, {"rows": (row - (part << BLOCK_BITS)).astype(np.int32), **dict(zip(lists, values, strict=True))})
            start = pa.array(found["part"].to_numpy() << BLOCK_BITS)
            return filled({"start": start, **{c: found[c] for c in found.schema.names}}, kinds)

        for rows in whole_ranges(batches):
            for texts in rows.filter(pc.is_valid(rows["row"])).to_batches():
                block = pa.array(texts["row"].to_numpy() >> BLOCK_BITS)
                yield filled({"part": block, **{c: texts[c] for c in ("doc_id", "row", "n_tokens", *sums)}}, kinds)
            asked = rows.filter(pc.is_valid(rows["start"]))
            known = rows.filter(pc.is_valid(rows[lists[0]]))
            order = np.argsort(values_of(known, "key"))
            at = places(values_of(known, "key")[order], values_of(asked, "key"))
            row = np.repeat(asked["start"].to_numpy(), pc.list_value_length(asked["rows"]).to_numpy()) + values_of(asked, "rows")
            held.append([row[at >= 0], *(values_of(known, c)[order][at[at >= 0]] for c in lists)])
            if sum(len(x[0]) for x in held) > MERGE_AT:
                held = [merged()]
                if len(held[0][0]) > MERGE_AT // 2:
                    yield in_blocks(*held.pop())
        if held:
            yield in_blocks(*merged())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_ranges(batches):
            texts, more = rows.filter(pc.is_valid(rows["row"])), rows.filter(pc.is_valid(rows["start"]))
            order = np.argsort(texts["row"].to_numpy())
            row = np.repeat(more["start"].to_numpy(), pc.list_value_length(more["rows"]).to_numpy()) + values_of(more, "rows")
            at = order[places(texts["row"].to_numpy()[order], row)]
            totals = [pa.array(texts[c].to_numpy() + np.bincount(at, values_of(more, name), len(texts))) for c, name in zip(sums, lists, strict=True)]
            yield from pa.table([texts["doc_id"], texts["n_tokens"], *totals], ["doc_id", "n_tokens", *sums]).to_batches()

    weights = model.select("key", *sums).mapInArrow(pack, ", ".join(["part long, key array<long>", *(f"{c} array<double>" for c in lists)]))
    found = dealt(scored.unionByName(weights, allowMissingColumns=True)).mapInArrow(look_up, schema)
    kind = scored.schema["doc_id"].dataType.simpleString()
    return dealt(found).mapInArrow(add_up, ", ".join([f"doc_id {kind}, n_tokens long", *(f"{c} double" for c in sums)]))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the log10 probability of the text with its end under the model learned from all texts of ``training``,
    with every n-gram of up to three words that they have three times or more;
    ``base_score`` that under a unigram model with 0.5 added to each count. ``n_known`` counts tokens that occur in the
    training texts. A null text is an empty one: its end alone is scored. Repeated rows are scored, and learned from, each.
    Without a training row every token is unknown. Texts are told apart by their place in ``docs``, which must be the same if a task is repeated, as in a table that is read.
    """
    with passing_folder(docs.sparkSession, "model-steps") as steps:
        vocabulary = count(training, text_col, 1, folder=steps)
        n, v, once, twice = vocabulary.agg(F.sum("n"), F.count("*"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
        n = n or 0
        discount = min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5
        longer: list[DataFrame] = []
        bits = filter_of(vocabulary.where(F.col("n") >= MIN_GRAM_COUNT))
        for order in range(2, ORDER + 1):
            longer.append(count(training, text_col, order, bits, steps))
            bits = bits | filter_of(longer[-1])
        unknown = float(np.log10(discount * v / n)) if n else 0.0
        base = float(np.log10(n + 0.5 * (v + 1)))
        word = F.col("order") == 1
        model = compact_checkpoint(automaton(vocabulary, longer, n, discount, steps).select(
            "key", "n", word.cast("double").alias("known"), F.when(word, F.log10(F.col("n") + 0.5) - base).otherwise(0.0).alias("base"), (F.col("arc") + F.col("fail")).alias("weight")
        ), "model")
    sums = ["known", "base", "weight"]
    held = commonest(model, FREQUENT).toArrow()
    order = np.argsort(held["key"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((bits, *(held[c].to_numpy()[order] for c in ["key", *sums])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, frequent, *values = shared.value
        open_keys: list[tuple[np.ndarray, np.ndarray]] = []

        def rare_ones() -> pa.RecordBatch:
            key, row = (np.concatenate(x) for x in zip(*open_keys, strict=True))
            open_keys.clear()
            order, start = np.argsort(key), row.min() if len(row) else 0
            lists = in_ranges(range_of(key[order]), {"key": key[order], "rows": (row[order] - start).astype(np.int32)})
            return filled({"start": pa.array(np.full(len(lists), start)), **{c: lists[c] for c in lists.schema.names}}, columns)

        for batch in batches:
            row = batch["row"].to_numpy()
            for first, data, bounds in text_chunks(batch["text"]):
                words, begin = tokens(data, bounds)
                size = np.diff(begin)
                text = np.repeat(np.arange(len(size)), size)
                keys, owners = [words], [text]
                for k in range(2, ORDER + 1):
                    at, head, tail = grams(words, k)
                    key = joined(head, tail)
                    kept = may_have(bits, key)
                    keys.append(key[kept])
                    owners.append(text[at[kept]])
                key, owner = np.concatenate(keys), np.concatenate(owners)
                at = places(frequent, key)
                found = at >= 0
                open_keys.append((key[~found], row[first + owner[~found]]))
                own = row[first : first + len(size)]
                texts = {"doc_id": batch["id"].slice(first, len(size)), "row": pa.array(own), "n_tokens": pa.array(size.astype(np.int64)), "part": pa.array(own % (1 << RANGE_BITS) - (1 << RANGE_BITS - 1))}
                yield filled(texts | {c: pa.array(np.bincount(owner[found], x[at[found]], len(size))) for c, x in zip(sums, values, strict=True)}, columns)
                if sum(len(x[0]) for x in open_keys) > MERGE_AT:
                    yield rare_ones()
        if open_keys:
            yield rare_ones()

    kind = docs.schema[id_col].dataType.simpleString()
    # Rows of texts, and rows of ranges: with the keys that are still to be looked up, or with what was found.
    schema = f"doc_id {kind}, row long, n_tokens long, known double, base double, weight double, part long, start long, rows array<int>, key array<long>, known_of array<double>, base_of array<double>, weight_of array<double>"
    columns = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    numbered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    scored = looked_up(numbered.mapInArrow(score, schema), model, sums, schema)
    known = F.col("known")
    return scored.select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + (F.col("n_tokens") - known) * (float(np.log10(0.5)) - base)).alias("base_score"), (F.col("weight") + (F.col("n_tokens") - known) * unknown).alias("score"),
    )


ship_by_value(__name__)
