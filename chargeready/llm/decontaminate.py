"""Find benchmark passages in training documents with one Aho-Corasick automaton.

Documents and benchmark items are reduced to their words in lower case. Every run of
ten words of an item, or a shorter item as a whole, is a pattern of the automaton, so
each document is scanned once whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.llm.frames import without
from chargeready.llm.texts import ALNUM, word_spans
from chargeready.session import reliable_checkpoint, ship_by_value

WINDOW = 10
MAX_BENCHMARK_BYTES = 64 << 20

# Letters A-Z become lower case; every ASCII byte that is neither letter nor digit becomes a space.
NORMAL = bytes((b | 32) if 65 <= b <= 90 else b if ALNUM[b] else 32 for b in range(256))


def automaton_of(items: list[tuple[object, str]], window: int = WINDOW) -> tuple[ahocorasick.Automaton, list[tuple[int, list[str]]]]:
    """The automaton over all windows of the items, and for each pattern its number of words and its items' ids."""
    owners: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = (text or "").encode().translate(NORMAL).split()
        for k in range(max(1, len(words) - window + 1) if words else 0):
            part = words[k : k + window]
            _, ids = owners.setdefault(b" %b " % b" ".join(part), (len(part), set()))
            if item is not None:
                ids.add(str(item))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for k, pattern in enumerate(owners):
        # One character for each byte.
        automaton.add_word(pattern.decode("latin-1"), k)
    automaton.make_automaton()
    return automaton, [(n, sorted(ids)) for n, ids in owners.values()]


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """For every row of ``docs``: ``doc_id, n_words, n_hit, items, spans``.

    ``n_hit`` counts the words inside any benchmark window, ``items`` lists the ids of the
    items found as sorted strings, and ``spans`` gives the stretches of such words as character
    offsets ``start`` and ``stop`` in the original text. A null or wordless text has no words and no
    hits; a null or wordless item has no windows. Words of an item without an id count as
    hits, though no id is listed. Items may repeat. The benchmark is held by every task, so
    more than ``MAX_BENCHMARK_BYTES`` of text is refused; split such a set and unite the results.
    """
    size = benchmark.agg(F.sum(F.octet_length(F.col(item_text_col)))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; at most {MAX_BENCHMARK_BYTES} fit into one automaton")
    found = automaton_of([tuple(r) for r in benchmark.select(item_col, item_text_col).distinct().collect()])
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, patterns = shared.value
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            n_words, n_hit, items, spans = [], [], [], []
            for raw in batch["text"].cast(pa.binary()).to_pylist():
                words = (raw or b"").translate(NORMAL).split()
                text = (b" %b " % b" ".join(words)).decode("latin-1")
                hits = list(automaton.iter(text)) if patterns else []
                n_words.append(len(words))
                ids, own = set(), []
                hit = np.zeros(len(words) + 2, np.int8)
                if hits:
                    # The k-th space follows the k-th word, so it tells where a match ends in words.
                    gaps = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                    for last, (_, k) in zip(np.searchsorted(gaps, [end for end, _ in hits]).tolist(), hits, strict=True):
                        n, names = patterns[k]
                        hit[last - n + 1 : last + 1] = 1
                        ids.update(names)
                    own = original_spans(raw, hit)
                n_hit.append(int(hit.sum()))
                items.append(sorted(ids))
                spans.append(own)
            columns = [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, spans_type)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["doc_id", "n_words", "n_hit", "items", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>"
    )


def original_spans(raw: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the runs of hit words; ``hit[k]`` is 1 for the k-th word, counted from 1, with a 0 at both ends."""
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), ALNUM)
    edges = np.flatnonzero(np.diff(hit))
    # Bytes 0x80 to 0xBF continue a character.
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return [{"start": int(before[starts[a]]), "stop": int(before[ends[b - 1]])} for a, b in zip(edges[::2], edges[1::2], strict=True)]


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns. Rows without an id stay."""
    hit = contamination(docs, benchmark, id_col, text_col).where("n_hit > 0").select("doc_id")
    return without(docs, reliable_checkpoint(hit), id_col)


ship_by_value(__name__)
