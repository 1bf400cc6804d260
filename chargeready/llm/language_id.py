"""Language identification with a string kernel.

A piece of text is the set of its character n-grams of one to three bytes; the
kernel of two pieces is the number of n-grams they share over the root of the
product of their set sizes. A Nystroem map over landmark pieces and one ridge
regression per language turn the kernel into scores, so a batch of pieces is scored
by a matrix product. Texts are scored in pieces of about a kilobyte, all of them, so
that a quoted passage in another language counts only by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeready.llm.texts import text_chunks
from chargeready.session import ship_by_value

UNDETERMINED = "und"

# Symbols of a text: one for each ASCII letter whatever its case, one for each byte
# beyond ASCII, and one for all the rest.
SYMBOLS = 155
SYMBOL = np.zeros(256, np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, SYMBOLS)


PIECE_BYTES = 1024
# Of a text in the training sample, at most so many pieces are used.
PIECES_PER_TEXT = 8


@dataclass
class KernelModel:
    """``grams``: sorted n-gram codes of the landmarks; ``landmarks``: their presence, scaled by set size."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray


def distinct(codes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The distinct codes, in no order; ``marks`` is scratch space with a place for every code."""
    at = np.arange(len(codes), dtype=marks.dtype)
    marks[codes] = at
    return codes[marks[codes] == at]


def gram_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, int]]:
    """The pieces of each text: its row, the distinct n-grams of one to three symbols, and the length in bytes.

    Texts without a letter have no pieces.
    """
    marks = np.zeros(SYMBOLS**3, np.int32)
    for first, data, bounds in text_chunks(texts):
        symbols = SYMBOL[data]
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            own = symbols[a:b]
            if not ((own > 0) & (own < 27)).any() and not any(c.isalpha() for c in texts[first + k].as_py() or ""):
                continue
            cuts = np.linspace(0, b - a, max(1, round((b - a) / PIECE_BYTES)) + 1).astype(int).tolist()
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                s = np.zeros(j - i + 4, np.int32)
                s[2:-2] = own[i:j]
                three = distinct((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], marks)
                two = distinct(three // SYMBOLS, marks)
                one = distinct(two // SYMBOLS, marks)
                yield first + k, np.concatenate([one, two + SYMBOLS, three + SYMBOLS + SYMBOLS**2]), j - i


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 200,
    landmarks_per_language: int = 16,
    max_languages: int = 256,
    ridge: float = 1e-3,
) -> KernelModel:
    """Fit on a bounded sample: ``per_language`` texts of each of the ``max_languages`` commonest labels, and of each
    of these texts ``PIECES_PER_TEXT`` pieces at most.

    The sample is the texts with the smallest hashes of their ids, so it does not
    depend on file order. Rows without text or label are not used. Without any
    labelled text the model has no language and every prediction is ``und``.
    """
    pool = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.col(text_col).alias("body")
    )
    kept = [r[0] for r in pool.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_languages).collect()]
    place = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (
        pool.where(F.col("label").isin(kept)).select("id", "label").withColumn("place", F.row_number().over(place))
        .where(F.col("place") <= per_language).select("id", "label").distinct()
    )
    # At most per_language * max_languages short rows.
    sample = pool.join(F.broadcast(chosen), ["id", "label"]).mapInArrow(_grams_of_rows, "id long, label string, grams array<int>")
    found = sample.toArrow()
    # Pieces stay parts of one array: single numbers would fill the driver's memory.
    grams, ends = found["grams"].combine_chunks(), np.cumsum(found["grams"].combine_chunks().value_lengths().to_numpy())
    pieces = np.split(grams.flatten().to_numpy(), ends[:-1]) if len(found) else []
    rows = sorted(zip(found["label"].to_pylist(), (k or 0 for k in found["id"].to_pylist()), pieces, strict=True), key=lambda r: r[:2])
    return _solve(rows, landmarks_per_language, ridge)


def _grams_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces: dict[int, list[np.ndarray]] = {}
        for row, grams, _ in gram_sets(batch["body"]):
            pieces.setdefault(row, []).append(grams.astype(np.int32))
        for row, own in pieces.items():
            own = [own[i] for i in np.unique(np.linspace(0, len(own) - 1, PIECES_PER_TEXT).astype(int))]
            at = pa.array([row] * len(own))
            yield pa.RecordBatch.from_arrays([batch["id"].take(at), batch["label"].take(at), pa.array(own, pa.list_(pa.int32()))], ["id", "label", "grams"])


def _solve(rows: list[tuple[str, int, np.ndarray]], per_language: int, ridge: float) -> KernelModel:
    languages = sorted({r[0] for r in rows})
    own = {lang: [g for label, _, g in rows if label == lang] for lang in languages}
    # The texts with the most n-grams know their language best.
    marks = [g for lang in languages for g in sorted(own[lang], key=len, reverse=True)[:per_language]]
    grams = np.unique(np.concatenate(marks)) if marks else np.zeros(0, np.int64)
    landmarks = np.zeros((len(grams), len(marks)), np.float32)
    for k, g in enumerate(marks):
        landmarks[np.searchsorted(grams, g), k] = 1 / np.sqrt(len(g))
    if not marks:
        return KernelModel([], grams, landmarks, np.zeros((0, 0), np.float32))
    among = kernel_rows(marks, grams, landmarks).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    sound = values > 1e-6 * values.max()
    root = vectors[:, sound] / np.sqrt(values[sound])
    mapped = kernel_rows([g for *_, g in rows], grams, landmarks) @ root
    target = np.array([[float(label == lang) for lang in languages] for label, *_ in rows])
    # Each language weighs the same, however many texts it has.
    share = 1 / target.sum(0)
    weight = target @ share
    gram = mapped.T @ (mapped * weight[:, None]) + ridge * np.eye(mapped.shape[1])
    return KernelModel(languages, grams, landmarks, (root @ np.linalg.solve(gram, mapped.T @ (target * weight[:, None]))).astype(np.float32))


def kernel_rows(sets: list[np.ndarray], grams: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each n-gram set with each landmark, a few hundred sets at a time."""
    out = np.zeros((len(sets), landmarks.shape[1]), np.float32)
    for first in range(0, len(sets), 256):
        part = sets[first : first + 256]
        present = np.zeros((len(part), len(grams) + 1), np.float32)
        for k, g in enumerate(part):
            at = np.searchsorted(grams, g)
            at[grams[np.minimum(at, len(grams) - 1)] != g] = len(grams)
            present[k, at] = 1 / np.sqrt(len(g))
        out[first : first + len(part)] = present[:, :-1] @ landmarks
    return out


def identify(docs: DataFrame, model: KernelModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from the whole text alone.

    ``score`` is the best language's share of the positive scores over the pieces of
    the text, 0 to 1. A null text, a text without a letter, and any text if the model has no
    language are ``und`` with score 0. Repeated rows are scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = KernelModel(**shared.value)
        place = np.full(SYMBOLS + SYMBOLS**2 + SYMBOLS**3, len(m.grams), np.int32)
        place[m.grams] = np.arange(len(m.grams))
        weights = m.landmarks @ m.weights
        names = np.array([*m.languages, UNDETERMINED], object)
        present = np.zeros((256, len(m.grams) + 1), np.float32)
        for batch in batches:
            total = np.zeros((len(batch), len(m.languages) + 1))
            rows: list[int] = []
            sizes: list[int] = []

            def score() -> None:
                found = np.maximum(present[: len(rows), :-1] @ weights, 0)
                found *= (np.array(sizes) / np.maximum(found.sum(1), 1e-9))[:, None]
                np.add.at(total[:, :-1], rows, found)
                present[:] = 0
                rows.clear()
                sizes.clear()

            for row, grams, size in gram_sets(batch["text"]) if m.languages else ():
                present[len(rows), place[grams]] = 1
                rows.append(row)
                sizes.append(size)
                if len(rows) == len(present):
                    score()
            if rows:
                score()
            summed = total.sum(1)
            total[:, -1] = summed == 0
            sure = np.where(summed > 0, total.max(1) / np.maximum(summed, 1e-9), 0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names[total.argmax(1)], pa.string()), pa.array(np.minimum(sure, 1.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


ship_by_value(__name__)
