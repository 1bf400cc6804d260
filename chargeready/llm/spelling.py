"""Spelling variants: the words of a corpus that differ by one letter from a more frequent one.

Words are cut into grams of variable length. A gram that many words share grows by a letter,
up to four; so the gram dictionary stays small and few words share a gram. An edit breaks only the grams over its
place. A word therefore needs only as many of its rarest grams in the index as one edit can break, and one more:
any near word has one of them too, at the same place from the start or from the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeready.session import reliable_checkpoint, ship_by_value

LETTERS = "[A-Za-zÀ-ÿ]+"
SHORTEST, LONGEST = 2, 4
# A gram is frequent if more than one in so many words has it; this bounds the dictionary that every task holds.
FREQUENT_SHARE = 2000


def word_counts(texts: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: the runs of Latin letters, with A-Z as a-z, that are long and frequent enough."""
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("word")
    return runs.groupBy(lower).agg(F.sum("n").alias("n")).where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams of two to four letters that more than one in ``FREQUENT_SHARE`` words has, with their counts. ``^`` and ``$`` stand for a word's ends."""
    padded = F.concat(F.lit("^"), "word", F.lit("$"))
    sizes = F.array(*(F.lit(q) for q in range(SHORTEST, LONGEST + 1)))
    grams = F.flatten(F.transform(sizes, lambda q: F.transform(F.sequence(F.lit(1), F.length(padded) + 1 - q), lambda i: F.substring(padded, i, q))))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count("*").alias("n"))
    return dict(counts.where(F.col("n") > words.count() // FREQUENT_SHARE).toPandas().itertuples(index=False, name=None))


def grams_of(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each place of a padded word: it grows while it is frequent."""
    found = []
    for at in range(len(word) - 1):
        size = SHORTEST
        while size < LONGEST and at + size < len(word) and word[at : at + size] in frequent:
            size += 1
        found.append(word[at : at + size])
    return found


def index_keys(word: str, frequent: dict[str, int]) -> set[str]:
    """What a word shares with every word one edit away.

    An unbroken gram has the edit behind or before it, so that the word is the same up to the gram's end or from its start on.
    """
    word = f"^{word}$"
    grams = grams_of(word, frequent)
    # Grams over each place: an edit there breaks no others.
    broken = max(sum(at <= place < at + len(gram) for at, gram in enumerate(grams)) for place in range(len(word)))
    rarest = sorted((frequent.get(gram, 0), gram, at) for at, gram in enumerate(grams))[: broken + 1]
    return {word[: at + len(gram)] for _, gram, at in rarest} | {word[at:] for _, _, at in rarest}


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words, both ways, that one inserted, deleted or replaced letter sets apart. ``words`` has ``word, n``."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(index_keys(w, frequent.value)) for w in batch["word"].to_pylist()]
            of = pa.array([k for k, own in enumerate(found) for _ in own], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([key for own in found for key in own], pa.string()), batch["word"].take(of), batch["n"].take(of)], ["key", "word", "n"])

    index = reliable_checkpoint(words.select("word", "n").mapInArrow(keys, "key string, word string, n long"))
    close = (F.col("word") < F.col("near")) & (F.abs(F.length("word") - F.length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1)
    pairs = reliable_checkpoint(index.join(index.toDF("key", "near", "near_n"), "key").where(close).select("word", "n", "near", "near_n").distinct())
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``).

    A word's form is the most frequent of its near words, the first by code points of equally frequent ones, if it is at least ``ratio``
    times as frequent; else null. The root is found by going on from form to form, and is the word itself if it has no form.
    Words should be distinct, not null, and of at least five letters: shorter ones can miss near words.
    """
    words = reliable_checkpoint(words.select("word", F.col("n").cast("long").alias("n")))
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n"))
    found = reliable_checkpoint(found)
    roots = chain_ends(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def chain_ends(links: DataFrame) -> DataFrame:
    """``word, root``: the end of each chain of links. Every round doubles the length of the steps; ``links`` has no circles."""
    links = reliable_checkpoint(links)
    while True:
        further = links.join(links.toDF("root", "end"), "root", "left")
        if further.where("end is not null").isEmpty():
            return links
        links = reliable_checkpoint(further.select("word", F.coalesce("end", "root").alias("root")))


ship_by_value(__name__)
