"""Quality rules: does a text's make-up diverge from its language?

A document's histograms of character classes and of common words are compared with
those of all documents in its language by the Jensen-Shannon distance. All of it is built-in
functions on one row at a time; only the histograms are aggregated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeready.llm.frames import broadcast_if_small
from chargeready.session import reliable_checkpoint

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Words of five-word windows that occur twice in a text may make up at most so many percent of it.
MAX_REPEATED_PERCENT = 20
MIN_WORDS = 10
# Limit of the two distances' sum for texts of ``LONG`` words or more; ordinary ones stay below 0.4.
MAX_DISTANCE = 0.46
LONG = 100
# By chance alone, a short text's histograms are off by a distance that falls with the root of its length.
CHANCE = 0.6

# The commonest function words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "with",
    "le", "de", "la", "et", "les", "des", "en", "un", "une", "que", "dans", "pour",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "nicht", "ein",
    "el", "y", "los", "se", "del", "las", "por", "con", "una", "su", "no", "al",
]
CHARACTER_CLASSES = ["[a-z]", "[A-Z]", "[0-9]", r"[.,;:!?'\"()-]", SYMBOLS]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in windows of ``size`` words that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.transform(
            F.filter(s, lambda e, j: (F.get(s, j - 1)["h"] == e["h"]) | F.coalesce(F.get(s, j + 1)["h"] == e["h"], F.lit(False))), lambda e: e["i"]
        ))
        # A window adds the words up to the start of the next one.
        return let(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(size), F.coalesce(F.get(at, j + 1) - p, F.lit(size)))), F.lit(0), lambda a, b: a + b
        ))

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(0)))
        return F.transform(starts, lambda _, i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return let(found, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts and histograms of every row: ``doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, classes, common``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), text.alias("t"), words_of(text).alias("w"))
    common = F.array(*map(F.lit, COMMON_WORDS))
    counted = let(F.filter("w", lambda w: w.isin(COMMON_WORDS)), lambda own: F.transform(common, lambda c: F.size(own) - F.size(F.array_remove(own, c))))
    classes = F.array(*(F.regexp_count("t", F.lit(c)) for c in CHARACTER_CLASSES))
    rows = rows.select(
        "doc_id", "lang", F.size("w").alias("n_words"), F.length(F.array_join("w", "")).alias("word_chars"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"), repeated_words(F.col("w")).alias("n_repeat_words"),
        classes.alias("c"), counted.alias("k"),
    )
    rest = lambda total, part: F.greatest(F.lit(0), total - F.aggregate(part, F.lit(0), lambda a, b: a + b))
    return rows.select(
        "doc_id", "lang", *(F.col(c).cast("long") for c in ("n_words", "word_chars")), F.get("c", F.lit(len(CHARACTER_CLASSES) - 1)).cast("long").alias("n_symbols"),
        *(F.col(c).cast("long") for c in ("n_dup_lines", "n_repeat_words")),
        F.concat("c", F.array(rest(F.col("word_chars"), "c"))).alias("classes"), F.concat("k", F.array(rest(F.col("n_words"), "k"))).alias("common"),
    )


def shares(counts: Column) -> Column:
    """Counts over their sum; all 0 where the sum is 0."""
    return let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b), lambda total: F.transform(counts, lambda x: F.when(total > 0, x / total).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two distributions, 0 to 1."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every row's measures with ``class_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``base_failed``: too few words, or too many in repeated windows. Other documents are kept unless the distances to
    their language are too large; the limit is higher for texts below ``LONG`` words.
    Documents without a language are compared with each other. A null or blank text has no words and fails.
    """
    rows = reliable_checkpoint(measures(docs, id_col, text_col, lang_col))
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(k)).cast("double")) for k in range(n)))
    languages = reliable_checkpoint(rows.groupBy(F.col("lang").alias("of")).agg(
        shares(sums("classes", len(CHARACTER_CLASSES) + 1)).alias("q_classes"), shares(sums("common", len(COMMON_WORDS) + 1)).alias("q_common")
    ))
    rows = rows.join(broadcast_if_small(languages, 10_000), F.col("lang").eqNullSafe(F.col("of")), "left")
    rows = rows.withColumns({
        "class_distance": jensen_shannon(shares(F.col("classes")), F.col("q_classes")), "word_distance": jensen_shannon(shares(F.col("common")), F.col("q_common")),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    })
    limit = MAX_DISTANCE + CHANCE * (1 / F.sqrt(F.greatest(F.lit(1), F.least(F.col("n_words"), F.lit(LONG)))) - 1 / LONG**0.5)
    typical = F.col("class_distance") + F.col("word_distance") <= limit
    return rows.withColumn("kept", ~F.col("base_failed") & typical).drop("of", "q_classes", "q_common", "classes", "common", "lang")
