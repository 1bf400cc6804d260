"""Ranked search, spelling variants and repeated passages against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from chargeready.llm import queries, ranked_search, repeated_passages, spelling, suffixes

SQL = Path(ranked_search.__file__).parent / "sql"


# --- ranked search


def test_ranked_documents_equal_the_sql(spark, odd_dir):
    for table in ("documents", "benchmark"):
        duckdb.sql(f"CREATE OR REPLACE TEMP VIEW {table} AS FROM '{odd_dir}/{table}.parquet'")
    want = duckdb.sql((SQL / "ranked_documents.sql").read_text()).fetchall()
    assert sorted(tuple(r) for r in queries.best_documents(spark, odd_dir).collect()) == sorted(want)


def best(docs, items, top):
    """Plain version of the ranking for texts of lower-case words."""
    texts = [(k, t.split()) for k, t in docs if k is not None and t and t.split()]
    n_docs, length = len(texts), sum(len(t) for _, t in texts)
    df = Counter(w for _, t in texts for w in set(t))
    out, terms = [], defaultdict(set)
    for item, text in items:
        if item is not None:
            terms[item] |= set((text or "").split())
    for item, wanted in terms.items():
        scores = []
        for doc, text in texts:
            tf, m = Counter(text), 10 + 90 * len(text) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in wanted if tf[w])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.mark.parametrize("terms_at_once", [ranked_search.TERMS_AT_ONCE, 20])
def test_ranking_with_ties_nulls_and_copies(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 16)
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(60)]
    docs = [(k, " ".join(rng.choices(vocabulary, range(60), k=rng.randint(1, 40)))) for k in range(150)]
    docs += [(200 + k, docs[k % 3][1]) for k in range(12)] + [(300, None), (301, ""), (302, " \n"), (303, "w1 " * 50_000), (None, "w1"), docs[0]]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=6))) for k in range(9)] + [("i1", "w3 w4"), ("none", "absent"), ("null", None), (None, "w1"), ("i0", "w5 w5")]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, item string"),
        spark.createDataFrame([(*i, 2) for i in items], "item_id string, text string, doc_id int"), top=5,
    )
    assert found.columns == ["item", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == best(docs, items, 5)


def test_ranking_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


# --- spelling variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_match_brute_force(spark):
    rng = random.Random(5)
    parts = ["ka", "lo", "mé", "tion", "aaa", "s", "re"]
    words = {"".join(rng.choices(parts, k=rng.randint(3, 5))) for _ in range(150)}
    for w in sorted(words):
        k = rng.randrange(len(w))
        words |= {w[:k] + w[k + 1 :], w[:k] + rng.choice("aékz") + w[k:], w[:k] + "x" + w[k + 1 :]}
    counts = {w: rng.randint(1, 60) for w in sorted(words) if len(w) >= 5}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if counts[x] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()]
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n int, form string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n int")).count() == 0


def test_any_edit_leaves_a_key_in_common():
    rng = random.Random(6)
    for _ in range(2000):
        frequent = {"".join(rng.choices("ab^$", k=rng.randint(2, 4))): rng.randint(1, 9) for _ in range(30)}
        word = "".join(rng.choices("ab", k=rng.randint(5, 9)))
        k = rng.randrange(len(word))
        for other in (word[:k] + rng.choice("abc") + word[k:], word[:k] + "c" + word[k + 1 :], word + "a"):
            assert spelling.index_keys(word, frequent) & spelling.index_keys(other, frequent)


def test_word_counts(spark):
    texts = [("Éclair éclair ÉCLAIR",), ("LATER later, la-ter later2",), ("later",), (None,), ("",), ("x" * 70_000,)]
    found = spelling.word_counts(spark.createDataFrame(texts, "text string"), min_count=1)
    # Only A-Z change: an accented capital stays.
    assert {r.word: r.n for r in found.collect()} == {"Éclair": 2, "éclair": 1, "later": 4, "x" * 70_000: 1}


# --- repeated passages


def test_suffix_arrays_match_sorting():
    rng = random.Random(1)
    for _ in range(300):
        text = bytes(rng.choices(range(97, 97 + rng.choice([1, 2, 3, 26])), k=rng.randint(1, 150)))
        text = (text[: rng.randint(1, 20)] * 30)[:150] if rng.random() < 0.5 else text
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8), 300)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order, 40)
        for a, b in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
            n = next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k >= len(text)), len(text))
            assert min(shared[b], 40) == min(n, 40)


def without_repeats(rows):
    """Each document's size, what is left of it, and the number of cuts, from a set of all runs of 100 bytes."""
    seen, out = set(), []
    for doc, text in sorted(rows, key=lambda r: r[0]):
        text = (text or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(text[k : k + 100])
        out.append((doc, len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), bytes(np.frombuffer(text, np.uint8)[~gone[:-1]])))
    return out


@pytest.mark.parametrize("shard_pieces", [16_000, 20])
def test_removed_passages_match_brute_force(spark, shard_pieces):
    rng = random.Random(11)

    def text(n):
        return "".join(rng.choices("abcdé \n", k=n))

    shared = [text(n) for n in (60, 99, 100, 101, 150, 400)]
    rows = [text(rng.randint(0, 300)) + rng.choice(shared) + text(rng.randint(0, 120)) + rng.choice(shared) + text(5) for _ in range(150)]
    rows += rows[:5] + [None, "", "a" * 1000, "a" * 99, "a" * 100, "ab" * 300, shared[2], shared[1], text(200) + "x" * 99 + "\n" + "x" * 99, text(60_000)]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, kept string, start int").repartition(4)
    found = repeated_passages.remove_repeated_passages(docs, shard_pieces=shard_pieces)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()) == without_repeats(rows)


def test_passages_of_repeated_rows_and_rows_without_id(spark):
    text = "".join(random.Random(2).choices("abcdef ", k=300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    for rows in (docs.repartition(3), docs.coalesce(1)):
        found = repeated_passages.remove_repeated_passages(rows).collect()
        assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 300)]
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0
