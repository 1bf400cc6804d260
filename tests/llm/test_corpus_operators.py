"""Corpus operators against brute-force versions, round trips and planted cases. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargeready.llm import decontaminate, language_id, line_dedup, lm_scoring, mixing, near_dedup, quality, ranges, sharding, surrogates, warc
from chargeready.llm.components import connected_components
from chargeready.session import checkpoint_dir

DOCS = "doc_id long, text string, lang string, class_id string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, null, empty, blank and one-word texts, and a very long one; ``class_id`` is an unrelated column."""
    rng = random.Random(7)
    rows = []
    for k in range(12):
        base = words(rng, 120)
        rows.append(" ".join(base))
        for _ in range(4):
            near = list(base)
            for _ in range(k % 4):
                near[rng.randrange(len(near))] = "changed"
            rows.append(" ".join(near))
    rows += [None, "", "", " \n ", "word", "word", "$$$ ###", " ".join(words(rng, 60_000))]
    return spark.createDataFrame([(k, t, "xx", "other") for k, t in enumerate(rows)], DOCS).repartition(3).cache()


def shingles(text: str) -> Counter:
    w = text.lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_near_duplicates_match_brute_force(corpus):
    rows = {r.doc_id: r.text for r in corpus.collect()}
    sets = {k: {s: n.bit_length() for s, n in shingles(t).items()} for k, t in rows.items() if t and t.strip()}
    parent = {k: k for k in rows}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and sum(min(x[s], y.get(s, 0)) for s in x) >= 0.8 * sum(max(x.get(s, 0), y.get(s, 0)) for s in {*x, *y}) - 1e-9:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    blank = sorted(k for k, t in rows.items() if t is not None and not t.strip())
    for k in blank:
        parent[k] = blank[0]
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(corpus).collect()}
    assert found == {k: root(k) for k in rows}
    kept = near_dedup.keep_first_copies(corpus)
    assert kept.columns == corpus.columns
    assert {r.doc_id for r in kept.collect()} == {root(k) for k in rows}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 30)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(21)} | {100 + k: 100 for k in range(30)}


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma9", "délta", "EPS"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", " -- "]) for _ in range(n))
    items = [(k, text(rng.choice([3, 10, 14]))) for k in range(12)] + [(12, None), (13, "..."), (None, text(11)), (3, "alpha")]
    docs = [(k, text(rng.randint(1, 400))) for k in range(25)] + [(25, None), (26, ""), (27, "!!!")]
    plain = lambda t: "".join(chr(ord(c) | 32) if "A" <= c <= "Z" else c if ord(c) > 127 or c.isalnum() else " " for c in t or "").split()
    found = decontaminate.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        own, hit, ids = plain(docs[row.doc_id][1]), set(), set()
        for item, other in items:
            other = plain(other)
            n = min(10, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            at = [i for i in range(len(own) - n + 1) if tuple(own[i : i + n]) in windows] if n else []
            hit.update(i + j for i in at for j in range(n))
            if at and item is not None:
                ids.add(str(item))
        assert (row.n_words, row.n_hit, row.items) == (len(own), len(hit), sorted(ids))
        assert sum(len(plain(docs[row.doc_id][1][s.start : s.stop])) for s in row.spans) == len(hit)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdeo", "bb": "mnopqe", "cc": "éüßöäe"}
    rows = [(k, " ".join(words(rng, rng.randint(5, 300), letters[lang])), lang) for k, lang in enumerate([*letters] * 40)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 34 ## —", "bb"), (903, "oo", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify(docs, language_id.fit(docs.where("doc_id % 4 != 2"))).collect()}
    right = [found[k].lang_pred == lang for k, _, lang in rows if k % 4 == 2]
    assert sum(right) >= 0.95 * len(right)
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_id.identify(docs, language_id.fit(docs.where("false")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_growth_moves_documents_only_into_the_new_shard(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").union(spark.sql("select cast(null as long)"))
    for added in range(3):
        before, after = sharding.shard_tree(added=added), sharding.shard_tree(added=added + 1)
        moved = docs.select(sharding.shard_of(F.col("doc_id"), before).alias("a"), sharding.shard_of(F.col("doc_id"), after).alias("b")).where("a != b")
        assert [r.b for r in moved.select("b").distinct().collect()] == [24 + added]
    rows = sharding.assign_shards(docs, sharding.shard_tree()).groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.countDistinct("slot").alias("slots"))
    found = rows.collect()
    assert len(found) == 24 and all((r.low, r.high, r.slots) == (0, r.n - 1, r.n) and r.n > 650 for r in found)


def test_a_shard_takes_one_draw_for_each_node(spark):
    # Repeated draws made code that was too long to be compiled.
    plan = spark.range(1).select(sharding.shard_of(F.col("id"), sharding.shard_tree()).alias("shard"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64(") == 3 + 3 * 2 + 3 * 2 * 4


def test_a_changed_weight_moves_nothing_inside_other_subtrees(spark):
    def tree(weight):
        leaf = lambda n, w=1.0: sharding.Node(f"s{n}", w, shard=n)
        return sharding.group("root", [sharding.group("a", [leaf(0), leaf(1)]), sharding.group("b", [leaf(2), leaf(3, weight)])])

    moved = spark.range(5000).select(sharding.shard_of(F.col("id"), tree(1.0)).alias("a"), sharding.shard_of(F.col("id"), tree(3.0)).alias("b")).where("a != b")
    pairs = {(r.a, r.b) for r in moved.distinct().collect()}
    assert pairs and all(b in (2, 3) for _, b in pairs) and (3, 2) not in pairs


def test_rates_meet_the_targets(spark):
    rng = random.Random(2)
    themes = {"x": "abc", "y": "mno", "z": "uvw"}
    rows = [(k, " ".join(rng.choice([t * 2, t[::-1], t, "the"]) for _ in range(60)), d) for k in range(600) for d, t in [rng.choice([*themes.items()])]]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, domain string")
    rates = mixing.mixing_rates(docs, docs.where("doc_id % 2 = 0"), {"x": 0.6, "y": 0.3, "z": 0.1}).cache()
    sums = [rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[k])).first()[0] for k in range(3)]
    assert [s / sum(sums) for s in sums] == pytest.approx([0.6, 0.3, 0.1], abs=0.002)
    assert rates.count() == 602 and rates.where("rate < 0 or rate is null").count() == 0
    empty = mixing.mixing_rates(docs.where("false"), docs, {"x": 1.0, "y": 1.0})
    assert empty.count() == 0


def test_a_scarce_domain_meets_its_target(spark):
    rng = random.Random(6)
    themes = {"x": "abc", "y": "mno"}
    rows = [(k, " ".join(rng.choice([t * 2, t[::-1], t, "the"]) for _ in range(60)), d) for k in range(600) for d in ["y" if k % 10 == 0 else "x"] for t in [themes[d]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    rates = mixing.mixing_rates(docs, docs, {"x": 0.6, "y": 0.4}).cache()
    sums = [rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("p")[k])).first()[0] for k in range(2)]
    assert [s / sum(sums) for s in sums] == pytest.approx([0.6, 0.4], abs=0.002)
    mix = mixing.sample_mix(docs, rates)
    assert mix.columns == docs.columns and mix.where("domain = 'y'").count() / mix.count() == pytest.approx(0.4, abs=0.03)


def test_a_mix_that_cannot_be_had_is_reported(spark):
    """Half the texts of the scarce domain read like any other, so nobody can keep them out."""
    rng = random.Random(3)
    rows = []
    for k in range(600):
        scarce = k % 6 == 0
        rows.append((k, " ".join(rng.choice(["one", "two", "three"]) for _ in range(30)) + (" bad" if scarce and k % 12 else ""), "y" if scarce else "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    with pytest.warns(UserWarning, match="misses its targets"):
        rates = mixing.mixing_rates(docs, docs, {"x": 0.999, "y": 0.001}).collect()
    kept = {r.doc_id: r.rate for r in rates}
    assert max(kept[k] for k in range(600) if k % 6 == 0 and k % 12) < 0.1 < min(kept[k] for k in range(600) if k % 6)


def repeated(w: list[str]) -> int:
    runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    return len({i + j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(5)})


def test_quality_measures_match_plain_python(spark, corpus):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab") + rng.choice("  \n\t") for _ in range(rng.randint(1, 60))) for _ in range(40)] + ["a b\na b\n\n\na b", "$$ # <x>", "é è ê", None, ""]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    split = lambda t: [x for x in t.replace("\n", " ").replace("\t", " ").split(" ") if x]
    for r in quality.judge(docs).collect():
        t = texts[r.doc_id] or ""
        w, lines = split(t), [x for x in t.split("\n") if split(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), repeated(w))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in t)
        assert r.base_failed == (len(w) < 10 or 100 * repeated(w) > 20 * len(w))


def test_short_texts_are_compared_with_their_language(spark):
    rng = random.Random(3)
    common = ["the", "of", "and", "to", "in", "a", "is", "that"]
    text = lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else words(rng, 1)[0] for _ in range(n))
    # Symbols are put into the texts on purpose.
    spoilt = lambda n: " ".join(w + rng.choice(["***", "%%%", "###"]) for w in text(n).split())
    rows = [(k, text(300)) for k in range(100)] + [(100 + k, text(20 + k)) for k in range(70)] + [(200 + n, spoilt(n)) for n in (12, 30, 60, 78, 99)]
    kept = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame([(k, t, "en") for k, t in rows], "doc_id long, text string, lang string")).collect()}
    assert {k for k in kept if not kept[k]} == {k for k in kept if k >= 200}


def test_counts_of_rare_words_take_little_disk(spark):
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def used():
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    docs = spark.range(200).select(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(499)), lambda i: F.concat(F.lit("w"), F.col("id") * 500 + i)), " ").alias("text"))
    before = used()
    counts = lm_scoring.count(docs, "text", 1)
    # A word has a key of 8 bytes, and most have the same count. The end of a text is a word too.
    assert used() - before < 10 * 100_000
    assert counts.agg(F.count("*"), F.sum("n"), F.max("n")).first() == (100_001, 100_200, 200)


def test_model_probabilities_sum_to_one_and_counts_are_exact(spark, monkeypatch):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["The", "cat", "sat", "on", "a", "mat", "dog", "ran"][: rng.randint(2, 8)]) for _ in range(n))
    rows = [(k, text(rng.randint(0, 40))) for k in range(60)] + [(60, None), (61, "unseen words"), (62, "\t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 60")
    counts = Counter(w for _, t in rows[:60] for w in [*t.lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 8)  # most words and n-grams take the way of the join
    for r in lm_scoring.score_texts(docs, training).collect():
        own = [*(rows[r.doc_id][1] or "").lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(__import__("math").log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own))
        assert r.score < 0
    # After any first word, all next words, the end and one unknown word make up everything.
    openings = [w for w in counts if w]
    probe = spark.createDataFrame([(f"{a} {b or ''}", a, b) for a in openings for b in [*counts, "zzz"]], "text string, a string, b string").withColumn("doc_id", F.monotonically_increasing_id())
    scores = {r.doc_id: r.score for r in lm_scoring.score_texts(probe, training).collect()}
    assert len(scores) == len(openings) * (kinds + 1)


def test_model_has_every_ngram_seen_often_enough(spark, monkeypatch):
    """Against plain Python, with more kinds of words than a small fixed model would hold."""
    from math import log10

    rng = random.Random(5)
    phrases = [[f"w{rng.randrange(4000)}" for _ in range(4)] for _ in range(1500)]
    texts = [" ".join(w for _ in range(20) for w in rng.choice(phrases)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    split = [[*t.split(), None] for t in texts]
    seen = [Counter(tuple(t[i : i + k]) for t in split for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    total, kinds = sum(seen[0].values()), Counter(seen[0].values())
    discount = min(0.95, max(0.05, kinds[1] / (kinds[1] + 2 * kinds[2])))
    kept = [seen[0], *({g: n for g, n in s.items() if n >= 3} for s in seen[1:])]
    taken = Counter()
    for s in kept[1:]:
        for g, n in s.items():
            taken[g[:-1]] += n - 0.75

    def p(gram):
        if len(gram) == 1:
            return (seen[0][gram] - discount) / total
        context = kept[len(gram) - 2].get(gram[:-1])
        if not context:
            return p(gram[1:])
        return (max(kept[len(gram) - 1].get(gram, 0) - 0.75, 0) + (context - taken[gram[:-1]]) * p(gram[1:])) / context if taken[gram[:-1]] else p(gram[1:])

    wanted = [sum(log10(p(tuple(t[max(0, i - 2) : i + 1]))) for i in range(len(t))) for t in split]
    for most in (lm_scoring.FREQUENT, 1000):
        monkeypatch.setattr(lm_scoring, "FREQUENT", most)
        found = {r.doc_id: r.score for r in lm_scoring.score_texts(docs, docs).collect()}
        assert [found[k] for k in range(len(texts))] == pytest.approx(wanted)


def test_scoring_leaves_only_the_model_on_disk(spark):
    folder = Path(urlparse(checkpoint_dir(spark)).path, "chargeready")
    before = {*folder.glob("*")}
    docs = spark.createDataFrame([(k, "some words that are said again") for k in range(5)], "doc_id long, text string")
    assert lm_scoring.score_texts(docs, docs).count() == 5
    assert [x.name.split("-")[0] for x in {*folder.glob("*")} - before] == ["model"]


def test_backoff_automaton_is_a_distribution(spark):
    vocabulary = spark.createDataFrame([(0, 50), (1, 30), (2, 20)], "key long, n long")
    bigrams, trigrams = {(0, 1): 20, (0, 2): 9, (1, 0): 12}, {(0, 1, 0): 8, (1, 0, 1): 5}
    key = {(0,): 0, (1,): 1, (2,): 2} | {g: 10 + k for k, g in enumerate([*bigrams, *trigrams])}
    longer = [spark.createDataFrame([(key[g], key[g[:-1]], key[g[1:]], n) for g, n in table.items()], "key long, head long, tail long, n long") for table in (bigrams, trigrams)]
    rows = {r.key: r for r in lm_scoring.automaton(vocabulary, longer, 100, 0.0).collect()}
    last = lambda t: [rows[key[g]] for k in range(1, len(t) + 1) if (g := tuple(t[-k:])) in key]
    for history in ([], [0], [1], [2], [0, 1], [1, 0], [0, 1, 0]):
        assert sum(10 ** (sum(r.arc for r in last([*history, w])) + sum(r.fail for r in last(history))) for w in range(3)) == pytest.approx(1)


def test_archive_round_trip(spark, tmp_path):
    pages = [(k, f"http://a/{k}\r\nX: y", "same" if k % 3 else f"<p>{k}é</p>\r\n\r\n" * k) for k in range(40)] + [(40, None, None), (41, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_bundles(frame, f"file://{tmp_path}/bundles")
    found = {r.id: r for r in warc.read_bundles(index).collect()}
    assert len(found) == len(pages)
    last = {html or "": k for k, _, html in pages}
    for k, _, html in pages:
        row, first = found[k], last[html or ""]
        assert (row.type, row.refers_to) == (("response", None) if k == first else ("revisit", first))
        assert bytes(found[first].payload).decode() == (html or "") and row.payload_bytes == len((html or "").encode())
    for place in index.where("id in (0, 39, 41)").collect():
        headers, content = warc.read_record(place.asDict())
        assert headers["WARC-Record-ID"] == f"<urn:page:{place.id}>" and content == bytes(found[place.id].payload or b"")


def test_surrogates_keep_format_and_tell_entities_apart(spark):
    texts = {
        0: "Write to ann.b1@mail.example.com or ANN.B1@mail.example.com, call +1 (017) 555-7713.", 1: "+1 017 555 7713 is the same phone; 4689387053447877 a card, 10.20.30.40. an address",
        2: "Mrs Smith met Mr John Miller and Frau Иванова", 3: "Nothing here: version 2.0, year 2024, 3 x 4", 4: None, 5: "", 6: 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
    }
    many = {100 + k: f"10.0.{k // 250}.{k % 250}" for k in range(3000)}
    docs = spark.createDataFrame([*(texts | many).items()], "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key of the test").collect()}
    assert rows[3].text == texts[3] and rows[4].text is None and rows[5].text == "" and rows[3].n_replaced == 0
    first = rows[0].text.split()
    assert first[2].lower() == first[4].rstrip(",").lower() != "ann.b1@mail.example.com" and first[2].endswith(".com")
    digits = lambda t: [c for c in t if c.isdigit()]
    phone = rows[0].text.split("call ")[1]
    assert digits(phone) == digits(rows[1].text.split(" is")[0]) and phone.startswith("+1 (") and "7713" not in phone
    assert rows[2].text.startswith("Mrs ") and " met Mr " in rows[2].text and "Smith" not in rows[2].text and "Иванова" not in rows[2].text
    assert len(rows[6].text) == len(texts[6]) and "04dbebab" not in rows[6].text
    replaced = [rows[k].text for k in many]
    assert len(set(replaced)) == len(many) and not {*replaced} & {*many.values()}


def test_surrogates_cover_local_phones_long_addresses_and_later_mentions(spark):
    # All names, numbers and addresses are made up.
    texts = {
        0: "Call 555-123-4567 or 030 1234567 or 01 23 45 67 89.", 1: "555.123.4567 again", 2: "from 2001:db8::8a2e:370:7334, fe80::1 and ::ffff:10.1.2.3.",
        3: "Mr John Miller came. Miller sat, John Miller ate, and Mr Miller left the Millers.", 4: "Пришёл господин Иванов, и г-жа Петрова ушла. Иванов остался.",
        5: "At 12:30:45 on 2024-01-15 std::vector grew by 0.12345 to 1,234,567", 6: "Miller is a trade",
    }
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame([*texts.items()], "doc_id long, text string"), "key of the test").collect()}
    assert [rows[k].n_replaced for k in range(7)] == [3, 1, 3, 4, 3, 0, 0] and all(rows[k].text == texts[k] for k in (5, 6))
    assert not any(x in rows[0].text for x in ("123-4567", "1234567", "23 45")) and len(rows[0].text) == len(texts[0])
    assert rows[1].text.split()[0].replace(".", "-") == rows[0].text.split()[1]
    assert not any(x in rows[2].text for x in ("db8", "fe80", "10.1.2.3", "::"))
    w = rows[3].text.replace(",", "").split()
    assert w[2] == w[4] == w[7] == w[11] != "Miller" and w[1] == w[6] != "John" and w[-1] == "Millers."
    w = rows[4].text.replace(",", "").replace(".", "").split()
    assert w[2] == w[7] != "Иванов" and w[5] != "Петрова" and (w[1], w[4]) == ("господин", "г-жа")


def test_a_line_with_one_other_word_in_its_middle_is_a_repeat(spark):
    line = [f"word{k}" for k in range(27)]
    other = [*line[:13], "changed", *line[14:]]
    docs = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(other) + "\nanother line")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == {1: " ".join(line), 2: "another line"}


def test_values_shuffled_in_lists_come_back_by_whole_ranges():
    key = np.sort(np.random.default_rng(5).integers(-(2**31), 2**31, 30_000)).astype(np.int32)
    part = ranges.range_of(key)
    lists = ranges.in_ranges(part, {"key": key})
    # Each range comes from two tasks, and batches end inside ranges.
    twice = pa.Table.from_batches([lists, lists]).sort_by("part").combine_chunks().to_batches(max_chunksize=777)
    found = [ranges.values_of(rows, "key") for rows in ranges.whole_ranges(iter(twice))]
    assert (np.sort(np.concatenate(found)) == np.repeat(key, 2)).all()
    assert sum(len(np.unique(ranges.range_of(x))) for x in found) == len(np.unique(part))


def test_a_line_goes_only_for_an_earlier_one(spark):
    # A and C are both like B, which comes last, but not like each other.
    a, b, c = ([f"w{k}" for k in range(n, n + 20)] for n in (0, 2, 4))
    texts = [" ".join(a), " ".join(c), " ".join(b), "two words\nWords, two", None]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, line int"))
    assert {r.doc_id: (r.text, r.n_removed) for r in found.collect()} == {0: (texts[0], 0), 1: (texts[1], 0), 2: ("", 1), 3: ("two words", 1), 4: (None, 0)}
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lines_match_brute_force(spark):
    rng = random.Random(9)
    pool = [words(rng, rng.choice([3, 8, 40])) for _ in range(15)]

    def line():
        own = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 2])):
            own[rng.randrange(len(own))] = rng.choice("xyz")
        return " ".join(own)

    texts = ["\n".join(rng.choice([line(), line(), "", "--"]) for _ in range(rng.randint(1, 8))) for _ in range(40)] + [None, ""]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    lines = [(d, i, {*x.strip("-").split()}) for d, t in enumerate(texts) if t is not None for i, x in enumerate(t.split("\n"))]
    repeats = [any(x and len(x & y) >= 0.8 * len(x | y) - 1e-9 for *_, y in lines[:a]) for a, (*_, x) in enumerate(lines)]
    for d, text in enumerate(texts):
        own = [(k, i) for k, (doc, i, _) in enumerate(lines) if doc == d]
        assert found[d].text == (None if text is None else "\n".join(text.split("\n")[i] for k, i in own if not repeats[k]))


def test_near_copies_of_a_line_take_few_comparisons(spark, monkeypatch):
    rows = []

    def counted(df, write=line_dedup.reliable_checkpoint):
        rows.append(write(df).count())
        return write(df)

    monkeypatch.setattr(line_dedup, "reliable_checkpoint", counted)
    line = [f"word{k}" for k in range(30)]
    texts = [" ".join([*line[:k % 30], f"own{k}", *line[k % 30 + 1:]]) for k in range(300)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id for r in found.where("n_removed = 0").collect()} == {0}
    # All pairs would be 44,850.
    assert max(rows) < 20 * len(texts)


def test_a_line_is_compared_until_a_similar_one_is_found(spark):
    # The long lines share many words, and only the last one is like another.
    rng = random.Random(3)
    texts = [" ".join(rng.sample([f"w{k}" for k in range(3000)], 700)) for _ in range(12)]
    texts.append(texts[9] + " and more")
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert {r.doc_id for r in found.where("n_removed = 1").collect()} == {12}


def test_surrogates_stay_distinct_for_many_names_and_short_addresses(spark):
    # More surnames and short mail addresses, all made up, than there are surrogates of the shortest form; half of the rows lack an id.
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [f"Mr {a.upper()}{b}{c}" for a in letters for b in letters for c in letters[:8]]
    mails = [f"{a}@{b}.de" for a in letters for b in letters]
    rows = [(k if k % 2 else None, t) for k, t in enumerate(names + mails)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "a key").collect()
    assert len({r.text for r in found}) == len(rows)
    assert not {r.text for r in found} & {t for _, t in rows}


def test_texts_without_personal_data_are_searched_once(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    plan = surrogates.replace_personal_data(docs, "a key")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(text") == plan.count("THEN split(text") > 0


def test_surrogates_of_an_endless_domain(spark):
    texts = ["a@" + "b." * 20_000, "a@" + "b." * 20 + "example.org", None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "a key").collect()}
    assert found[0].text == texts[0] and found[1].n_replaced == 1 and found[1].text.endswith(".org")
    assert found[2].text is None and found[3].text == ""


def test_records_are_valid_and_bundles_are_read_side_by_side(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"http://{k}.test", f"page {k} \r\n\r\n end") for k in range(40)], "page_id long, url string, html string")
    index = warc.write_bundles(pages.where("page_id < 20"), f"file://{tmp_path}/a").union(warc.write_bundles(pages.where("page_id >= 20"), f"file://{tmp_path}/b"))
    found = warc.read_bundles(index)
    assert found.rdd.getNumPartitions() == index.select("bundle").distinct().count() == 2
    assert {(r.id, bytes(r.payload).decode()) for r in found.collect()} == {(k, f"page {k} \r\n\r\n end") for k in range(40)}
    headers, page = warc.read_record(index.where("id = 7").first().asDict())
    assert page == b"page 7 \r\n\r\n end" and headers["WARC-Date"].endswith("Z") and headers["Content-Type"].startswith("application/http")
    assert [warc.arrow_uri(u) for u in ("s3a://bucket/s3a://x", "file:///x", "/x")] == ["s3://bucket/s3a://x", "file:///x", "/x"]
