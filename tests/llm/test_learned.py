"""Learned and similarity operators: held-out accuracy, brute force, odd rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from postlens.llm import near_duplicates, personal_data, quality_classifier, toxicity


def _labels(spark, data_dir, column):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    return labels.select("doc_id", F.col(column).alias("label"))


def _accuracy(scored, labels, threshold):
    """Share of each label that the held-out documents get right."""
    rows = (scored.join(labels, "doc_id").filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
            .select("label", (F.col("score") >= threshold).cast("int").alias("p")).collect())
    return [np.mean([r["p"] == k for r in rows if r["label"] == k]) for k in (0, 1)]


def test_quality_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = _labels(spark, data_dir, "quality")
    assert min(_accuracy(quality_classifier.score(docs, labels), labels, 0.3)) > 0.95


def test_toxicity_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = _labels(spark, data_dir, "toxic")
    clean, toxic = _accuracy(toxicity.with_score(docs, labels), labels, 0.5)
    assert clean > 0.98 and toxic > 0.9


def test_scores_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 9)] + [(99, None)], "doc_id long, label int")
    for known in (labels, labels.limit(0), labels.filter("label = 1")):
        got = quality_classifier.score(odd_docs, known).collect()
        assert len(got) == 8 and all(0 <= r["score"] <= 1 for r in got)
        got = toxicity.with_score(odd_docs.drop("score"), known).collect()
        assert len(got) == 8 and all(0 <= r["score"] <= 1 for r in got)
    assert quality_classifier.score(no_docs, labels).count() == 0
    assert toxicity.with_score(no_docs.drop("score"), labels).count() == 0


def test_lexicon_finds_misspellings_and_discounts_quotes():
    # Invented terms stand for insults.
    lexicon = toxicity.Lexicon({"grimble": 2.0, "zork": 1.0}, {"vask": 1.5}, frozenset({"grumble"}))
    exact, fuzzy = 2.0, 2.0 * toxicity.MISSPELLED
    assert [lexicon.weight(w) for w in ("grimble", "gr1mble", "grmble", "grimblee", "rimble", "grimbl")] == \
        [exact, fuzzy, fuzzy, fuzzy, fuzzy, fuzzy]
    assert [lexicon.weight(w) for w in ("grumble", "grumbel", "zark", "vaskolo", "vosk", "", "zork")] == \
        [0, 0, 0, 1.5, 0, 0, 1.0]
    used, quoted = (lexicon.features(t)[1] for t in ("you are a grimble here", 'the word "grimble" is old'))
    assert used > quoted > 0


def _plain_shingles(text):
    """Runs of five words, each with how often it has occurred before."""
    words, seen = (text or "").lower().split(), Counter()
    out = set()
    for i in range(max(1, len(words) - 4) if words else 0):
        run = tuple(words[i:i + 5])
        out.add((run, seen[run]))
        seen[run] += 1
    return out


def _aligned(a, b):
    """Words that the best alignment of two texts matches, as a share of all; None if far below 0.8."""
    a, b = ((t or "").lower().split() for t in (a, b))
    if not a and not b:
        return 1.0
    if (Counter(a) & Counter(b)).total() < 0.8 * (Counter(a) | Counter(b)).total():
        return 0.0
    row = [0] * (len(b) + 1)  # longest common subsequence
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_near_duplicates_lose_no_similar_pair(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["the"] * 30 + ["of"] * 20
    texts = []
    for _ in range(20):
        base = rng.choices(words, k=rng.randrange(40, 200))
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                at = rng.randrange(len(copy))  # a word changed, added or left out
                copy[at:at + rng.randrange(2)] = rng.choice([["the"], rng.choices(words, k=1), []])
            texts.append(" ".join(copy))
    for _ in range(6):  # one copy of each repeats a sentence, one does so twice
        base = rng.choices(words, k=200)
        texts += [" ".join(base), " ".join(base + base[40:52]), " ".join(base + base[40:52] * 2)]
    texts += [None, "", "short text", "Short  TEXT", "another short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("keys", F.lit(0))
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()}
    assert got.keys() == set(range(len(texts)))
    sets, root, similar = [_plain_shingles(t) for t in texts], list(range(len(texts))), []
    for a, b in combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            assert got[a] == got[b]
        if _aligned(texts[a], texts[b]) >= 0.8:
            similar.append(got[a] == got[b])
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    assert np.mean(similar) > 0.95 and len(similar) > 100
    assert all(root[i] == root[c] and c <= i for i, c in got.items())  # only similar texts are linked
    kept = near_duplicates.without_copies(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(got.values()) and kept.columns == docs.columns


def test_near_duplicates_beyond_the_leaders_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(8)
    texts, copy = [], [f"w{i}" for i in range(300)]
    for i in range(90):  # each differs a little from the one before it, and in the end much from the first
        copy[100 + 2 * i] = f"x{rng.random()}"
        texts.append(" ".join(copy[:] if i != 45 else ["other", *copy[:100], *(f"y{k}" for k in range(200))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs, leaders=1).collect()}
    assert got == {i: 45 if i == 45 else 0 for i in range(90)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(odd_docs).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7, 8: 5}
    assert near_duplicates.classes(no_docs).count() == 0


def test_plain_personal_data():
    # Made-up addresses and numbers.
    text = "x a.b@c.example, 10.0.0.300 10.0.0.30; 4111 1111 1111 1111 +1 (555) 010-9999 é a@b@c.de 1.2.3.4.5.6.7.8"
    found = [(s.kind, text[s.start:s.end]) for s in personal_data.plain_spans(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-9999"), ("email", "b@c.de"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]


def test_long_identifiers_with_one_beginning_differ():
    # Made-up keys.
    words = ["k1-" + "a" * 300 + end for end in "xyx"]
    _, rows = personal_data._found_in(" ".join(words))
    assert [patterns for *_, patterns in rows][0] == []
    assert len(rows) == 3 and len({instance for _, _, _, instance, _ in rows}) == 2


def test_patterns_become_sure_one_after_another(spark):
    # Each pattern shares its instances with the one before it; only the first has seeds.
    rows = [("call me:", f"seed{i}", "phone") for i in range(250)]
    rows += [(pattern, f"near{i}", None) for pattern in ("call me:", "my line:") for i in range(42)]
    rows += [(pattern, f"far{i}", None) for pattern in ("my line:", "ring at:") for i in range(7)]
    rows += [("order no", f"near{i}", None) for i in range(5)] + [("order no", f"other{i}", None) for i in range(5)]
    seen = spark.createDataFrame(rows, "pattern string, instance string, kind string")
    got = {tuple(r) for r in personal_data._sure_patterns(seen).collect()}
    assert got == {("call me:", "phone"), ("my line:", "phone"), ("ring at:", "phone")}


def test_contexts_discover_identifiers(spark, odd_docs, no_docs):
    # Made-up phone numbers; the short ones have no form of their own.
    rows = [(i, f"Hello {i % 7}. Please call me: +1 555 010 {1000 + i} today.") for i in range(100, 140)]
    rows += [(i, f"Hello. Please call me: 555-01{i} today, order A7731{i}.") for i in range(200, 205)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kind", F.lit("x"))
    got = {r["doc_id"]: r["spans"] for r in personal_data.find(docs).collect()}
    text = dict(rows)
    assert [(s["kind"], text[203][s["start"]:s["end"]]) for s in got[203]] == [("phone", "555-01203")]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert clean[203] == "Hello. Please call me: [PHONE] today, order A7731203." and clean[300] is None
    assert "[PHONE] today" in clean[101] and len(clean) == len(rows)
    assert personal_data.find(odd_docs).count() == 8 and personal_data.redact(no_docs).count() == 0


def test_secrets_are_found_by_the_words_before_them(spark):
    # Made-up tokens. The short one has no form of its own; commit ids are assigned to nothing.
    rng = random.Random(9)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(30)]
    rows = [(i, f'{"so " * i} then token = "{k}" is set') for i, k in enumerate(keys)]
    rows += [(100, 'token = "x7-short"'), (101, None)] + [(200 + i, f"see commit {k[::-1]} for it") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS found_id", "2 AS found_print", "3 AS found_spans", "4 AS FOUND_ID_")
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert all(clean[i] == t.replace(k, "[SECRET]") for (i, t), k in zip(rows, keys))
    assert clean[100] == 'token = "[SECRET]"' and clean[101] is None
    assert all(clean[i] == t for i, t in rows[32:]) and personal_data.redact(docs).columns == docs.columns


def test_plain_spans_equal_the_patterns_they_stand_for():
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(["1", "25", "4111111111111111", "0", ".", "@", "a", "é", " ", "-", "+", "(", "b.c", "\n"],
                                   k=rng.randrange(30)))
        expected = [(m.start(), list(forms).index(k), m.end()) for k, form in forms.items()
                    for m in re.finditer(form, text) if holds(k, m.group())]
        got = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in personal_data.plain_spans(text)]
        assert got == sorted(expected), text
