"""Operators made of built-in functions, against plain Python over small and odd rows."""

import math
import random
import re
import textwrap
from collections import Counter

from pyspark.sql import functions as F

from postlens.llm import decontaminate, license_scan, quality_rules, url_filter


def _expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))


def test_measures_match_plain_python(spark, odd_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("a b c # $x", k=rng.randrange(60))).replace(" c ", rng.choice([" \n", "\n\n", "\x0b"]))
             for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(
        odd_docs.select("doc_id", "text"))
    text_of = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(text_of)
    for r in got:
        n = _expected_measures(text_of[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert not (r["kept"] and r["base_failed"])


def test_rules_on_odd_and_no_rows(odd_docs, no_docs):
    kept = {r["doc_id"]: r["failed_rules"] for r in quality_rules.judge(odd_docs).collect()}
    assert kept[2] == kept[3] == kept[4] == ["length"] and "repeated_words" in kept[5]
    assert quality_rules.judge(no_docs).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _expected_overlaps(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if ids := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        out[doc] = len(words), len(hit), sorted(found)
    return out


def test_overlaps_match_plain_python(spark, odd_docs):
    rng = random.Random(4)
    vocabulary = ["alpha", "Beta", "ÉCOLE", "x1", "the", "of", "and", "delta-9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(12, None), (13, items[5][1]), (14, "one two three four five six seven eight one two three")]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60))) + " " + rng.choice(items)[1].__str__())
            for i in range(100, 160)] + [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("prints", F.lit(1))
    bench = spark.createDataFrame(items, "item_id long, text string")
    expected = _expected_overlaps(docs, items)
    for block in (1_000_000, 7):
        got = decontaminate.find_overlaps(frame, bench, block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == expected
    clean = {r["doc_id"] for r in decontaminate.without_overlaps(frame, bench).collect()}
    assert clean == {d for d, (_, n, _) in expected.items() if not n}


def test_overlaps_with_no_rows(no_docs, odd_docs):
    bench = odd_docs.select(F.col("doc_id").alias("item_id"), "text")
    assert decontaminate.find_overlaps(no_docs, bench).count() == 0
    assert decontaminate.find_overlaps(odd_docs, bench.limit(0)).filter("n_hit > 0").count() == 0


def test_licenses(spark, odd_docs, no_docs):
    mit = license_scan.MIT.replace("Permission", "PERMISSION").replace(",", " ;")
    rows = [(1, "Copyright (c) 2020 A. Body\n" + mit, "MIT", ["MIT"]),
            (2, "Some text.\nreleased under the M.I.T license", None, []),
            (3, "Some text.\n  Released under the MIT licence!\nMore.", None, ["MIT"]),
            (4, "Licensed under the Apache License, v2.0", "Apache-2.0", ["Apache-2.0"]), (5, None, None, [])]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r["doc_id"]: (r["whole_license"], r["licenses"]) for r in license_scan.scan(docs).collect()}
    assert got == {r[0]: r[2:] for r in rows}
    assert license_scan.scan(odd_docs).count() == 8 and license_scan.scan(no_docs).count() == 0


def _wrapped(text, width):
    """Each paragraph in lines of a width; without a width, the whole text in one line."""
    if not width:
        return " ".join(text.split())
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in re.split(r"\n\s*\n", text.strip()))


def test_licenses_in_any_line_wrap(spark):
    # The holders are made up.
    head = "Copyright (c) 2020 J. Doe\n\n"
    known = ("MIT", license_scan.MIT), ("ISC", license_scan.ISC)
    texts = [(name, _wrapped(head + text, width)) for name, text in known
             for width in [None, *range(40, 121, 4)]]
    texts.append((None, head + "No use on Sundays.\n" + license_scan.MIT))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["whole_license"] for r in license_scan.scan(docs).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}


def test_full_licenses(spark):
    texts = [(name, _wrapped(text, width)) for name, text in license_scan.full_licenses() for width in (None, 60, 100)]
    bsd = dict(license_scan.full_licenses())["BSD-3-Clause"]
    # A made-up holder.
    texts.append(("BSD-3-Clause", bsd.replace("THE REGENTS", "THE COPYRIGHT HOLDERS")
                  .replace("the University nor", "Example Ltd. nor")
                  .replace("The Regents of the University of California", "2020, J. Doe")))
    texts.append((None, bsd.replace("binary", "any")))
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["whole_license"] for r in license_scan.scan(docs).collect()}
    assert [(i, n, got[i]) for i, (n, _) in enumerate(texts) if got[i] != n] == []
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0",
            "CC0-1.0"} <= set(got.values())


def test_url_rules(spark):
    cases = {
        "http://Shop.Example.COM/en/1?x=/es/": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/2#a": ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"), "http://b.com": ("b.com", "", None, None),
        "http://telecom/x": ("telecom", "/x", None, None), "no scheme/com/": ("", "", None, None),
        "": ("", "", None, None), None: ("", "", None, None), "x://y://z/q": ("y:", "//z/q", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r[0]: tuple(r)[1:] for r in url_filter.ruled(pages).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge(pages).count() == len(cases) and url_filter.judge(pages.limit(0)).count() == 0


def _log_likelihood(text, learned):
    """Of a text by a character model of up to three characters of context, smoothed with the shorter contexts."""
    counts = Counter()
    for known in learned:
        marked = f"\x02{known}\x03"
        counts.update(marked[i:j] for i in range(len(marked)) for j in range(i, min(i + 4, len(marked)) + 1))

    def share(context, char):
        shorter = share(context[1:], char) if context else 1 / url_filter.ALPHABET
        return (counts[context + char] + url_filter.SMOOTHING * shorter) / (counts[context] + url_filter.SMOOTHING)

    marked = f"\x02{text}\x03"
    return sum(math.log(share(marked[max(0, i - 3):i], marked[i])) for i in range(len(marked)))


def test_url_scores_match_plain_python(spark):
    good, bad = ["a.com/abc", "b.com/abd", "abc", "ab", "ccc"], ["x.net/abz", "x.net"]
    learned = spark.createDataFrame([(u, 1, u in good) for u in good + bad], "url string, n long, accepted boolean")
    texts = ["abq", "x.net/abc", "", "ü~", "b.com/abcabd", "ab"]
    urls = spark.createDataFrame([(t,) for t in texts], "url string")
    got = {r["url"]: r["score"] for r in url_filter.score(urls, url_filter.train(learned)).collect()}
    for t in texts:
        expected = (_log_likelihood(t, good) - _log_likelihood(t, bad)) / (len(t) + 2)
        assert math.isclose(got[t], expected, abs_tol=1e-9), t


def test_url_models_tell_kinds_apart(spark):
    # Invented hosts: rules decide the .com ones, and the models must judge the rest.
    rng = random.Random(5)
    good, bad = ["garden", "library", "museum", "school"], ["casino", "pills", "bets", "jackpot"]
    host = lambda words, end: f"http://{rng.choice(words)}-{rng.choice(words)}{rng.randrange(99)}.{end}/a"
    urls = [host(good, "ok.com") for _ in range(200)] + [host(bad, "no.com") for _ in range(200)]
    unknown = [(host(good, "org"), "allow") for _ in range(60)] + [(host(bad, "org"), "block") for _ in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls + [u for u, _ in unknown])), "page_id long, url string")
    rules = [url_filter.Rule("allow", "ok.com", "/"), url_filter.Rule("block", "no.com", "/")]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge(pages, rules).collect()}
    right = sum(got[400 + i] == verdict for i, (_, verdict) in enumerate(unknown))
    assert right >= 0.9 * len(unknown)


def test_url_models_do_not_learn_the_rules(spark):
    # Invented hosts of one kind: nothing but the rules tells accepted from rejected ones.
    rng = random.Random(9)
    names = ["garden", "library", "museum", "school"]
    url = lambda end, folder: f"http://{rng.choice(names)}{rng.randrange(99)}.example.{end}/{folder}/{rng.randrange(9999)}"
    urls = [url("com", "de") for _ in range(400)] + [url("net", "es") for _ in range(400)]
    urls += [url(end, folder) for end in ("org", "net") for folder in ("en", "de") for _ in range(100)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [r["verdict"] for r in url_filter.judge(pages).filter("rule IS NULL").collect()]
    assert len(got) == 400 and got.count("block") <= 0.05 * len(got)
