"""Fill-in-the-middle examples, against plain Python over whole texts."""

import hashlib
import random
import re

import zstandard
from pyspark.sql import functions as F

from postlens.llm import fill_middle


def _expected(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    n = len(lines)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text or ""
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _text(rng, lines):
    return "".join("".join(rng.choices("ab é日😀\r\t", k=rng.randrange(30))) + rng.choice(["\n", "\n", "\n\n", " "])
                   for _ in range(lines))


def test_examples_match_plain_python(spark, odd_docs, monkeypatch):
    rng = random.Random(2)
    rows = [(i, _text(rng, rng.choice([1, 3, 50, 4000]))) for i in range(100, 180)]
    rows += [(200, "holds <S> itself\n"), (201, "\n"), (202, "no end of line"), (None, "no id\nat all\n"), (203, "a\n" * 9),
             (203, "a\n" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    got = fill_middle.transform(docs.withColumn("frames", F.lit(1))).collect()
    reader = zstandard.ZstdDecompressor()
    found = sorted(((r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"],
                     reader.stream_reader(bytes(r["output"]), read_across_frames=True).read().decode()) for r in got),
                   key=repr)
    expected = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert found == sorted(((i, *_expected(i, t)) for i, t in expected), key=repr)
    back = sorted((r["doc_id"] or -1, fill_middle.restored(r["output"], r["form"]).decode()) for r in got)
    assert back == sorted((i or -1, t or "") for i, t in expected)


def test_cuts_open_one_frame_only(monkeypatch):
    text = "".join(f"line {i}\n" for i in range(5000))
    frames = fill_middle.frames_of(text, 1000)
    opened = []

    class Reader:
        def decompress(self, data):
            opened.append(data)
            return zstandard.ZstdDecompressor().decompress(data)

    monkeypatch.setattr(fill_middle, "_unpack", Reader())
    before, after = fill_middle.split(frames, 2345)
    assert len(opened) == 1 and len(frames) > 20
    assert before[-1].lines == 2345 and after[-1].lines == 5000
    assert before[-1].chars == text.index("line 2345\n")


def test_digests_and_empty_table(spark, no_docs):
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, None)], "doc_id long, text string")
    made = fill_middle.transform(docs).select(
        "doc_id", fill_middle.output_digest("output").alias("o"),
        fill_middle.restored_digest(F.col("output"), F.col("form")).alias("r"))
    for r in made.collect():
        text = {1: "a\nb\nc", 2: ""}[r["doc_id"]]
        assert r["r"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["o"] == hashlib.sha256(_expected(r["doc_id"], text)[-1].encode()).hexdigest()
    assert fill_middle.transform(no_docs).count() == 0
