"""Near-duplicate documents by Order MinHash, verified by alignment.

A text is its sequence of five-word shingles, each labelled with how often it has
occurred before. A sketch takes the smallest three of them under one hash function
and keeps their order in the text, so two texts share it if they agree in content
and in order (Marçais et al., 2019). Texts that share one of the sketches are
candidates and are aligned word by word within a band. Words are the measure of an
edit: one changed word costs one word, while it would cost five shingles.

Exact copies collapse into one text before anything else. In a bucket of texts with
one sketch, every text is compared with a few leaders instead of with all others:
the texts whose sketches most other texts share, which are those nearest to the
common original. What they leave open, pairs of texts still in different classes, is
then settled by bitmaps of the texts' words: two bitmaps that differ in too many
bits prove that a pair is not similar, and only the others are aligned. Texts outside
a bucket's main class are held against the whole bucket this way, block by block, so
no task holds a whole bucket and no pair is written before it has passed.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from postlens.llm.common import stored
from postlens.llm.tokenizers import WordCache
from postlens.operators.graph import connected_components

SHINGLE = 5
SKETCHES = 16
KEPT = 3
LEADERS = 8
SIMILARITY = 0.8
#: Word codes that a task remembers; a new one costs little.
WORDS = 100_000
#: Bits of a text's bitmap.
BITS = 2048
#: Texts of one bucket that a task compares with as many others at a time.
BLOCK = 4096
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


@functools.cache
def _codes() -> WordCache:
    return WordCache(lambda w: int.from_bytes(hashlib.blake2b(w.encode("utf-8", "replace"), digest_size=8).digest()), WORDS)


def _without_codes_left(rows: Callable) -> Callable:
    """Frees the word codes when a task ends: its worker process lives on for other stages."""
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        try:
            yield from rows(batches)
        finally:
            _codes.cache_clear()
    return task


def word_codes(text: str | None) -> np.ndarray:
    """A hash for each word of a text, letter case aside."""
    words = (text or "").lower().split()
    return np.fromiter(map(_codes().__getitem__, words), np.uint64, len(words))


def shingles(codes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the occurrence-labelled runs of ``size`` words of a text, in order; all differ.

    A text of fewer words is one shingle, one without words has none.
    """
    if not len(codes):
        return codes
    n = max(1, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(codes))):
        out = _mixed(out + codes[i:i + n])
    order = np.argsort(out, kind="stable")
    again = np.flatnonzero(out[order][1:] == out[order][:-1]) + 1
    if len(again):
        first = np.arange(n)
        first[again] = 0
        nth = (np.arange(n) - np.maximum.accumulate(first))[again].astype(np.uint64)
        # First occurrences keep their hash, which a text without the repeat has too.
        out[order[again]] = _mixed(out[order[again]] + nth * _MIX)
    return out


class Text(NamedTuple):
    """Word codes of a text in order, and the same told apart by occurrence."""
    codes: np.ndarray
    labelled: np.ndarray

    @classmethod
    def of(cls, text: str | None) -> Text:
        codes = word_codes(text)
        return cls(codes, shingles(codes, 1))


def sketches(labelled: np.ndarray) -> list[int]:
    """One number for each sketch of a text; none for a text without words."""
    n = len(labelled)
    if not n:
        return []
    kept = min(KEPT, n)
    ranks = _mixed(labelled[:, None] ^ _SEEDS)
    rows = np.argpartition(ranks, kept - 1, axis=0)[:kept] if n > kept else np.tile(np.arange(n)[:, None], SKETCHES)
    chosen = labelled[np.sort(rows, axis=0)]
    key = _SEEDS.copy()
    for row in chosen:
        key = _mixed(key + row)
    return key.view(np.int64).tolist()


def bitmap(labelled: np.ndarray) -> bytes:
    """One bit for each labelled word, by its hash; several may share one."""
    bits = np.zeros(BITS, bool)
    bits[labelled % np.uint64(BITS)] = True
    return np.packbits(bits).tobytes()


def _matched(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose places lie at most ``band`` apart.

    One bit stands for each word of ``a``; a word of ``b`` updates all of them at once
    (Hyyrö, 2004).
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    everything, wide = (1 << len(a)) - 1, (1 << 2 * band + 1) - 1
    free = everything
    for j, word in enumerate(b.tolist()):
        if word in places and (hit := free & places[word] & (wide << j >> band)):
            free = (free + hit | free - hit) & everything
    return len(a) - free.bit_count()


def similarity(a: Text, b: Text) -> float:
    """Words that a banded alignment of both texts matches, as a share of all of them.

    Words further apart than the texts may differ cannot be in an alignment that is
    similar enough. Texts with too few words in common are not aligned.
    """
    total = len(a.codes) + len(b.codes)
    common = len(np.intersect1d(a.labelled, b.labelled, assume_unique=True))
    if not total or common < SIMILARITY * (total - common):
        return common / (total - common) if total else 1.0
    # Equal beginnings and ends are part of a best alignment.
    a, b = a.codes, b.codes
    n = min(len(a), len(b))
    first = next(iter(np.flatnonzero(a[:n] != b[:n])), n)
    n -= first
    last = next(iter(np.flatnonzero(a[::-1][:n] != b[::-1][:n])), n)
    band = int(total * (1 - SIMILARITY) / (1 + SIMILARITY)) + 1
    matched = int(first + last) + _matched(a[first:len(a) - last], b[first:len(b) - last], band)
    return matched / (total - matched)


def _sketched(docs: DataFrame) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()

    @_without_codes_left
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").lower() for t in batch["text"]]
            digests = [hashlib.blake2b(" ".join(t.split()).encode("utf-8", "replace"), digest_size=16).digest()
                       for t in texts]
            found = [Text.of(t) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": pd.Series(digests, dtype=object),
                                "keys": pd.Series([sketches(shingles(t.codes)) for t in found], dtype=object),
                                "n": np.array([len(t.codes) for t in found], np.int64),
                                "bits": pd.Series([bitmap(t.labelled) for t in found], dtype=object)})

    return docs.select("doc_id", "text").mapInPandas(
        rows, f"doc_id {kind}, digest binary, keys array<long>, n long, bits binary")


def _buckets(texts: DataFrame) -> DataFrame:
    """key, id and size: the texts of every sketch that at least two texts have."""
    keyed = texts.select("id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return stored(keyed.join(shared, "key"), "sketch-buckets")


def _led(members: DataFrame, leaders: int) -> DataFrame:
    """Pairs (a, b) of texts with a common sketch: each text with the leaders of its buckets."""
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    leading = (members.join(central, "id").withColumn("rank", rank).filter(F.col("rank") <= leaders)
               .select(F.struct("key").alias("bucket"), F.col("id").alias("leader")))
    return (members.select(F.struct("key").alias("bucket"), "id").join(leading, "bucket")
            .filter(F.col("id") != F.col("leader"))
            .select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct())


def _left_open(members: DataFrame, texts: DataFrame, edges: DataFrame, leaders: int) -> DataFrame:
    """Pairs (a, b) with a common sketch that ``edges`` do not connect and bitmaps do not rule out.

    Texts that are similar enough differ in at most a ninth of their words taken
    together, and each differing bit stands for at least one of these. A pair counts in
    the first bucket it shares only: if that is a small one, its leaders have settled it.
    """
    found = connected_components(edges).withColumnRenamed("node", "id")
    large = (members.filter(F.col("size") > leaders + 1).join(found, "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    main = (large.groupBy("key", "component").agg(F.count(F.lit(1)).alias("of_main")).groupBy("key")
            .agg(F.max(F.struct("of_main", "component")).alias("main")))
    rows = (large.join(main, "key").filter(F.col("size") > F.col("main.of_main"))
            .join(texts.select("id", "n", "bits", "keys"), "id")
            .withColumn("open", F.col("component") != F.col("main.component"))
            .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
            .withColumn("open_blocks", F.ceil((F.col("size") - F.col("main.of_main")) / BLOCK)))
    rows = stored(rows, "open-buckets")

    def dealt(side: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        """Each text in one block of its own side, repeated for each block of the other."""
        return side.select("key", "id", "component", "open", "n", "bits", "keys",
                           F.pmod(F.xxhash64("id"), F.col(own_blocks)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1)).alias(other))

    everything = dealt(rows, "block", "blocks", "open_block", "open_blocks")
    unsettled = dealt(rows.filter("open"), "open_block", "open_blocks", "block", "blocks")

    def compare(few: pd.DataFrame, many: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(few) and len(many):
            key, many_bits = few["key"].iloc[0], np.frombuffer(b"".join(many["bits"]), np.uint64).reshape(len(many), -1)
            ids, sizes, components, both_open = (many[c].to_numpy() for c in ("id", "n", "component", "open"))
            many_keys = np.stack(many["keys"])
            for a in few.itertuples():
                apart = np.bitwise_count(many_bits ^ np.frombuffer(a.bits, np.uint64)).sum(axis=1, dtype=np.int64)
                near = np.flatnonzero((apart * (1 + SIMILARITY) <= (sizes + a.n) * (1 - SIMILARITY) + 1e-6)
                                      & (components != a.component) & (~both_open | (ids < a.id)))
                shared = np.where(many_keys[near] == a.keys, many_keys[near], np.iinfo(np.int64).max)
                out += [(max(a.id, b), min(a.id, b)) for b in ids[near[shared.min(axis=1) == key]].tolist()]
        return pd.DataFrame(out, columns=["a", "b"])

    kind = texts.schema["id"].dataType.simpleString()
    blocks = ["key", "open_block", "block"]
    return (unsettled.groupBy(*blocks).cogroup(everything.groupBy(*blocks))
            .applyInPandas(compare, f"a {kind}, b {kind}").distinct())


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough, as edges src and dst."""
    # Stored, so that its size is known before Spark decides whether to shuffle all texts.
    needed = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-ids")
    texts = stored(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "candidate-texts")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))

    @_without_codes_left
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        recent = functools.lru_cache(maxsize=64)(Text.of)
        for batch in batches:
            same = [similarity(recent(x), recent(y)) >= SIMILARITY for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[same, ["a", "b"]]

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (both.select("a", "b", "text_a", "text_b").mapInPandas(rows, f"a {kind}, b {kind}")
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def classes(docs: DataFrame, leaders: int = LEADERS) -> DataFrame:
    """doc_id and class_id of every document: the smallest id among its near duplicates.

    Two texts are near duplicates if at least 0.8 of their words match in order,
    ignoring letter case and white space; classes are what such pairs
    connect. A pair is seen if it shares a sketch: almost surely if 0.8 of its shingles
    match, and in most cases between that and 0.8 of its words. Texts without words, null ones included, are copies of each other.
    Ids must be unique; rows without one are left out. Other columns are ignored.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    sketched = stored(_sketched(docs), "sketches")
    texts = stored(sketched.groupBy("digest").agg(
        F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in ("keys", "n", "bits")]), "distinct-texts")
    members = _buckets(texts)
    led = stored(_verified(stored(_led(members, leaders), "led-pairs"), docs), "led-links")
    left = stored(_left_open(members, texts, led, leaders), "open-pairs")
    links = stored(led.union(_verified(left, docs)), "near-duplicates")
    found = connected_components(links)
    named = stored(texts.join(found.withColumnRenamed("node", "id"), "id", "left")
                   .select("digest", F.coalesce("component", "id").alias("class_id")), "classes")
    return sketched.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; columns unchanged.

    Rows without an id stay.
    """
    extra = classes(docs).filter(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return docs.join(stored(extra, "copies"), "doc_id", "left_anti").select(docs.columns)
