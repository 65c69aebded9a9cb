"""Benchmark decontamination by winnowing.

Every four neighbouring words get a hash, and a window of ten words keeps the
smallest of its seven. Equal windows keep equal hashes, so a span of ten or more
words that a document shares with a benchmark item always has a fingerprint in
common. Shared fingerprints are then extended to whole windows, whose words are
compared as text: a hash never decides alone.

Benchmark windows are broadcast in blocks of bounded size, so documents are never
shuffled, whatever their number; only hits are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from postlens.llm.common import ascii_lower, covered, joined_pairs, stored

WINDOW = 10
#: Benchmark windows that one broadcast may hold (about 100 bytes each).
BLOCK_WINDOWS = 1_000_000
#: Stands for a document itself among its fingerprints.
SELF = 0


def words(text: Column) -> Column:
    """Words of lower-cased text: runs of letters a-z, digits and non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _smaller(prints: Column, gap: int) -> Column:
    """Each entry or the one ``gap`` further on, whichever is smaller."""
    both = F.transform(prints, lambda p, i: F.least(p, F.get(prints, i + gap)))
    return F.slice(both, F.lit(1), F.greatest(F.size(prints) - gap, F.lit(0)))


def _fingerprints(df: DataFrame, length: int) -> DataFrame:
    """Add ``prints``: the fingerprint of the window of ``length`` words at each position."""
    if length == WINDOW:
        df = df.withColumn("prints", F.transform("words", lambda w: F.xxhash64(w)))
        df = df.withColumn("prints", joined_pairs(F.col("prints"), 1))
        df = df.withColumn("prints", joined_pairs(F.col("prints"), 2))
        for gap in (1, 2, 3):  # smallest of 2, 4 and 7 neighbours
            df = df.withColumn("prints", _smaller(F.col("prints"), gap))
        return df
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return df.withColumn("prints", F.when(F.size("words") >= length, F.transform(
        starts, lambda i: F.xxhash64(F.slice("words", i, length)))).otherwise(F.array().cast("array<bigint>")))


def _windows(prints: Column, length: int, at: Column) -> Column:
    return F.array_join(F.slice(prints, at + 1, F.lit(length)), " ")


def _hits(docs: DataFrame, windows: DataFrame, length: int, with_self: bool) -> DataFrame:
    """doc_id, n_words, start, length and items of every benchmark window in ``docs``.

    ``with_self`` adds one row without a start for each document, so that the
    documents without a hit need no second pass.
    """
    keys = windows.select("print").distinct()
    if with_self:
        keys = keys.union(windows.sparkSession.range(1).select(F.lit(SELF).cast("long").alias("print"))).distinct()
    found = _fingerprints(docs, length)
    own = F.array_distinct("prints")
    # Outer generators throughout: for an inner one Spark infers a filter on the array
    # and pushes it down, which would compute all steps that lead to the array again.
    found = (found.select("doc_id", "words", "prints", F.explode_outer(
                 F.concat(F.array(F.lit(SELF).cast("long")), own) if with_self else own).alias("print"))
             .join(F.broadcast(keys), "print"))
    at = F.filter(F.transform("prints", lambda p, i: F.when(p == F.col("print"), i)), lambda i: i.isNotNull())
    found = (found.select("doc_id", F.size("words").cast("long").alias("n_words"), "words",
                          F.explode_outer(at).alias("start"))
             .select("doc_id", "n_words", F.col("start").cast("long").alias("start"),
                     _windows(F.col("words"), length, F.col("start")).alias("window")))
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    return (found.join(F.broadcast(items), "window", "left" if with_self else "inner")
            .select("doc_id", "n_words", F.when(F.col("items").isNotNull(), F.struct(
                "start", F.lit(length).cast("long").alias("length"))).alias("span"), "items"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """doc_id, n_words, n_hit and items (sorted item ids as text) of every document.

    A window is ten consecutive words of a benchmark item, or the whole item if
    it has fewer; a document word inside any occurrence of a window is hit. Null
    and empty texts have no words and hit nothing. Rows with one doc_id are taken
    together, and other columns are ignored.
    """
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
             .filter(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    lengths = sorted({WINDOW} | {r[0] for r in items.select("length").distinct().collect()}, reverse=True)
    hits = []
    for length in lengths:
        windows = (_fingerprints(items.filter(F.col("length") == length), length)
                   .select("item_id", "words", F.posexplode_outer("prints").alias("start", "print"))
                   .filter(F.col("print").isNotNull())
                   .select("item_id", "print", _windows(F.col("words"), length, F.col("start")).alias("window")))
        windows = stored(windows, "benchmark-windows")
        blocks = max(1, -(-windows.count() // block_windows))
        hits += [_hits(texts, windows.filter(F.pmod("print", F.lit(blocks)) == b), length,
                       with_self=length == WINDOW and b == 0) for b in range(blocks)]
    return (reduce(DataFrame.union, hits).groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", covered(F.col("spans")).alias("n_hit"), "items"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with ``benchmark``, columns unchanged."""
    hit = stored(find_overlaps(docs, benchmark).filter(F.col("n_hit") > 0)
                 .select(F.col("doc_id").alias("hit_id")), "contaminated")
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
