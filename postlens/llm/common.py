"""Helpers that several training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from postlens.session import scratch_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where several later steps read one costly result: the table outlives
    the executors that made it, and its size is known to the next plan.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, df: DataFrame) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the quick built-in path."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fold of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def joined_pairs(prints: Column, gap: int) -> Column:
    """Prints of twice the length: each print hashed with the one ``gap`` further on.

    The last ``gap`` entries have no partner and are dropped.
    """
    both = F.transform(prints, lambda p, i: F.xxhash64(p, F.get(prints, i + gap)))
    return F.slice(both, F.lit(1), F.greatest(F.size(prints) - gap, F.lit(0)))


def covered(spans: Column) -> Column:
    """Positions covered by sorted (start, length) structs of an array, counted once."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        spans, start,
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0).cast("long"), s["start"] + s["length"] - F.greatest(a["end"], s["start"])))
            .alias("n")),
        lambda a: a["n"])
