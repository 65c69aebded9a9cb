"""Counts, histograms and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.functions import text


def count_rows(df: DataFrame) -> DataFrame:
    """One row, ``count`` = number of rows."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_by_key(df: DataFrame, key: str = "key") -> DataFrame:
    """key, count of rows per key (partial counts before the shuffle)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def with_repeated(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` with a column ``name``: whether more than one row has its ``key``.

    Each task of the join holds only the repeated keys of its part. They are wrapped
    in a struct so that Spark shuffles both sides anew: only then does it split the
    part of a hot key.
    """
    several = (count_by_key(df, key).filter(F.col("count") > 1)
               .select(F.struct(key).alias("repeated_key"), F.lit(True).alias(name)).hint("shuffle_hash"))
    return (df.join(several, F.struct(df[key]) == F.col("repeated_key"), "left")
            .select(*df.columns, F.col(name).isNotNull().alias(name)))


def top_keys(df: DataFrame, n: int = 100, key: str = "key") -> DataFrame:
    """The ``n`` keys with the most rows, by count descending then key.

    Planned as a partial aggregate, one shuffle, and a top-k that keeps only
    ``n`` rows per task (TakeOrderedAndProject), never a full sort.
    """
    return top_n(count_by_key(df, key), n, "count", key)


def top_n(df: DataFrame, n: int, value: str, tie: str) -> DataFrame:
    """The ``n`` rows with the highest ``value``, ties by ``tie`` ascending."""
    return df.orderBy(F.desc(value), F.asc(tie)).limit(n)


def length_histogram(df: DataFrame, column: str = "body") -> DataFrame:
    """text_len (code points), count; NULL text gives no row. Sorted by length."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(text.code_points(F.col(column)).alias("text_len"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("text_len"))


def length_stats(df: DataFrame, group: str, column: str = "body") -> DataFrame:
    """posts, mean/min/max length in code points per group, non-NULL text only."""
    n = text.code_points(F.col(column))
    return (df.filter(F.col(column).isNotNull())
            .groupBy(group)
            .agg(F.count(F.lit(1)).alias("posts"), F.avg(n).alias("mean_len"),
                 F.min(n).alias("min_len"), F.max(n).alias("max_len")))
