"""When a word is trending: the hours in which it exceeds its usual share most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

EXACT = "decimal(38,0)"


def word_bursts(tokens: DataFrame) -> DataFrame:
    """word, burst_start, burst_end, occurrences and excess for every word of ``tokens`` (word, time).

    A word's usual share of an hour's n tokens is C * n / N: its own tokens and all
    tokens, over all hours. Its burst is the unbroken run of hours in which its tokens
    exceed that share most; ties go to the shortest run, then to the earliest.

    A best run starts and ends with hours that have the word, so only these are looked at:
    the share of all hours between two of them is the difference of two running totals.
    Each hour's best start is a running minimum, which makes one ordered pass for a word
    over at most as many rows as there are hours. Excesses are compared times N, in whole
    numbers.
    """
    counts = (tokens.filter(F.col("time").isNotNull())
              .groupBy("word", F.floor(F.unix_seconds("time") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("c")))
    # One row for each hour of the archive.
    hours = (counts.groupBy("hour").agg(F.sum("c").alias("n"))
             .withColumn("upto", F.sum("n").over(Window.orderBy("hour")))
             .withColumn("all", F.sum("n").over(Window.partitionBy())))
    own = Window.partitionBy("word")
    so_far = own.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def exact(n: Column) -> Column:
        return n.cast("decimal(19,0)")

    def excess(own_tokens: Column, all_tokens: Column) -> Column:
        return (exact(own_tokens) * exact(F.col("all")) - exact(F.col("total")) * exact(all_tokens)).cast(EXACT)

    rows = (counts.join(hours, "hour").withColumn("total", F.sum("c").over(own)).withColumn("own", F.sum("c").over(so_far))
            .withColumn("before", excess(F.col("own") - F.col("c"), F.col("upto") - F.col("n")))
            .withColumn("start", F.min(F.struct("before", (-F.col("hour")).alias("hour"), (F.col("own") - F.col("c")).alias("own")))
                        .over(so_far)))
    first = -F.col("start.hour")
    best = F.max(F.struct((excess(F.col("own"), F.col("upto")) - F.col("start.before")).alias("excess"),
                          (first - F.col("hour")).alias("shortest"), (-first).alias("earliest"),
                          (F.col("own") - F.col("start.own")).alias("occurrences"), "hour", "all"))
    return (rows.groupBy("word").agg(best.alias("b"))
            .select("word", F.timestamp_seconds(-F.col("b.earliest") * 3600).alias("burst_start"),
                    F.timestamp_seconds((F.col("b.hour") + 1) * 3600).alias("burst_end"), "b.occurrences",
                    (F.col("b.excess").cast("double") / F.col("b.all")).alias("excess")))
