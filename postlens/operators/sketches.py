"""Approximate summaries with bounded error.

Spark's HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) and frequent-items (``approx_top_k``) sketches are built per partition and merged, so they
need no shuffle of the raw values and their memory does not grow with data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 5% bound
# holds with a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most 1/10000 of n.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch for each item that can be frequent enough.
COUNTERS = 40


def approx_distinct_by(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    return df.groupBy(group).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(out))


def approx_quantiles(values: DataFrame, column: str, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """One row per probability q with an approximate q-quantile of ``column``."""
    qs = list(probabilities)
    est = values.agg(F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("p")) \
              .select(F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"))


def heavy_hitters(items: DataFrame, column: str, support: float = 0.001) -> DataFrame:
    """Items making up at least ``support`` of all occurrences, with estimated counts.

    One pass: every task keeps a frequent-items sketch with a fixed number of counters,
    and the sketches are merged. With ``COUNTERS`` of them for each item that can reach
    ``support``, estimates are off by less than a tenth of ``support``. Items from three
    quarters of ``support`` on are reported, so none that reaches it is missed and none
    below half of it appears.
    """
    counters = min(1_000_000, math.ceil(COUNTERS / support))
    top = F.expr(f"approx_top_k(`{column}`, {math.ceil(2 / support)}, {counters})")
    found = items.filter(F.col(column).isNotNull()).agg(F.count(column).alias("n"), top.alias("top"))
    return (found.select("n", F.inline("top"))
            .filter(F.col("count") >= 0.75 * support * F.col("n"))
            .select(F.col("item").alias(column), F.col("count").alias("estimate")))
