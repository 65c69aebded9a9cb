"""Size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    Used for lookup tables (vocabulary, gazetteer, key lists) whose size does
    not grow with the data. The count is one cheap action on the small side;
    above the bound the join falls back to a shuffle join chosen by Spark.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
