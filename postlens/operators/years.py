"""Year mentions (1500-1999) with surrounding context."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.functions import text

YEAR_SCHEMA = "prefix string, year string, suffix string"


def year_mentions(df: DataFrame, column: str = "body", padding: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per year mention: prefix, year, suffix (plus ``keep`` columns).

    Matches never overlap and each consumes one delimiter on both sides, so
    '1984 1985' yields only 1984 while '1984, 1985' yields both.
    """
    return (df.filter(F.col(column).isNotNull())
            .select(*keep, F.explode(text.year_matches(F.col(column), padding)).alias("m"))
            .select(*keep, "m.prefix", "m.year", "m.suffix"))
