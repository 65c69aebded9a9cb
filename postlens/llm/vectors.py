"""Helpers for operators that hold a set of query vectors against all vectors of a table."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as an array with a row for each."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocks_of(rows: int, size: int) -> int:
    """How many blocks of about ``size`` rows a table needs; at least one."""
    return max(1, math.ceil(rows / size))


def dealt(side: DataFrame, by: Column, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
    """Each row in one of its side's ``blocks``, repeated for each block of the other side.

    Two sides dealt this way meet in groups of (``own``, ``other``): each pair of rows
    in exactly one group, and no group with more than a block of either side.
    """
    placed = side.withColumn(own, F.pmod(F.xxhash64(by), F.lit(blocks)).cast("int"))
    return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
