"""Hard negatives by a vertical scan of vectors (BOND, de Vries et al., 2002).

For each anchor, the nearest rows of its own label are its positives. A hard negative
of a positive is a row of another label that scores nearly as high, but not higher.

Vectors are kept dimension by dimension. An anchor reads its largest dimensions first,
for they decide most of a score. What the dimensions still to come can add lies between
bounds, from the least and the greatest value that a block holds in each. Rows whose
score can no longer matter leave the candidate bitmap, and what remains after the last
dimension has exact scores.

Components are scaled and rounded down to whole numbers, so that scores are exact and
ties are real.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from postlens.llm.common import stored
from postlens.llm.vectors import blocks_of, dealt, matrix, usable

SCALE = 256
#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 5
#: A negative scores at least this share of its positive's score, in percent.
LEAST_PERCENT = 80
#: Dimensions read between two looks at the bitmap.
STEP = 8
#: Rows and anchors that one task holds at a time.
ROWS, ANCHORS = 8_192, 4_096


class Block(NamedTuple):
    """Vectors of a block, one array row for each dimension, and the range of each."""
    values: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors.astype(np.float64))


def _exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The quickest number type in which every inner product of two sets is exact."""
    peak = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return np.float32 if peak < 1 << 24 else np.float64 if peak < 1 << 53 else np.int64


def scan(block: Block, anchor: np.ndarray, bitmap: np.ndarray,
         open_rows: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the rows of ``bitmap`` that still matter after all dimensions.

    ``open_rows`` takes the least and the greatest score that each candidate can reach,
    and tells which candidates still matter.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort([anchor * block.least, anchor * block.most], axis=0)[:, order]
    to_come = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype), axis=1)
    rows = np.flatnonzero(bitmap)
    scores = np.zeros(len(rows), block.values.dtype)
    for first in range(0, len(order), STEP):
        dims, after = order[first:first + STEP], min(first + STEP, len(order))
        part = block.values[dims]
        scores += anchor[dims] @ (part if len(rows) == part.shape[1] else part.take(rows, axis=1))
        least, most = to_come[:, after]
        kept = open_rows(scores + least, scores + most)
        if not kept.all():
            rows, scores = rows[kept], scores[kept]
        if not len(rows):
            break
    return rows, scores


def among_best(k: int) -> Callable:
    """Candidates that can be among the ``k`` best."""
    def open_rows(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        if len(least) <= k:
            return np.ones(len(least), bool)
        return most >= np.partition(least, -k)[-k]
    return open_rows


def among_best_within(windows: Sequence[tuple[int, int]], k: int) -> Callable:
    """Candidates that can be among the ``k`` best of a window of scores (both ends count)."""
    bottom, top = min(low for low, _ in windows), max(high for _, high in windows)

    def open_rows(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        kept = (most >= bottom) & (least <= top)
        near = np.flatnonzero(kept)
        if len(near) <= k or most[0] - least[0] > top - bottom:
            return kept  # no row can be sure to lie in a window yet
        least, most, matters = least[near], most[near], np.zeros(len(near), bool)
        for low, high in windows:
            inside = (most >= low) & (least <= high)
            sure = least[inside & (least >= low) & (most <= high)]
            if len(sure) > k:
                inside &= most >= np.partition(sure, -k)[-k]
            matters |= inside
        kept[near] = matters
        return kept
    return open_rows


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _blocks(rows: pa.Table, anchors: pa.Table) -> tuple[Block, np.ndarray]:
    """A block of rows and a matrix of anchors, both in whole numbers of one exact type."""
    x, a = _whole(matrix(rows["vector"])), _whole(matrix(anchors["vector"]))
    kind = _exact_kind(x, a)
    values = np.ascontiguousarray(x.T.astype(kind))
    return Block(values, values.min(axis=1), values.max(axis=1)), a.astype(kind)


def _find_positives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of an anchor's own label in one block."""
    out: dict[str, list] = {"anchor_id": [], "other_id": [], "score": []}
    if len(rows) and len(anchors):
        block, vectors = _blocks(rows, anchors)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), vectors):
            found, scores = scan(block, vector, (labels == label) & (ids != anchor), among_best(POSITIVES))
            first = _best(scores, ids[found], POSITIVES)
            out["anchor_id"] += [anchor] * len(first)
            out["other_id"] += ids[found[first]].tolist()
            out["score"] += map(int, scores[first])
    return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))


def _find_negatives(rows: pa.Table, anchors: pa.Table) -> pa.Table:
    """The best rows of other labels in one block, for each positive of each anchor."""
    out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": [], "other_id": [], "score": []}
    if len(rows) and len(anchors):
        block, vectors = _blocks(rows, anchors)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        columns = (anchors[c].to_pylist() for c in ("id", "label", "positives"))
        for anchor, label, positives, vector in zip(*columns, vectors):
            windows = [(-(-LEAST_PERCENT * p["score"] // 100), p["score"]) for p in positives]
            found, scores = scan(block, vector, labels != label, among_best_within(windows, NEGATIVES))
            for p, (low, high) in zip(positives, windows):
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                first = inside[_best(scores[inside], ids[found[inside]], NEGATIVES)]
                out["anchor_id"] += [anchor] * len(first)
                out["positive_id"] += [p["id"]] * len(first)
                out["positive_score"] += [p["score"]] * len(first)
                out["other_id"] += ids[found[first]].tolist()
                out["score"] += map(int, scores[first])
    return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))


def _ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best ``k`` of what all blocks found for each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: str = "id % 100 = 0") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has id, label and vector; ``is_anchor`` is a condition on them. Rows with a
    null id or label, or a vector that is null, empty or not finite, take no part.
    Vectors of different lengths are never compared. Ids should be unique: of anchors
    with one id the smallest row counts, and other repeated rows each stand for
    themselves. Ties go to the smaller id. Scores must fit 64-bit integers.
    """
    rows = (rows.select(F.col("id").cast("long").alias("id"), "label", "vector")
            .filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector"))))
    anchors = stored(rows.filter(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                     .select("id", "row.*"), "anchors")
    row_blocks, anchor_blocks = blocks_of(rows.count(), ROWS), blocks_of(anchors.count(), ANCHORS)
    group = ["length", "block", "anchor_block"]

    def compared(anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        many = dealt(rows, F.col("id"), "block", row_blocks, "anchor_block", anchor_blocks)
        few = dealt(anchors, F.col("id"), "anchor_block", anchor_blocks, "block", row_blocks)
        many, few = (side.withColumn("length", F.size("vector")) for side in (many, few))
        return many.groupBy(*group).cogroup(few.groupBy(*group)).applyInArrow(find, schema)

    positives = _ranked(compared(anchors, _find_positives, "anchor_id long, other_id long, score long"),
                        ["anchor_id"], POSITIVES)
    positives = (positives.groupBy(F.col("anchor_id").alias("id"))
                 .agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")))
    led = stored(anchors.join(positives, "id"), "anchors-with-positives")
    negatives = compared(led, _find_negatives, "anchor_id long, positive_id long, positive_score long, "
                                               "other_id long, score long")
    return (_ranked(negatives, ["anchor_id", "positive_id"], NEGATIVES)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
