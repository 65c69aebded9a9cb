"""Approximate nearest neighbours by a hierarchical k-means tree, best bin first.

A tree of centroids is fitted on a bounded sample, and every row goes to the leaf whose
centroids are nearest on the way down. A query walks the tree through a priority queue:
it always opens the node whose centroid scores best, so leaves come out in the order in
which they promise good neighbours.

How many leaves a query visits is calibrated: for some queries the true neighbours are
found among all rows, and the visit widens leaf by leaf until it reaches the recall asked
for. Where vectors have no clusters that is most of the leaves; recall is kept, not speed.

Nearness is the inner product. Leaves lie in cells of bounded size, so a crowded leaf is
shared out over several cells; each cell scores its queries against its rows at once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from postlens.llm.common import stored
from postlens.llm.vectors import blocks_of, matrix, usable

#: Rows that the tree is fitted on, and queries that visits are calibrated on, at most.
SAMPLE_ROWS, SAMPLE_QUERIES = 10_000, 200
#: Children of a node, and sample rows in a leaf at most.
BRANCHES, LEAF_ROWS = 8, 250
#: Share of true neighbours that the calibrated visit must reach.
RECALL = 0.95
#: Rows and queries that one task holds at a time, and queries scored at once.
ROWS, QUERIES, BATCH = 8_192, 20_000, 256


def _split(x: np.ndarray, branches: int, rng: np.random.Generator) -> np.ndarray:
    """The k-means cluster of each row."""
    centres = x[rng.choice(len(x), branches, replace=False)]
    for _ in range(10):
        nearest = (x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.stack([x[nearest == b].mean(axis=0) if (nearest == b).any() else c for b, c in enumerate(centres)])
    return nearest


class Tree(NamedTuple):
    """Centroids of all nodes, and the children of each; leaves have none and a number."""
    centroids: np.ndarray
    children: list[list[int]]
    leaf: list[int]
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray) -> Tree:
        rng, centroids, children, leaf, leaves = np.random.default_rng(7), [], [], [], 0
        waiting = [(sample.astype(np.float64), -1)]
        while waiting:
            x, parent = waiting.pop()
            node = len(centroids)
            centroids.append(x.mean(axis=0))
            children.append([])
            if parent >= 0:
                children[parent].append(node)
            groups = _split(x, BRANCHES, rng) if len(x) > LEAF_ROWS else np.zeros(len(x))
            parts = [x[groups == g] for g in np.unique(groups)]
            if len(parts) > 1:
                waiting += [(part, node) for part in parts]
                leaf.append(-1)
            else:  # few rows, or copies of one
                leaf.append(leaves)
                leaves += 1
        return cls(np.array(centroids), children, leaf, leaves)

    def place(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest centroid on every level."""
        out, waiting = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        while waiting:
            node, rows = waiting.pop()
            below = self.children[node]
            if below:
                centres = self.centroids[below]
                nearest = (x[rows] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
                waiting += [(child, rows[nearest == b]) for b, child in enumerate(below)]
            else:
                out[rows] = self.leaf[node]
        return out

    def visits(self, queries: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` leaves of each query, best bin first."""
        out = np.zeros((len(queries), min(n, self.leaves)), np.int32)
        for row, scores in zip(out, (-queries @ self.centroids.T).tolist()):
            queue, found = [(scores[0], 0)], 0
            while found < len(row):
                _, node = heapq.heappop(queue)
                if self.leaf[node] >= 0:
                    row[found] = self.leaf[node]
                    found += 1
                for child in self.children[node]:
                    heapq.heappush(queue, (scores[child], child))
        return out


def _best(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int,
          seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the query, place of the row and score of the ``k`` best rows of each query.

    Rows must be in order of their ids. ``seen`` tells which rows a query may see. A
    query never finds rows with its own id.
    """
    scores = queries @ x.T
    scores[query_ids[:, None] == ids] = -np.inf
    if seen is not None:
        scores[~seen] = -np.inf
    limit = np.partition(scores, -k, axis=1)[:, [-k]] if len(ids) > k else np.full((len(queries), 1), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(limit), limit, 0)))
    q, r = np.nonzero((scores >= limit - slack) & (scores > -np.inf))
    # Summed row by row, so that equal vectors have equal scores wherever they stand.
    exact = (queries[q] * x[r]).sum(axis=1)
    order = np.lexsort((r, -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[first], r[first], exact[first]


def _in_order(table: pa.Table, k: int) -> pa.Table:
    """Rows by id, without those that ``k`` + 1 equal vectors with smaller ids always beat."""
    table = table.sort_by("id")
    values = matrix(table["vector"])
    same = pd.Series(np.ascontiguousarray(values).view(f"V{values.shape[1] * values.itemsize}").ravel().tolist())
    return table.filter(pa.array(same.groupby(same, sort=False).cumcount() <= k))


def _sample(rows: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the ``n`` rows whose ids hash lowest."""
    found = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(n).toArrow()
    return found["id"].to_numpy(), matrix(found["vector"]).astype(np.float64)


def _calibrated(tree: Tree, placed: DataFrame, queries: DataFrame, k: int) -> int:
    """How many leaves must be visited to reach the recall asked for."""
    ids, vectors = _sample(queries, SAMPLE_QUERIES)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                table = _in_order(pa.Table.from_batches([batch]), k)
                q, r, score = _best(vectors, ids, matrix(table["vector"]).astype(np.float64), table["id"].to_numpy(), k)
                yield pa.RecordBatch.from_pydict({"query": pa.array(q, pa.int64()), "id": table["id"].to_numpy()[r],
                                                  "leaf": table["leaf"].to_numpy()[r], "score": score})

    found = placed.select("id", "leaf", "vector").mapInArrow(exact, "query long, id long, leaf int, score double")
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = found.withColumn("rank", best).filter(F.col("rank") <= k).select("query", "leaf").toPandas()
    order = tree.visits(vectors, tree.leaves)
    reached = (order[true["query"]] == true["leaf"].to_numpy()[:, None]).argmax(axis=1)
    visited = 1
    while len(reached) and (reached < visited).mean() < RECALL:
        visited += 1
    return visited


def search(rows: DataFrame, is_query: str = "id % 20 = 0", k: int = 20) -> DataFrame:
    """query_id, rank, id and score of the ``k`` nearest rows found for each query.

    ``rows`` has id and vector; ``is_query`` is a condition on them. Rows with a null id,
    or a vector that is null, empty, zero or not finite, take no part, nor do vectors of
    another length than most of the sample have. Ties go to the smaller id. A query never
    finds its own id. Ids should be unique: of queries with one id the smallest row
    counts, and other repeated rows each stand for themselves.
    """
    rows = (rows.select(F.col("id").cast("long").alias("id"), "vector")
            .filter(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    lengths = (rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).groupBy(F.size("vector").alias("n")).count()
               .orderBy(F.desc("count"), "n").limit(1).collect())
    result = "query_id long, rank int, id long, score double"
    if not lengths:
        return rows.sparkSession.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == lengths[0]["n"])
    tree = Tree.fit(_sample(rows, SAMPLE_ROWS)[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.place(matrix(pa.chunked_array([batch["vector"]])).astype(np.float64))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "leaf": leaf, "vector": batch["vector"]})

    kind = rows.schema["vector"].dataType.simpleString()
    placed = stored(rows.mapInArrow(place, f"id long, leaf int, vector {kind}"), "placed-vectors")
    queries = placed.filter(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    visited = _calibrated(tree, placed, queries, k)

    # Cells are runs of small leaves, or shares of a large one. One row for each leaf.
    cells, shares = np.zeros(tree.leaves, np.int32), np.ones(tree.leaves, np.int32)
    cell = held = 0
    for leaf, n in sorted(map(tuple, placed.groupBy("leaf").count().collect())):
        if held and held + n > ROWS:
            cell, held = cell + 1, 0
        cells[leaf], shares[leaf], held = cell, blocks_of(n, ROWS), held + n
        cell += int(shares[leaf]) - 1
    parts = blocks_of(queries.count(), QUERIES)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            leaves = tree.visits(matrix(pa.chunked_array([batch["vector"]])).astype(np.float64), visited)
            for share in range(int(shares.max())):
                q, at = np.nonzero(share < shares[leaves])
                to = pd.DataFrame({"q": q, "cell": cells[leaves[q, at]] + share, "leaf": leaves[q, at]})
                to = to.groupby(["q", "cell"], as_index=False)["leaf"].agg(list)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["id"].take(pa.array(to["q"])), "cell": pa.array(to["cell"], pa.int32()),
                    "leaves": pa.array(to["leaf"], pa.list_(pa.int32())),
                    "vector": batch["vector"].take(pa.array(to["q"]))})

    def find(some: pa.Table, asked: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})]
        if len(some) and len(asked):
            some = _in_order(some, k)
            x, ids, leaf = matrix(some["vector"]).astype(np.float64), some["id"].to_numpy(), some["leaf"].to_numpy()
            for first in range(0, len(asked), BATCH):
                part = asked.slice(first, BATCH)
                seen = np.zeros((len(part), tree.leaves), bool)
                for row, leaves in zip(seen, part["leaves"].to_pylist()):
                    row[leaves] = True
                query_ids = part["id"].to_numpy()
                q, r, score = _best(matrix(part["vector"]).astype(np.float64), query_ids, x, ids, k, seen[:, leaf])
                out.append(pa.table({"query_id": query_ids[q], "id": ids[r], "score": score}))
        return pa.concat_tables(out)

    at = F.array(*map(F.lit, cells.tolist()))[F.col("leaf")]
    among = F.array(*map(F.lit, shares.tolist()))[F.col("leaf")]
    held_rows = (placed.withColumn("cell", (at + F.pmod(F.xxhash64("id"), among)).cast("int"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asked = (queries.mapInArrow(route, f"id long, cell int, leaves array<int>, vector {kind}")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    found = (held_rows.groupBy("cell", "part").cogroup(asked.groupBy("cell", "part"))
             .applyInArrow(find, "query_id long, id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
