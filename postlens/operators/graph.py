"""The who-mentions-whom graph: edges, PageRank and connected components.

Iterative algorithms run as DataFrame joins and aggregations. Lineage is cut
every few iterations with ``checkpoint()`` into the shared checkpoint folder,
so plans stay small and a lost executor recomputes only from the last cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postlens.functions import text
from postlens.session import checkpoint_root, scratch_path


def mention_edges(posts: DataFrame) -> DataFrame:
    """source, target, mentions (occurrences), posts (distinct ids).

    Source is the lower-cased username of the author; targets are the
    mention tokens of the body without '@'. Self-mentions are kept.
    """
    src = F.lower(F.col("actor.preferred_username"))
    occ = (posts.filter(F.col("actor.preferred_username").isNotNull())
           .select(src.alias("source"), "id",
                   F.explode(text.mentions_in(F.col("body"))).alias("m"))
           .select("source", F.expr("substring(m, 2)").alias("target"), "id"))
    return (occ.groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("id").alias("posts")))


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_round: int = 10) -> DataFrame:
    """PageRank of an unweighted edge list (columns src, dst), ranks summing to 1.

    Rank held by nodes without out-edges is spread evenly over all nodes, like
    the random jump. With that choice the ranks are the normalised solution of
    x = damping * P^T x + 1, which needs no global sum inside an iteration, so
    ``steps_per_round`` iterations chain lazily into one job before each
    checkpoint. A zero-weight self row per node keeps every node in the sum by
    target, so no join with the node list is needed. The edge table is stored
    partitioned by source and each rank vector comes out of the sum partitioned
    by node, so a step costs one shuffle of partial sums. Stops when the
    normalised L1 change over a round is below ``tol``.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    weighted = (e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w"))
                .union(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"))))
    weighted = _cut(weighted.repartition("src"))
    n = weighted.filter(F.col("w") == 0.0).count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    x = _cut(weighted.filter(F.col("w") == 0.0).select(F.col("src").alias("node"), F.lit(1.0).alias("x")))
    change = float("inf")
    while change >= tol:  # each step shrinks the change by the damping factor
        prev = x
        for _ in range(steps_per_round):
            x = (weighted.join(x.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node"))
                 .agg((F.lit(1.0) + damping * F.sum(F.col("x") * F.col("w"))).alias("x")))
        x = _cut(x)
        change = (x.join(prev.withColumnRenamed("x", "x0"), "node")
                  .agg((F.sum(F.abs(F.col("x") - F.col("x0"))) / F.sum("x")).alias("d")).first()["d"])
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def _min_neighbour_join(pairs: DataFrame) -> DataFrame:
    """Each pair (a, b) with m = the smallest node among a and all its partners.

    The join key is wrapped in a struct so that Spark shuffles both sides anew:
    adaptive execution can then split the pairs of a hub over several tasks.
    """
    smallest = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    smallest = smallest.select(F.struct("a").alias("k"), "m")
    return pairs.withColumn("k", F.struct("a")).join(smallest, "k").select("a", "b", "m")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (_min_neighbour_join(both).filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    near = _min_neighbour_join(down)
    return (near.select("a", F.col("m").alias("b"))
            .union(near.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component = smallest node reachable from it (undirected edges src, dst).

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    set of links stops changing; every component is then a star around its
    smallest node. Links never grow in number and long chains halve, so even a
    path graph needs few rounds. Each round is written as Parquet in the shared
    checkpoint folder and read back, which cuts the plan and gives the next
    round true sizes. Nodes without a link to another node are left out.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "components")
        df.write.parquet(path)
        kept = spark.read.parquet(path)
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, state = stored(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
                          .filter(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while state[0]:
        links, after = stored(_small_star(_large_star(links)))
        if after == state:
            break
        state = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def spread_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """node, label and round: labels of ``seeds`` (node, label) spread over undirected edges (src, dst).

    Seeds that have an edge are round 0. In each later round every node without a label
    that has neighbours with one takes the label most frequent among them, ties to the
    smallest. Rounds go on until one gives no new label; nodes never reached are left out.

    A node gets its label one round after its first neighbour did, so all votes for it come
    from the frontier, the nodes of the round before. Each round is one join of the edges
    with the frontier and is written to the shared checkpoint folder.
    """
    spark = edges.sparkSession
    apart = edges.filter(F.col("src") != F.col("dst")).select("src", "dst")
    links = scratch_path(spark, "label-links")
    apart.union(apart.select("dst", "src")).distinct().write.parquet(links)
    links = spark.read.parquet(links)
    labels = scratch_path(spark, "labels")
    schema = f"node string, label {seeds.schema['label'].dataType.simpleString()}"

    def grown(found: DataFrame, number: int) -> DataFrame | None:
        """The labels of a round, stored; None if there are none."""
        path = f"{labels}/round={number}"
        found.write.parquet(path)
        frontier = spark.read.schema(schema).parquet(path)
        return None if frontier.isEmpty() else frontier

    number = 0
    frontier = grown(seeds.select("node", "label").join(links.select(F.col("src").alias("node")), "node", "left_semi"), 0)
    while frontier:
        number += 1
        known = spark.read.schema(f"{schema}, round int").parquet(labels).select(F.col("node").alias("dst"))
        votes = (links.join(frontier.withColumnRenamed("node", "src"), "src")
                 .groupBy("dst", "label").agg(F.count(F.lit(1)).alias("votes")).join(known, "dst", "left_anti"))
        frontier = grown(votes.groupBy(F.col("dst").alias("node"))
                         .agg(F.min(F.struct((-F.col("votes")).alias("votes"), "label"))["label"].alias("label")), number)
    return spark.read.schema(f"{schema}, round int").parquet(labels)
