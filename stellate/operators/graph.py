"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Each iteration is a join and a grouped aggregate over a per-node table
(labels or ranks), which is checkpointed into the session's shared checkpoint
folder after every iteration. That keeps the plan the same size every
iteration (each one reads the previous table more than once) and a lost
executor recomputes one iteration at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def component_labels(edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Label the ends of ``edges (a, b)`` with the smallest node of their component; returns ``(node, label)``.

    Alternates large-star and small-star steps: every node hangs its larger neighbours, then its smaller ones, under
    the smallest neighbour it knows. Chains halve each time, so the rounds grow with the logarithm of the longest
    chain, and a node with very many neighbours is a grouped minimum, never a list. Raises if the labels have not
    settled after ``max_iterations`` rounds. Edges with a null end and loops link nothing.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a <> b").filter("a is not null and b is not null").distinct().checkpoint())
    state = None
    for _ in range(max_iterations):
        lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        raised = (links.join(lowest, links.b == lowest.node, "left")
                  .select("a", F.coalesce("low", "b").alias("b")).distinct())
        lowest = raised.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        joined = raised.join(lowest, raised.a == lowest.node)
        links = (joined.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.a", "e.b").filter("a <> b").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)
        state = now
    raise RuntimeError(f"components have not settled after {max_iterations} rounds")


def connected_components(nodes: DataFrame, memberships: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``memberships`` has ``node`` and ``group``:
    nodes sharing a group are linked, and links chain. Each member is tied to
    the smallest member of its group, a grouped minimum, before the components
    are found.
    """
    first = memberships.groupBy("group").agg(F.min("node").alias("b"))
    edges = memberships.join(first, "group").select(F.col("node").alias("a"), "b")
    labels = component_labels(edges, max_iterations)
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("label", "node").alias("label")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iterations: int = 10000) -> DataFrame:
    """PageRank over a weighted directed graph ``(src, dst, weight)``; returns ``(node, rank)`` summing to 1.

    Dangling nodes spread their rank evenly over all nodes. Iterates until no
    rank changes by ``tol`` or more. The per-iteration dangling mass and the
    convergence test are one-row aggregates. The edges are kept while ranks are
    found, so whatever makes them runs once.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.persist(StorageLevel.MEMORY_AND_DISK)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_dangling")), "node", "left") \
        .select("node", F.coalesce("_dangling", F.lit(True)).alias("_dangling")).persist(StorageLevel.MEMORY_AND_DISK)
    n = nodes.count()
    if n == 0:
        edges.unpersist()
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "_dangling", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    for i in range(1, max_iterations + 1):
        dangling = ranks.filter("_dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dm"))
        contrib = (norm.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("_p")).alias("_c")))
        new = (ranks.select("node", "_dangling", F.col("rank").alias("_old"))
               .join(contrib, "node", "left")
               .withColumn("_k", F.lit(0)).join(F.broadcast(dangling.withColumn("_k", F.lit(0))), "_k")
               .select("node", "_dangling", "_old",
                       (F.lit(base) + F.lit(damping) * (F.coalesce("_c", F.lit(0.0)) + F.col("_dm") / n))
                       .alias("rank")))
        new = new.checkpoint()
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta is None or delta < tol:
            norm.unpersist()
            edges.unpersist()
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still changed by {delta} after {max_iterations} rounds")
