"""Graph algorithms written as iterated joins and aggregations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.session import checkpointed


def links_through(memberships: DataFrame, node: str, via: str) -> DataFrame:
    """Links (a, b) that connect all nodes sharing a ``via`` value.

    Every node is linked to the smallest node of each ``via`` value it has,
    so a value shared by k nodes gives k links, not one for every pair. A
    node alone with its value is linked to itself.
    """
    first = memberships.groupBy(via).agg(F.min(node).alias("b"))
    return memberships.join(first, via).select(F.col(node).alias("a"), "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest node.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then every node hands its smaller
    neighbours to the smallest of them. Distances shrink by a constant
    factor each time, so a chain of n nodes takes about log n rounds. All
    grouping is by minimum, which combines on the map side, so a node with
    very many neighbours does not gather them in one task.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    alone, pairs = links.where(F.col("a") == F.col("b")), links.where(F.col("a") != F.col("b"))
    size = pairs.count()
    while size:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (pairs.select(F.col("a").alias("up"), F.col("b").alias("a")).join(nearest, "a")
                 .select(F.col("up").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        new = checkpointed(small.where(F.col("a") != F.col("b"))
                           .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        new_size = new.count()
        settled = new_size == size and new.join(pairs, ["a", "b"], "left_anti").isEmpty()
        pairs, size = new, new_size
        if settled:
            break
    found = pairs.unionByName(pairs.select(F.col("b").alias("a"), "b")).unionByName(alone)
    return found.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")


def _spread_least(labels: DataFrame, edges: DataFrame, steps_per_job: int = 3) -> DataFrame:
    """(node, label) with the least label that reaches each node along ``edges`` (src, dst)."""
    settled = False
    while not settled:
        labels = labels.withColumn("was", F.col("label"))
        for _ in range(steps_per_job):
            passed = edges.join(labels.select(F.col("node").alias("src"), "label"), "src").select(F.col("dst").alias("node"), "label")
            labels = (labels.unionByName(passed, allowMissingColumns=True).groupBy("node")
                      .agg(F.min("label").alias("label"), F.max("was").alias("was")))
        labels = checkpointed(labels)
        settled = labels.where(F.col("label") != F.col("was")).isEmpty()
        labels = labels.drop("was")
    return labels


def strongly_connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component): nodes that reach one another along ``edges`` (src, dst) share their smallest node.

    Each node learns the smallest node that reaches it. Those that reach that
    node in turn are its component. The others go on without them, and
    without edges between nodes with different labels, since no component
    crosses these. Every round settles at least the smallest node left of each part.
    """
    nodes = checkpointed(nodes.select("node").distinct())
    edges = checkpointed(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    found = None
    while not nodes.isEmpty():
        labels = _spread_least(nodes.withColumn("label", F.col("node")), edges)
        of = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label"))
        edges = checkpointed(edges.join(of("src"), "src").join(of("dst"), "dst")
                             .where(F.col("src_label") == F.col("dst_label")).select("src", "dst"))
        # Backwards, the root's own label is the only one that counts; the rest stay behind it.
        back = _spread_least(labels.select("node", F.struct((F.col("node") != F.col("label")).alias("other"), "label").alias("label")),
                             edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        done = back.where(~F.col("label.other")).select("node", F.col("label.label").alias("component"))
        found = done if found is None else found.unionByName(done)
        nodes = checkpointed(back.where(F.col("label.other")).select("node"))
        edges = checkpointed(edges.join(nodes.withColumnRenamed("node", "src"), "src")
                             .join(nodes.withColumnRenamed("node", "dst"), "dst").select("src", "dst"))
    return nodes.withColumn("component", F.col("node")) if found is None else found


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 1e-10, steps_per_job: int = 8) -> DataFrame:
    """PageRank (node, score) over weighted edges (src, dst, weight) and a node list (node).

    Scores sum to 1. A node without out-edges spreads its score evenly, and
    so does the random jump; both only add the same amount to every node, so
    the scores are proportional to the solution of y = 1 + damping * inflow(y),
    which each step approaches from the one before. The error shrinks by
    ``damping`` a step, which gives the number of steps for an accuracy of
    ``tol``, whatever the graph.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    shares = checkpointed(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    nodes = checkpointed(nodes.select("node").distinct())
    scores = nodes.withColumn("y", F.lit(1.0))
    base = nodes.select("node", F.lit(1.0).alias("add"))
    steps = math.ceil(math.log(tol * (1 - damping)) / math.log(damping))
    for step in range(1, steps + 1):
        flow = (shares.join(scores.withColumnRenamed("node", "src"), "src")
                .select(F.col("dst").alias("node"), (damping * F.col("y") * F.col("p")).alias("add")))
        scores = flow.unionByName(base).groupBy("node").agg(F.sum("add").alias("y"))
        if step % steps_per_job == 0:
            scores = checkpointed(scores)
    scores = checkpointed(scores)
    total = scores.agg(F.sum("y")).first()[0]
    return scores.select("node", (F.col("y") / F.lit(total)).alias("score"))
