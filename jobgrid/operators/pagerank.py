"""Weighted PageRank on an undirected weighted graph, as DataFrame iterations.

score(v) = (1 - d) / N + d * (sum over a with W(a) > 0 of score(a) * w(a, v) / W(a)
                             + sum over a with W(a) = 0 of score(a) / N)

Nodes without edges receive nothing but the two constant parts, so their scores, and the mass
they hand out, follow from N and their number alone. What is left is one join of the scores to the
edges and one aggregate per step, from the uniform vector until the scores stand still. Every few
steps are checkpointed, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir

STEPS = 5  # planned together between two checkpoints


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      error: float = 1e-8) -> DataFrame:
    """`nodes(node)`, `edges(src, dst, w)` with both directions present; returns (node, score).

    `error` bounds the relative error of every score: a step shrinks the distance to the solution
    by `damping`, and no score is below (1 - damping) / N.
    """
    checkpoint_dir(nodes.sparkSession)
    weights = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").cast("double").alias("out_w"))
    nodes = nodes.select("node").distinct().join(weights, "node", "left").checkpoint()
    n, linked = nodes.agg(F.count("*"), F.count("out_w")).first()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # Mass of unlinked nodes: each has (1 - d) / N + d * mass / N.
    mass = (n - linked) * (1 - damping) / (n - damping * (n - linked))
    base = F.lit((1 - damping) / n + damping * mass / n)
    moves = (edges.join(nodes.withColumnRenamed("node", "src"), "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))).checkpoint()
    scores = nodes.select("node", F.lit(1.0 / n).alias("score"))
    limit = error * (1 - damping) / damping * (1 - damping) / n
    while True:
        for _ in range(STEPS):
            before = scores
            flow = (moves.join(before.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("flow")))
            scores = (before.select("node", F.col("score").alias("old")).join(flow, "node", "left")
                      .select("node", (base + damping * F.coalesce("flow", F.lit(0.0))).alias("score"), "old"))
            change = scores
            scores = scores.select("node", "score")
        change = change.checkpoint()
        scores = change.select("node", "score")
        if change.agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0] <= max(limit, 1e-15):
            return scores
