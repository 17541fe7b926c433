"""Connected components of nodes linked through shared keys.

Input is a membership table (node, key): two nodes are linked when they share a key, and
groups are the transitive closure. Keys act as hub vertices, so a key shared by a third of all
nodes costs one row per member instead of a quadratic number of pairs.

Each shared key is first replaced by its smallest member, its hub. Nodes with a single hub follow that
hub; only nodes with several hubs link them, so that the repeated steps below move the links between hubs
and not the whole table. The smallest node of a component is the hub of each of its keys, hence always
among the hubs.

Hubs are then grouped by hash-min label propagation with pointer jumping, all in DataFrame operations:

1. key label = min node label among its members (a combinable aggregate, so a hot key is
   reduced map-side before the shuffle);
2. node label = min(own label, labels of its keys);
3. pointer jump: node label = label of its label, which halves chain lengths each round.

Labels only decrease and stay inside the component, so they converge to the smallest node id of
each component. Each round is checkpointed to the shared checkpoint folder, which cuts the
lineage and makes a lost executor cost at most one round. Joins on a hot key or label are split
by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _round(members: DataFrame, labels: DataFrame) -> DataFrame:
    key_label = (members.join(labels, "node")
                 .groupBy("key").agg(F.min("label").alias("key_label")))
    via_keys = (members.join(key_label, "key")
                .groupBy("node").agg(F.min("key_label").alias("via")))
    stepped = labels.join(via_keys, "node", "left").select(
        "node", F.least("label", F.coalesce("via", "label")).alias("label"))
    hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
    jumped = stepped.join(hop, "label", "left").select(
        "node", F.least("label", F.coalesce("hop", "label")).alias("label"))
    return jumped


def _smallest_labels(linked: DataFrame) -> DataFrame:
    """(node, label) with the smallest node that each node of the memberships reaches."""
    labels = linked.select("node").distinct().select("node", F.col("node").alias("label"))
    labels = labels.checkpoint()
    while True:  # labels only ever decrease, so this ends
        nxt = _round(linked, labels).checkpoint()
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            return labels


def components_by_keys(members: DataFrame) -> DataFrame:
    """(node, component) for every node that shares at least one key with another node.

    `members` has columns node and key (strings). Keys with a single member are dropped up
    front since they link nothing. component is the smallest node id of the group.
    """
    checkpoint_dir(members.sparkSession)
    pairs = members.select("node", "key").checkpoint()
    hubs = (pairs.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .filter(F.col("hub") < F.col("last")).select("key", "hub"))
    linked = pairs.join(hubs, "key").select("node", "hub").distinct().checkpoint()
    first = linked.groupBy("node").agg(F.min("hub").alias("first"))
    bridges = (linked.join(first, "node").filter(F.col("hub") != F.col("first"))
               .select(F.explode(F.array("hub", "first")).alias("node"), F.col("first").alias("key")))
    labels = _smallest_labels(bridges.distinct().checkpoint())
    return (first.join(labels.withColumnRenamed("node", "first"), "first", "left")
            .select("node", F.coalesce("label", "first").alias("component")))
