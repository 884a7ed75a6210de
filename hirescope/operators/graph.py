"""Connected components over group memberships.

Records are linked when they share a group (a normalised email, a name and
phone).  Instead of materialising record pairs, which is quadratic in a group's
size, every record is connected to its groups, and labels alternate between
records and groups: a group takes the smallest label of its members, a record
the smallest label of its groups.  Then every record takes its label's label,
which doubles the distance labels travel, so a chain of n records settles in
about log2(n) rounds.  Each round is partitioned across the cluster, and the
labels are checkpointed, so lineage stays short and a lost executor only
repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.session import checkpointed


def min_label_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Connected components of a node-group membership table.

    ``members`` has one row per (node, group) membership; nodes must be
    comparable (the smallest node of a component labels it).  Returns
    (node, component) for every node that appears in ``members``.
    """
    memberships = checkpointed(members.select(F.col(node).alias("node"), F.col(group).alias("group")).distinct())
    # A group of one node links nothing.
    linking = memberships.groupBy("group").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    linking = linking.where("first < last").select("group")
    edges = checkpointed(memberships.join(linking, "group", "left_semi").select("node", "group"))
    labels = edges.groupBy("node").agg(F.min("node").alias("label"))
    changed = True
    while changed:
        group_labels = edges.join(labels, "node").groupBy("group").agg(F.min("label").alias("label"))
        reached = edges.join(group_labels, "group").groupBy("node").agg(F.min("label").alias("reached"))
        moved = labels.join(reached, "node").select("node", F.col("label").alias("before"), F.least("label", "reached").alias("label"))
        moved = checkpointed(moved)
        changed = bool(moved.where("label < before").limit(1).count())
        onward = moved.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        labels = moved.join(onward, "label").select("node", F.col("onward").alias("label"))
    alone = memberships.select("node").distinct().join(labels, "node", "left_anti").select("node", F.col("node").alias("component"))
    return labels.select("node", F.col("label").alias("component")).unionByName(alone)
