"""Connected components of nodes linked through shared values.

Input is a bipartite edge list ``(node, link)``: two nodes are connected
when they share a link value (for example two orders with one buyer address).
Every node gets the smallest node id of its component, found by alternating
minimum-label propagation between nodes and links, with one pointer jump per
pass (a node takes its label's own label, which is also in its component,
so label paths halve). Each pass is two combinable aggregations and three
equi-joins; the loop stops when no label changes, so the number of passes
follows the graph's diameter, not its size.
Lineage is cut with ``checkpoint()`` every pass so long chains do not grow
the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def linked_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``(node, component, component_size)`` for every distinct non-NULL node.

    NULL links connect nothing; a node without links is its own component.
    """
    nodes = edges.where(F.col("node").isNotNull()).select("node").distinct()
    links = edges.where(F.col("node").isNotNull() & F.col("link").isNotNull()).select("node", "link").distinct()
    if checkpoint:
        checkpoint_dir(edges.sparkSession)
        links = links.checkpoint()
    labels = links.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        link_label = links.join(labels, "node").groupBy("link").agg(F.min("label").alias("label"))
        proposed = links.join(link_label, "link").groupBy("node").agg(F.min("label").alias("proposed"))
        step = labels.join(proposed, "node", "left").select(
            "node", "label", F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("new")
        )
        hop = step.select(F.col("node").alias("hop_node"), F.col("new").alias("hop_label"))
        jumped = step.join(hop, step["new"] == hop["hop_node"], "left").select(
            "node", "label", F.least(F.col("new"), F.coalesce(F.col("hop_label"), F.col("new"))).alias("new")
        )
        updated = jumped.select("node", F.col("new").alias("label"), (F.col("new") < F.col("label")).alias("changed"))
        updated = updated.checkpoint() if checkpoint else updated.cache()
        if updated.where(F.col("changed")).limit(1).count() == 0:
            labels = updated.select("node", "label")
            break
        labels = updated.select("node", "label")
    assigned = nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("label"), F.col("node")).alias("component")
    )
    sizes = assigned.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component").select("node", "component", "component_size")
