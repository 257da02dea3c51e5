"""Connected components of a node-key incidence table, by label propagation.

Nodes that share a key are linked.  Instead of materialising every pair of nodes that
share a key (quadratic in the size of a popular key), the graph is kept bipartite:
each round finds the smallest label at every key (a partially aggregated hash aggregate)
and offers it to the key's nodes *and to the nodes that are their current labels*, then
shortcuts each label to its own label (pointer jumping).  Because whole trees of labels
are hooked onto smaller ones, the number of rounds grows with the logarithm of the
longest chain, in whatever order the ids lie along it.
A node's label is always the id of a node in its component, and it only decreases, so
the fixed point is the smallest node id of each component.

Each round is written to a table under the session's shared checkpoint folder, so the lineage
stays one round deep and a lost executor recomputes at most one round.  The only
value the driver sees per round is whether a label changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.workspace import written


def connected_components(
    links: DataFrame, node: str = "node", key: str = "key", on_round: Callable[[], None] | None = None
) -> DataFrame:
    """``(node, component)`` for every node of ``links``; ``component`` is the smallest
    node id reachable through shared keys.  ``on_round`` is called once a round, to watch progress."""
    edges = written(links.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct(), "components")
    labels = written(edges.select("n").distinct().select("n", F.col("n").alias("label")), "components")
    while True:
        if on_round:
            on_round()
        labelled = edges.join(labels, "n")
        # Written so that the join below deals out both sides, and can split a key that many nodes share.
        per_key = written(labelled.groupBy("k").agg(F.min("label").alias("low")), "components")
        offered = (
            labelled.join(per_key, "k")
            .where("low < label")
            .select(F.explode(F.array("n", "label")).alias("n"), "low")
            .groupBy("n")
            .agg(F.min("low").alias("offer"))
        )
        hooked = labels.join(offered, "n", "left").select(
            "n", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        parent = hooked.select(F.col("n").alias("label"), F.col("label").alias("grand"))
        jumped = hooked.join(parent, "label", "left").select(
            "n", "old", F.least("label", F.coalesce("grand", "label")).alias("label")
        )
        jumped = written(jumped, "components")
        labels = jumped.select("n", "label")
        if jumped.where("label < old").isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
