"""Connected components of a graph that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``component``) of every ``node`` in links (``a``, ``b``).

    Every round each node takes the smallest label among its neighbours and
    then that label's own label, so labels travel twice as far each time.
    Rounds are written tables: a lost executor costs one round at most.
    """
    # All smaller neighbours of a node are tied to the smallest one instead of to the node:
    # the components stay, and a large group keeps about one link for each node.
    down = materialize(links.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).distinct(), "links")
    least = down.groupBy("b").agg(F.min("a").alias("m"))
    tied = least.select(F.col("m").alias("a"), "b").union(
        down.join(least, "b").where("a <> m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(tied.union(tied.select("b", "a")), "links")
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
                         .withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = materialize(lower.join(jump, "next", "left").select(
            "node", "old", F.least("next", "beyond").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
