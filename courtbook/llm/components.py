"""Connected components of links between nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courtbook.session import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of all nodes in ``links`` (``a, b``, any order); the component is its smallest node.

    Each round, every node takes the smallest label around it and then the label of that label, so
    the rounds grow with the logarithm of the longest path. A node with very many links is only ever
    aggregated, never gathered.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), "components")
    while True:
        around = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        closer = labels.join(around, F.col("a") == F.col("node")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("next"))
        beyond = labels.select(F.col("node").alias("next"), F.col("component").alias("last"))
        moved = materialize(closer.join(beyond, "next").select("node", "before", F.least("next", "last").alias("component")), "components")
        release(labels)
        labels = moved
        if moved.where("component != before").isEmpty():
            release(both)
            return moved.select("node", "component")
