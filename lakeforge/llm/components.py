"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.storage import Workspace, write_parquet


def connected_components(edges: DataFrame, place: Workspace) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Every node takes the smallest label among its neighbours and then the label
    of that label, so a chain shortens by half in each round. Each round is
    written to the shared folder, which keeps plans short and survives lost
    executors. Only the number of changed labels reaches the driver.
    """
    pairs = edges.filter("a <> b").distinct()
    both = write_parquet(pairs.union(pairs.select("b", "a")).distinct(), place.path("edges"))
    labels = write_parquet(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")), place.path("labels-0"))
    step = 0
    while True:
        step += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = lowered.join(jump, "component", "left").select(
            "node", F.least("component", F.coalesce("further", "component")).alias("component"), "old"
        )
        moved = write_parquet(moved, place.path(f"labels-{step}"))
        if not moved.filter("component <> old").limit(1).count():
            return moved.select("node", "component")
        labels = moved.select("node", "component")
