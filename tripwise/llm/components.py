"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); the root is the smallest node.

    Each round every node takes the smallest root among its neighbours, then the root of that
    root, so that chains shorten by half. Each round is written out; nothing stays with the driver.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct(),
                  "edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(
            F.min("root").alias("near"))
        low = roots.join(near, roots["node"] == near["a"]).select(
            "node", F.col("root").alias("was"), F.least("root", "near").alias("low"))
        up = roots.select(F.col("node").alias("low"), F.col("root").alias("up"))
        changed = stored(low.join(up, "low", "left").select(
            "node", "was", F.least("low", F.coalesce("up", "low")).alias("root")), "roots")
        done = changed.where("root <> was").isEmpty()
        roots = changed.select("node", "root")
        if done:
            return roots
