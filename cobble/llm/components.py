"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is linked to, itself included) for links (a, b).

    Every node takes the smallest label among its neighbours, then that label's
    own label, until none changes.  Links of a node with very many neighbours
    only meet a minimum, which is combined before the shuffle.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_b"))
                   .select("node", F.least("node", "_b").alias("component")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        parents = labels.select(F.col("node").alias("component"), F.col("component").alias("parent"))
        stepped = saved(lower.join(parents, "component").select("node", "before", F.least("component", "parent").alias("component")), "labels")
        labels = stepped.drop("before")
        if stepped.where("component <> before").isEmpty():
            return labels
