"""Connected components of a link table, as joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papyra.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(src, dst)`` links -> ``(node, component)``, the smallest node reachable, for every linked node.

    Each pass takes the smallest label among a node's neighbours and then that label's own label, so
    chains shorten by half each time.  Labels are written to the shared checkpoint folder after every
    pass.  Links with a null end and links of a node to itself add nothing; no links give no rows.
    """
    links = links.select("src", "dst").where("src <> dst")
    both = stored(links.union(links.select("dst", "src")).distinct(), "links")
    labels = stored(both.groupBy(F.col("src").alias("node"))
                    .agg(F.least(F.min("dst"), F.col("src")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("component").alias("near")))
        lowered = labels.join(near, "node").select("node", F.col("component").alias("before"),
                                                   F.least("component", "near").alias("label"))
        roots = labels.select(F.col("node").alias("label"), F.col("component").alias("root"))
        step = stored(lowered.join(roots, "label")
                      .select("node", F.least("label", "root").alias("component"), "before"), "labels")
        labels = step.select("node", "component")
        if step.where("component <> before").isEmpty():
            return labels
