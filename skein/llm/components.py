"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(``node``, ``component``) for every end of a link (``a``, ``b``), where
    the component is the smallest node that can be reached.

    Each round takes the smallest label of a node's neighbours and then that
    label's own label, so a chain halves and rounds grow with the logarithm of
    its length.  Labels are stored after each round.  No links give no rows.
    """
    both = cut_lineage(links.select("a", "b").unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("m"))
                         .select(F.col("a").alias("node"), F.least("a", "m").alias("component")))
    for _ in range(max_rounds):
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        step = (labels.join(near, labels["node"] == near["a"])
                .select("node", F.col("component").alias("was"),
                        F.least("component", "near").alias("now")))
        further = labels.select(F.col("node").alias("now"), F.col("component").alias("next"))
        moved = cut_lineage(step.join(further, "now")
                            .select("node", "was", F.least("now", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("component <> was").isEmpty():
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
