"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a``, ``b``); the label is the component's smallest node.

    Every round takes the smallest label among a node and its neighbours and
    then follows labels one step, so the number of rounds grows with the
    logarithm of a component's diameter. Labels are checkpointed each round.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")).checkpoint()
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        )
        lowered = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = lowered.join(onward, "label", "left").select(
            "node", "old", F.least("label", F.coalesce("next", "label")).alias("label")
        ).checkpoint()
        labels = moved.select("node", "label")
        if moved.filter("old <> label").isEmpty():
            return labels
