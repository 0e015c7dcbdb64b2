"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerkit.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of one type, in any order and direction; repeats are harmless.
    Each pass takes the smallest label among a node, its neighbours' labels' labels and its own
    label's label, and lowers the label of the node that it was labelled with as well. Whole
    groups thus join at once: a chain of n nodes takes about log2(n) passes in any order.
    Labels are written out after every pass, and the driver sees only whether one changed.
    """
    left, right = links.columns
    one_way = links.select(F.col(left).alias("node"), F.col(right).alias("other"))
    edges = staged(one_way.union(one_way.select("other", "node")).distinct(), "links")
    labels = staged(
        edges.groupBy("node").agg(F.min("other").alias("label")).select("node", F.least("node", "label").alias("label")),
        "labels",
    )
    while True:
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        known = staged(labels.select("node", "label").join(jump, "label"), "next-labels")
        nearest = (
            edges.join(known.select(F.col("node").alias("other"), F.col("next").alias("near")), "other")
            .groupBy("node")
            .agg(F.min("near").alias("near"))
        )
        own = F.struct("node", F.col("label").alias("old"), F.least("near", "next").alias("found"))
        above = F.struct(F.col("label").alias("node"), F.col("label").alias("old"), F.col("near").alias("found"))
        lowered = known.join(nearest, "node").select(F.inline(F.array(own, above)))
        labels = lowered.groupBy("node").agg(F.min("old").alias("old"), F.min("found").alias("found"))
        smaller = F.least("old", "found")
        labels = staged(labels.select("node", smaller.alias("label"), (smaller < F.col("old")).alias("moved")), "labels")
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
