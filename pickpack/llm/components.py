"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written


def components(links: DataFrame) -> DataFrame:
    """Component of each node in ``links`` (a, b): node, component (its smallest node).

    Each round, a node takes the smallest label among its neighbours and then
    the label of that label, so that labels travel twice as far each time.
    The table of labels is written each round, which also cuts the lineage.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.unionByName(both.select("a", F.col("a").alias("b"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")), "labels")
    total = None
    while True:
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now  # labels only ever fall, so an equal sum means equal labels
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")) \
            .agg(F.min("component").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component"))
        labels = written(near.join(jump, "next").select("node", F.least("next", "component").alias("component")), "labels")
