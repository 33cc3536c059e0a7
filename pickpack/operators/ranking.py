"""Fiscal week recency rank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def week_recency_rank(df: DataFrame, label: str = "fy_pw", rank: str = "fyp_rank",
                      per_week: bool = False) -> DataFrame:
    """Add the dense rank of ``label`` in descending text order, NULL first.

    ``label`` holds fiscal week labels, so it has at most one distinct value
    per week of the (size-checked) calendar plus NULL. With ``per_week`` the
    frame itself has one row per week and is ranked by the window in one
    pass. Otherwise only the distinct labels pass through the unpartitioned
    window and their ranks are broadcast back with a null-safe join, so no
    fact row is moved to a single partition. That reads ``df`` twice; pass a
    written table (see :func:`pickpack.sources.sinks.materialize`) when
    ``df`` is costly to compute.
    """
    order = Window.orderBy(F.col(label).desc_nulls_first())
    if per_week:
        return df.withColumn(rank, F.dense_rank().over(order))
    labels = df.select(F.col(label).alias("_label")).distinct()
    ranked = labels.withColumn(
        rank, F.dense_rank().over(Window.orderBy(F.col("_label").desc_nulls_first())))
    return df.join(F.broadcast(ranked), df[label].eqNullSafe(ranked["_label"]), "left").drop("_label")
