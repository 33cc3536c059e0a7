"""Approximate reports for fast dashboards.

Distinct counts use theta sketches that merge map-side, so no group is ever
gathered whole. A sketch holds its first values as they are, so small counts
are always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import timefns
from pickpack.operators.dimensions import attach_week, store_path
from pickpack.operators.ranking import week_recency_rank
from pickpack.plans import orders, service
from pickpack.sources.tables import Tables

#: Logarithm of the values a sketch holds; up to about that many, counts are exact.
SKETCH_SIZE_LOG = 14


def _approx_distinct(column: str) -> Column:
    """Distinct non-NULL values of ``column``, estimated beyond 2 ** SKETCH_SIZE_LOG with an error below 1 %."""
    # Hashed, as a sketch passes over empty strings.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, SKETCH_SIZE_LOG))


def approx_delivery_mode_share(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Delivery mode share with approximate distinct counts."""
    rows = orders.mode_share_rows(t, since)
    out = rows.groupBy("fy_pw", "delivery_mode").agg(
        _approx_distinct("ord_no").alias("count_ord_no"), _approx_distinct("con_no").alias("count_con_no"))
    return out.select("fy_pw", "count_ord_no", "count_con_no", "delivery_mode")


def approx_split_rate(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Split rate per fiscal week with approximate distinct counts."""
    rows = orders.split_rows(t, since)
    out = rows.groupBy(*orders.SPLIT_KEYS).agg(
        _approx_distinct("ord_no").alias("ordno"), _approx_distinct("con_no").alias("conno"))
    out = out.withColumn("splits", F.try_divide(F.col("conno").cast("double"),
                                                F.col("ordno").cast("double")))
    out = week_recency_rank(out, per_week=True)
    return out.select(*orders.SPLIT_KEYS, F.col("fyp_rank").cast("int"), "ordno", "conno",
                      "splits")


def pack_time_percentiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of send-to-pack minutes of
    started, uncancelled deliveries, per fiscal week of packing and store.

    Percentiles come from mergeable quantile sketches with a rank error of
    about ``1 / accuracy`` of the group size.
    """
    d = service.delivery_population(t, None).where(
        F.col("packed_ts").isNotNull())
    d = d.withColumn("minutes", timefns.minutes_between("sent_ts", "packed_ts"))
    d = d.join(store_path(t).select("warehouse_pk", "store_no"), "warehouse_pk", "inner")
    d = attach_week(d, t, "packed_ts")
    # A consignment rarely has more than one pack time; its first one counts it.
    d = d.groupBy("fy_pw", "store_no", "consignment_pk").agg(F.collect_set("minutes").alias("minutes"))
    d = d.select("fy_pw", "store_no", "consignment_pk", F.posexplode_outer("minutes").alias("place", "minutes"))
    agg = d.groupBy("fy_pw", "store_no").agg(
        F.count(F.when(F.coalesce("place", F.lit(0)) == 0, F.col("consignment_pk"))).alias("consignments"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_p"))
    return agg.select("fy_pw", "store_no", "consignments",
                      F.col("_p")[0].cast("long").alias("p50_minutes"),
                      F.col("_p")[1].cast("long").alias("p90_minutes"))
