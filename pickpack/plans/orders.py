"""Order-level reports: delivery-mode share and split rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import rules, timefns
from pickpack.operators.dimensions import attach_week, delivery_mode_codes
from pickpack.operators.ranking import week_recency_rank
from pickpack.operators.versions import live
from pickpack.sources.tables import Tables


def _eligible(t: Tables) -> DataFrame:
    return live(t.sales_orders).where(rules.not_fraudulent() & rules.is_original())


def mode_share_rows(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Eligible orders with their live, uncancelled consignments handled since
    ``since``, the order's delivery mode and the fiscal week of handling."""
    o = _eligible(t).select(F.col("pk").alias("_order_pk"), F.col("code").alias("ord_no"),
                            "delivery_mode_pk")
    c = live(t.consignments).where(
        F.col("cancelled_ts").isNull() & (rules.handled_ts() >= timefns.ntz(since))).select(
        "order_pk", F.col("code").alias("con_no"), rules.handled_ts().alias("handled_ts"))
    x = o.join(c, o["_order_pk"] == c["order_pk"], "inner")
    modes = delivery_mode_codes(t)
    x = x.join(modes, x["delivery_mode_pk"] == modes["_mode_pk"], "left")
    return attach_week(x, t, "handled_ts").select("fy_pw", "delivery_mode", "ord_no", "con_no")


def delivery_mode_share(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Distinct orders and consignments per fiscal week and delivery mode.
    An order whose consignments fall in two weeks counts in both."""
    agg = mode_share_rows(t, since).groupBy("fy_pw", "delivery_mode").agg(
        F.count_distinct("ord_no").alias("count_ord_no"),
        F.count_distinct("con_no").alias("count_con_no"))
    return agg.select("fy_pw", "count_ord_no", "count_con_no", "delivery_mode")


def split_rows(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Live, uncancelled consignments of eligible orders created since
    ``since``, with the fiscal week of the order's creation."""
    o = _eligible(t).where(F.col("created_ts") >= timefns.ntz(since)).select(
        F.col("pk").alias("_order_pk"), F.col("code").alias("ord_no"), "created_ts")
    c = live(t.consignments).where(F.col("cancelled_ts").isNull()).select(
        "order_pk", "warehouse_pk", F.col("code").alias("con_no"))
    x = c.join(o, c["order_pk"] == o["_order_pk"], "inner")
    return attach_week(x, t, "created_ts",
                       columns=("fy_pw", "financial_year", "financial_week_in_year"))


SPLIT_KEYS = ["financial_year", "financial_week_in_year", "fy_pw"]


def split_rate(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Consignments per order per fiscal week, with the week recency rank.
    Orders without a live, uncancelled consignment are not counted."""
    agg = split_rows(t, since).groupBy(*SPLIT_KEYS).agg(
        F.count_distinct("ord_no").alias("ordno"), F.count_distinct("con_no").alias("conno"))
    agg = agg.withColumn("splits", F.try_divide(F.col("conno").cast("double"),
                                                F.col("ordno").cast("double")))
    # One row per fiscal week of the calendar, so ranked in the same pass.
    out = week_recency_rank(agg, per_week=True)
    return out.select(*SPLIT_KEYS, F.col("fyp_rank").cast("int"), "ordno", "conno", "splits")
