"""What the products on consignments tell about stock: products that stores
can't find, and products that are ordered together but lie in different places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.operators.dimensions import enum_codes, store_path
from pickpack.operators.versions import live, snapshot
from pickpack.plans.consignments import eligible_orders
from pickpack.sources.schemas import DIMENSION_ROW_BOUNDS
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables


def _sku_codes(t: Tables) -> DataFrame:
    """``(product_pk, sku_no)``: both catalogue copies of a product share one code."""
    return t.small("products", t.products.select(F.col("pk").alias("product_pk"), F.trim("code").alias("sku_no")))


def _picking_places(t: Tables) -> DataFrame:
    """The store numbers of each live consignment that its customer didn't cancel; an empty list without a store."""
    by_customer = enum_codes(t).where(F.col("code") == config.CUSTOMER_CANCEL_REASON).select(F.col("pk").alias("reject_reason_pk"))
    c = live(t.consignments).join(by_customer, "reject_reason_pk", "left_anti")
    path = store_path(t).select("warehouse_pk", "store_no").distinct()
    return (c.select(F.col("pk").alias("consignment_pk"), "warehouse_pk").join(path, "warehouse_pk", "left")
            .groupBy("consignment_pk").agg(F.sort_array(F.collect_set("store_no")).alias("stores")))


def product_short_picks(t: Tables) -> DataFrame:
    """Products that stores most often cannot find when picking.

    Each distinct consignment line with a picked quantity counts once, however
    many stores own its warehouse and however often its order line is
    repeated. If versions of an order line name different products, the
    first code in alphabetical order counts. Products missing from the
    catalogue share a NULL code.
    """
    skus = live(t.order_lines).select(F.col("pk").alias("order_line_pk"), "product_pk") \
        .join(_sku_codes(t), "product_pk", "left").groupBy("order_line_pk").agg(F.min("sku_no").alias("sku_no"))
    picks = snapshot(t.consignment_lines).where("quantity IS NOT NULL AND shipped_quantity IS NOT NULL") \
        .select("consignment_pk", "order_line_pk", "quantity", "shipped_quantity")
    x = picks.join(_picking_places(t), "consignment_pk").join(skus, "order_line_pk") \
        .withColumn("short", F.greatest(F.col("quantity") - F.col("shipped_quantity"), F.lit(0)))
    # One row per product and place first, so that places are gathered from few rows.
    places = x.groupBy("sku_no", "stores").agg(
        F.count("*").alias("picks"), F.sum("quantity").alias("units_assigned"), F.sum("shipped_quantity").alias("units_shipped"),
        F.sum("short").alias("units_short"), F.count_if(F.col("short") > 0).alias("short_picks"))
    out = places.groupBy("sku_no").agg(
        *[F.sum(c).alias(c) for c in ("picks", "units_assigned", "units_shipped", "units_short", "short_picks")],
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(F.col("short_picks") > 0, F.col("stores"))))))
        .cast("long").alias("short_stores"))
    rate = F.when(F.col("units_assigned") != 0, F.col("units_short") / F.col("units_assigned"))
    return out.withColumn("short_rate", rate)


def held_products(t: Tables) -> DataFrame:
    """Products of each eligible order with the consignments that hold them:
    ``(order_pk, sku_no, held_by)``. Cancelled consignments hold nothing."""
    c = live(t.consignments).where(F.col("cancelled_ts").isNull()) \
        .select(F.col("pk").alias("consignment_pk"), "order_pk").distinct() \
        .join(eligible_orders(t).select(F.col("pk").alias("order_pk")), "order_pk", "left_semi")
    lines = live(t.consignment_lines).select("consignment_pk", "order_line_pk").distinct()
    ordered = live(t.order_lines).select(F.col("pk").alias("order_line_pk"), "order_pk", "product_pk").distinct()
    return (lines.join(c, "consignment_pk").join(ordered, ["order_line_pk", "order_pk"]).join(_sku_codes(t), "product_pk")
            .groupBy("order_pk", "sku_no").agg(F.collect_set("consignment_pk").alias("held_by")))


def split_product_pairs(t: Tables, min_orders: int = 5) -> DataFrame:
    """Products ordered together but shipped in separate consignments, to
    decide what to stock in the same store.

    A pair can't be in ``min_orders`` orders unless both products are, so all
    other products go before any pair is formed. What is left of an order is at
    most the catalogue's frequent products, and a large order is split at run time.
    """
    held = materialize(held_products(t), "held-products")
    frequent = held.groupBy("sku_no").agg(F.count("*").alias("n")).where(F.col("n") >= min_orders).select("sku_no")
    if t.is_small("products", t.products, DIMENSION_ROW_BOUNDS["products"]):
        # No more products can be frequent than the catalogue has.
        frequent = F.broadcast(frequent)
    held = held.join(frequent, "sku_no", "left_semi")
    a = held.select("order_pk", F.col("sku_no").alias("sku_a"), F.col("held_by").alias("held_a"))
    b = held.select(F.col("order_pk").alias("_order"), F.col("sku_no").alias("sku_b"), F.col("held_by").alias("held_b"))
    pairs = a.join(b, (a["order_pk"] == b["_order"]) & (F.col("sku_a") < F.col("sku_b")))
    out = pairs.groupBy("sku_a", "sku_b").agg(
        F.count("*").alias("orders_together"), F.count_if(~F.arrays_overlap("held_a", "held_b")).alias("orders_split"))
    return out.where(F.col("orders_together") >= min_orders) \
        .withColumn("split_share", F.col("orders_split") / F.col("orders_together"))
