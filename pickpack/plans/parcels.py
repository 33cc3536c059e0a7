"""What happened to parcels after packing: transit, collection, complete
orders on time, and whether late deliveries cost later orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import timefns
from pickpack.operators.dimensions import attach_week, delivery_mode_codes, enum_codes, locations, store_path
from pickpack.operators.first_after import first_not_before
from pickpack.operators.median import exact_median
from pickpack.operators.versions import live, snapshot
from pickpack.plans.consignments import eligible_orders
from pickpack.sources.tables import Tables

DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _scans(t: Tables, code: str) -> DataFrame:
    """Times of one kind of scan per consignment; scans without a time tell nothing."""
    return (t.parcel_events.where((F.col("event_code") == code) & F.col("event_ts").isNotNull())
            .select("consignment_pk", "event_ts"))


def _first_scan(t: Tables, code: str, name: str) -> DataFrame:
    return _scans(t, code).groupBy("consignment_pk").agg(F.min("event_ts").alias(name))


def _pickup_types(t: Tables) -> DataFrame:
    return enum_codes(t).where(F.col("code") == config.PICKUP_TYPE).select(F.col("pk").alias("type_pk")).distinct()


# Carriers -----------------------------------------------------------------------


def _states(t: Tables) -> DataFrame:
    """State code by each way to write the state: its code or its name, in upper case without blanks."""
    ways = F.explode(F.array(F.upper(F.trim("state_code")), F.upper(F.trim("state_name")))).alias("_written")
    return locations(t).select(F.col("state_code").alias("dest_state"), ways).where("_written IS NOT NULL").distinct()


def carrier_transit_sla(t: Tables, as_of=None) -> DataFrame:
    """Days from dispatch to delivery, and deliveries made by their promise,
    per carrier and destination state.

    A consignment is sent off at its first dispatch scan and arrives at the
    first delivery scan that isn't before it, so a wrong clock can't deliver a
    parcel before it left. Carriers are told apart without case and surrounding
    blanks, and so are the states of addresses.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    transit = first_not_before(_first_scan(t, config.DISPATCHED, "sent_off"), _scans(t, config.DELIVERED),
                               "consignment_pk", "sent_off", "event_ts", "arrived")
    c = live(t.consignments).select(F.col("pk").alias("consignment_pk"), F.upper(F.trim("carrier")).alias("carrier_key"),
                                    "shipping_address_pk", "promise_ts").distinct()
    addresses = live(t.addresses).select(F.col("pk").alias("shipping_address_pk"),
                                         F.upper(F.trim("district")).alias("_written"))
    x = c.join(transit, "consignment_pk").join(addresses, "shipping_address_pk", "left").join(_states(t), "_written", "left")
    x = x.select("consignment_pk", "carrier_key", "dest_state", "promise_ts", "sent_off", "arrived").distinct()
    days = timefns.micros_between("sent_off", "arrived") / DAY_MICROS
    due = F.col("promise_ts").isNotNull() & (F.col("arrived").isNotNull() | (F.col("promise_ts") < as_of_col))
    return x.groupBy("carrier_key", "dest_state").agg(
        F.count("*").alias("dispatched"),
        F.count("arrived").alias("delivered"),
        F.avg(days).alias("avg_days"),
        F.count(F.when(due, 1)).alias("due"),
        F.count(F.when(F.col("arrived") <= F.col("promise_ts"), 1)).alias("on_time"))


# Pickups ------------------------------------------------------------------------


def pickup_collection_lag(t: Tables) -> DataFrame:
    """Hours that ready pickups wait for their customer, per store and fiscal
    week of getting ready.

    A pickup is collected at the first collection scan that isn't before it was
    ready. Mean, exact median and longest wait are over collected pickups.
    """
    path = store_path(t).select("warehouse_pk", "store_no").distinct()
    pickups = (live(t.consignments).where(F.col("ready_ts").isNotNull())
               .join(_pickup_types(t), "type_pk", "left_semi")
               .join(path, "warehouse_pk")
               .select(F.col("pk").alias("consignment_pk"), "ready_ts", "store_no").distinct())
    x = first_not_before(pickups, _scans(t, config.COLLECTED), "consignment_pk", "ready_ts", "event_ts", "collected_ts")
    x = attach_week(x, t, "ready_ts").withColumn("waited", timefns.micros_between("ready_ts", "collected_ts"))
    keys = ["fy_pw", "store_no"]
    out = x.groupBy(*keys).agg(
        F.count("*").alias("pickups"), F.count("waited").alias("collected"),
        (F.avg("waited") / HOUR_MICROS).alias("avg_hours"), (F.max("waited") / HOUR_MICROS).alias("max_hours"))
    middle = exact_median(x, keys, "waited", "middle", HOUR_MICROS) \
        .select(F.col("fy_pw").alias("_week"), F.col("store_no").alias("_store"), "middle")
    out = out.join(middle, out["fy_pw"].eqNullSafe(middle["_week"]) & (out["store_no"] == middle["_store"]), "left")
    return out.select(*keys, "pickups", "collected", "avg_hours",
                      (F.col("middle") / HOUR_MICROS).alias("median_hours"), "max_hours")


# Whole orders -------------------------------------------------------------------


def _orders_on_time(t: Tables, as_of) -> DataFrame:
    """Orders whose consignments were all promised for before ``as_of``, and whether all of them kept it."""
    c = live(t.consignments).select(F.col("pk").alias("consignment_pk"), "order_pk", "type_pk", "ready_ts",
                                    "promise_ts", "cancelled_ts")
    c = c.join(_pickup_types(t).withColumn("is_pickup", F.lit(True)), "type_pk", "left")
    c = c.join(_first_scan(t, config.DELIVERED, "delivered_ts"), "consignment_pk", "left")
    handover = F.when(F.col("is_pickup"), F.col("ready_ts")).otherwise(F.col("delivered_ts"))
    kept = F.col("cancelled_ts").isNull() & F.coalesce(handover <= F.col("promise_ts"), F.lit(False))
    return (c.groupBy("order_pk")
            .agg(F.bool_and(F.coalesce(F.col("promise_ts") < as_of, F.lit(False))).alias("due"),
                 F.bool_and(kept).alias("on_time"))
            .where("due").drop("due"))


def _orders_in_full(t: Tables) -> DataFrame:
    """Whether the order's own consignments shipped the quantity of every line of an order."""
    lines = snapshot(t.consignment_lines).groupBy("consignment_pk", "order_line_pk").agg(F.sum("shipped_quantity").alias("units"))
    owners = live(t.consignments).select(F.col("pk").alias("consignment_pk"), "order_pk").distinct()
    shipped = lines.join(owners, "consignment_pk").groupBy("order_pk", "order_line_pk").agg(F.sum("units").alias("units"))
    ordered = live(t.order_lines).select(F.col("pk").alias("order_line_pk"), "order_pk", "quantity").distinct()
    complete = F.coalesce("units", F.lit(0)) >= F.coalesce("quantity", F.lit(0))
    return (ordered.join(shipped, ["order_pk", "order_line_pk"], "left")
            .groupBy("order_pk").agg(F.bool_and(complete).alias("in_full")))


def perfect_order_rate(t: Tables, as_of=None) -> DataFrame:
    """Share of orders handed over completely and on time, per fiscal week and
    delivery mode.

    An order is judged once all its consignments were promised for a time
    before ``as_of``. Pickups are handed over when ready, deliveries at their
    first delivery scan; a cancelled consignment spoils its order. An order
    without lines is complete.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    orders = eligible_orders(t).select(F.col("pk").alias("order_pk"), "created_ts", "delivery_mode_pk")
    x = orders.join(_orders_on_time(t, as_of_col), "order_pk").join(_orders_in_full(t), "order_pk", "left")
    modes = delivery_mode_codes(t)
    x = attach_week(x.join(modes, x["delivery_mode_pk"] == modes["_mode_pk"], "left"), t, "created_ts")
    x = x.select("order_pk", "fy_pw", "delivery_mode", "on_time",
                 F.coalesce("in_full", F.lit(True)).alias("in_full")).distinct()
    out = x.groupBy("fy_pw", "delivery_mode").agg(
        F.count("*").alias("orders"), F.count_if("on_time").alias("on_time"), F.count_if("in_full").alias("in_full"),
        F.count_if(F.col("on_time") & F.col("in_full")).alias("perfect"))
    return out.withColumn("perfect_rate", F.col("perfect") / F.col("orders"))


# Households ---------------------------------------------------------------------


def reorder_after_late_delivery(t: Tables, as_of=None, days: int = 90) -> DataFrame:
    """Whether households whose first delivery came late order again less
    often, per month of that delivery.

    A household is a shipping address with orders. It counts once ``days`` have
    passed since its first delivery, and reorders if an order under another
    code was created for it within them.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    period = F.make_dt_interval(F.lit(days))
    orders = live(t.sales_orders).select(F.col("pk").alias("order_pk"), F.col("code").alias("ord_no"), "created_ts").distinct()
    c = (live(t.consignments).where(F.col("shipping_address_pk").isNotNull())
         .select(F.col("pk").alias("consignment_pk"), "order_pk", F.col("shipping_address_pk").alias("household"), "promise_ts")
         .distinct().join(orders, "order_pk"))
    delivered = c.join(_first_scan(t, config.DELIVERED, "delivered_ts"), "consignment_pk")
    first_time = delivered.groupBy("household").agg(F.min("delivered_ts").alias("delivered_ts"))
    firsts = delivered.select("household", "delivered_ts", "promise_ts", "ord_no").join(first_time, ["household", "delivered_ts"])
    judged = (firsts.groupBy("household", "delivered_ts")
              .agg(F.max((F.col("delivered_ts") > F.col("promise_ts")).cast("int")).alias("late"))
              .where(F.col("late").isNotNull() & (F.col("delivered_ts") <= as_of_col - period)))
    later = (c.select("household", "ord_no", "created_ts").distinct()
             .join(judged.select("household", "delivered_ts"), "household")
             .where((F.col("created_ts") > F.col("delivered_ts")) & (F.col("created_ts") <= F.col("delivered_ts") + period))
             .join(firsts.select("household", "ord_no").distinct(), ["household", "ord_no"], "left_anti")
             .select("household").distinct().withColumn("again", F.lit(1)))
    out = judged.join(later, "household", "left").groupBy(F.trunc("delivered_ts", "month").alias("month"), "late").agg(
        F.count("*").alias("households"), F.count("again").alias("reordered"))
    return out.withColumn("reorder_rate", F.col("reordered") / F.col("households"))
