"""Order-line prices and the pick-success family of reports.

The pick-success reports start from the consignments in their window, so no
other order is priced. The order's amounts are joined to the consignment, then
its consignment lines, and last the order lines on both the line key and the
order key, so an order's lines are never paired with all of its consignments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import rules, timefns
from pickpack.operators.dimensions import (
    attach_location,
    attach_week,
    decode,
    delivery_mode_codes,
    enum_codes,
    store_path,
)
from pickpack.operators.fresh_join import fresh_join
from pickpack.operators.versions import live
from pickpack.sources.tables import Tables


def _completed_window(since=None, until=None):
    day = rules.completed_ts().cast("date")
    cond = F.lit(True)
    if since is not None:
        cond = cond & (day >= timefns.date_lit(since))
    if until is not None:
        cond = cond & (day <= timefns.date_lit(until))
    return cond


def _original_orders(t: Tables) -> DataFrame:
    """Distinct live original orders with the amounts that prices depend on."""
    return (live(t.sales_orders).where(rules.is_original())
            .select(F.col("pk").alias("ord_pk"), F.col("code").alias("ord_no"),
                    "subtotal", "total_discounts").distinct())


def _completed_orders(t: Tables, since, until=None) -> DataFrame:
    """Those original orders with a live consignment completed in the window."""
    # One row per order, combined map-side, however many consignments it has.
    done = (live(t.consignments).where(_completed_window(since, until))
            .select(F.col("order_pk").alias("ord_pk")).distinct())
    return _original_orders(t).join(done, "ord_pk", "left_semi")


def _distinct_lines(t: Tables) -> DataFrame:
    """Distinct live order lines; repeated copies of a line are priced once."""
    return live(t.order_lines).select(
        F.col("pk").alias("oren_pk"), F.col("order_pk").alias("line_order_pk"), "product_pk",
        F.col("quantity").alias("ordered_quantity"), "total_price").distinct()


def _unit_price():
    return rules.unit_price("total_price", "ordered_quantity").alias("adj_item_base_price")


def _unit_discount():
    return rules.prorated_discount("total_discounts", "subtotal", "total_price",
                                   "ordered_quantity").alias("discount_per_item")


def order_line_prices(t: Tables, since=config.DEFAULT_SINCE, until=None) -> DataFrame:
    """Unit price and prorated unit discount of every live order line whose
    live original order has a live consignment completed in the window.

    Fraud is not tested here. The products lookup is a left join, so lines of
    unknown products keep NULL SKU and catalogue version.
    """
    priced = fresh_join(_distinct_lines(t), _completed_orders(t, since, until),
                        "line_order_pk", "ord_pk")
    # Product keys are unique, so looking the product up after removing
    # repeated lines gives the same rows as before, on fewer rows.
    products = t.small("products", t.products.select(
        F.col("pk").alias("_product_pk"), F.trim("code").alias("sku_no"), "catalog_version"))
    priced = priced.join(products, priced["product_pk"] == products["_product_pk"], "left")
    return priced.select(
        "ord_pk", "ord_no", "sku_no", "catalog_version", "oren_pk",
        F.col("product_pk").alias("oren_p_product"), _unit_price(),
        F.col("ordered_quantity").alias("oren_p_quantity"),
        F.col("total_discounts").alias("ord_p_total_discounts"),
        F.col("subtotal").alias("ord_p_subtotal"), _unit_discount())


def _priced_consignment_lines(t: Tables, consignments: DataFrame) -> DataFrame:
    """Consignment lines of ``consignments`` with the price of their order line.

    ``consignments`` carries its order's subtotal and discounts. A line counts
    only if its order line belongs to the same order. Every joined row is kept.
    """
    cl = live(t.consignment_lines).select(
        "consignment_pk", "order_line_pk", F.col("quantity").alias("line_qty"), "shipped_quantity")
    x = cl.join(consignments, "consignment_pk", "inner")
    # Repeated copies of a line are removed under the keys that the join needs, so order lines are shuffled once.
    ol = live(t.order_lines).groupBy(F.col("pk").alias("oren_pk"), F.col("order_pk").alias("line_order_pk")).agg(
        F.collect_set(F.struct("product_pk", F.col("quantity").alias("ordered_quantity"), "total_price")).alias("versions"))
    x = x.join(ol, (x["order_line_pk"] == ol["oren_pk"]) & (x["order_pk"] == ol["line_order_pk"]),
               "inner")
    x = x.select(*consignments.columns, "oren_pk", "line_qty", "shipped_quantity", F.inline("versions"))
    return x.select(*consignments.columns, "oren_pk", "line_qty", "shipped_quantity",
                    _unit_price(), _unit_discount())


def line_net_sales(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Net sales of each consignment line: shipped units times the discounted
    unit price, less the included tax. Repeated joined rows are kept."""
    c = live(t.consignments).select(F.col("pk").alias("consignment_pk"),
                                    F.col("code").alias("con_no"), "order_pk")
    x = _priced_consignment_lines(t, fresh_join(c, _completed_orders(t, since), "order_pk", "ord_pk"))
    return x.select("consignment_pk", "con_no", "oren_pk", "shipped_quantity",
                    rules.net_sales("shipped_quantity", "adj_item_base_price",
                                    "discount_per_item").alias("net_sales"))


def _attach_mode(df: DataFrame, t: Tables) -> DataFrame:
    modes = delivery_mode_codes(t)
    return df.join(modes, df["delivery_mode_pk"] == modes["_mode_pk"], "left").drop("_mode_pk")


def fulfilment_lines(t: Tables, since=None, until=None, drop_fraud: bool = True,
                     started_only: bool = True, open_only: bool = False,
                     with_mode: bool = False, original: DataFrame | None = None) -> DataFrame:
    """The joined consignment-line rows behind the pick-success reports.

    Live consignments in the completion window with a live status row, their
    live order (fraud dropped when ``drop_fraud``), their live store path, type
    and reject reason over every enumeration version, delivery mode, fiscal
    week of the packed time and the store's location. Each row carries the
    line's units and its net sales in millionths.

    Only lines of ``original`` orders count, by default all live original
    ones: a consignment in the window already proves that its order has one.
    """
    codes_live = enum_codes(t, True)
    codes_all = enum_codes(t, False)
    c = live(t.consignments).where(_completed_window(since, until)).select(
        F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"), "order_pk",
        "warehouse_pk", "status_pk", "type_pk", "reject_reason_pk", "packed_ts", "ready_ts",
        "promise_ts", "cancelled_ts", rules.completed_ts().alias("completed_ts"))
    c = decode(c, codes_live, "status_pk", "status", "inner")
    if started_only:
        c = c.where(rules.is_started("status"))
    if open_only:
        c = c.where(rules.is_open("status", "cancelled_ts"))
    c = c.join(store_path(t).select("warehouse_pk", "store_no"), "warehouse_pk", "inner")
    if started_only:
        c = c.where(F.col("store_no").isNotNull())
    c = decode(c, codes_all, "type_pk", "ofc_type")
    c = decode(c, codes_all, "reject_reason_pk", "reject_reason")

    o = live(t.sales_orders)
    if drop_fraud:
        o = o.where(rules.not_fraudulent())
    o = o.select(F.col("pk").alias("ord_pk"), "delivery_mode_pk", "is_member")
    o = o.join(_original_orders(t) if original is None else original, "ord_pk", "inner")
    c = fresh_join(c, o, "order_pk", "ord_pk")
    if with_mode:
        c = _attach_mode(c, t)

    x = _priced_consignment_lines(t, c)
    x = attach_week(x, t, "packed_ts")
    x = attach_location(x, t, columns=("state_name", "state_code"))
    net = rules.net_sales("shipped_quantity", "adj_item_base_price", "discount_per_item")
    return x.withColumn("net_micros", rules.to_micros(net))


def _met() -> Column:
    """1 for a pickup that was ready by its promise."""
    return F.when(rules.is_pickup("ofc_type") & (F.col("ready_ts") <= F.col("promise_ts")), 1).otherwise(0)


def consignment_sales(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """The rows of :func:`fulfilment_lines`, with the lines of a consignment added up.

    Written once, it serves every report of the pick-success family that is
    given it as ``sales``, so the fact tables are joined once for all of them.
    """
    rows = fulfilment_lines(t, since=since).withColumn("met", _met())
    keys = ["fy_pw", "completed_ts", "state_name", "state_code", "store_no", "ofc_type", "delivery_mode_pk", "is_member",
            "con_no", "status", "reject_reason", "met"]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("line_qty", "shipped_quantity", "net_micros")])


def _from_sales(t: Tables, sales: DataFrame, with_mode: bool) -> DataFrame:
    # A store's week goes to one task, where all later groupings find their rows.
    rows = sales.repartition("fy_pw", "store_no")
    return _attach_mode(rows, t) if with_mode else rows


def level_one(rows: DataFrame, extra_keys: list[str], with_sales: bool = True) -> DataFrame:
    """Ungated counts, units and net sales per fiscal week, completion time,
    place, fulfilment type, ``extra_keys``, status and reject reason."""
    rows = rows.withColumnRenamed("state_name", "state").withColumnRenamed("state_code", "state_abv")
    keys = ["fy_pw", "completed_ts", "state", "state_abv", "store_no", "ofc_type",
            *extra_keys, "status", "reject_reason"]
    aggs = [F.count_distinct("con_no").alias("n"), F.sum("line_qty").alias("q"),
            F.sum("shipped_quantity").alias("s")]
    if with_sales:
        aggs.append(F.sum("net_micros").alias("net_micros"))
    return rows.groupBy(*keys).agg(*aggs)


def _two_level(rows: DataFrame, extra_keys: list[str], gated: bool, with_sales: bool) -> DataFrame:
    """Aggregate per completion time, place, status and reject reason (gating
    the counts there), then roll the completion time up to its date."""
    level1_keys = ["fy_pw", "completed_ts", "state", "state_abv", "store_no", "ofc_type",
                   *extra_keys, "status", "reject_reason"]
    level1 = level_one(rows, extra_keys, with_sales)
    if gated:
        con, assigned, completed = rules.gated_counts("ofc_type", "status", "reject_reason",
                                                      "n", "q", "s")
    else:
        con, assigned, completed = F.col("n"), F.col("q"), F.col("s")
    level1 = level1.select(
        *[k for k in level1_keys if k not in ("status", "reject_reason")],
        con.alias("con_count"), assigned.alias("p_qty"), completed.alias("s_qty"),
        *(["net_micros"] if with_sales else []))
    out_keys = ["fy_pw", F.col("completed_ts").cast("date").alias("fk_created_date"),
                "state", "state_abv", "store_no", "ofc_type", *extra_keys]
    aggs = [F.sum("con_count").alias("consignments"), F.sum("p_qty").alias("units_assigned"),
            F.sum("s_qty").alias("units_completed")]
    if with_sales:
        aggs.append(rules.from_micros(F.sum("net_micros")).alias("wk_net_sales"))
    return level1.groupBy(*out_keys).agg(*aggs)


def pick_success_by_mode(t: Tables, since=config.DEFAULT_SINCE, until=None, sales: DataFrame | None = None) -> DataFrame:
    """Consignments, units assigned, units completed and net sales per
    completion date, store, fulfilment type and delivery mode; over all of
    ``sales`` if given."""
    rows = fulfilment_lines(t, since=since, until=until, with_mode=True) if sales is None else _from_sales(t, sales, True)
    return _two_level(rows, ["delivery_mode"], gated=True, with_sales=True)


def customer_cancel_sales(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Level-one pick-success groups cancelled by the customer that still show
    net sales: their units are zeroed by the gating rules, their sales are not."""
    rows = fulfilment_lines(t, since=since, with_mode=True)
    l1 = level_one(rows, ["delivery_mode"]).where(
        (F.col("reject_reason") == config.CUSTOMER_CANCEL_REASON)
        & F.col("net_micros").isNotNull() & (F.col("net_micros") != 0))
    return l1.select("fy_pw", "completed_ts", "store_no", "ofc_type", "delivery_mode", "status",
                     rules.from_micros("net_micros").alias("net_sales"))


def pick_success_period(t: Tables, since=config.DEFAULT_SINCE, until="2024-04-28") -> DataFrame:
    """Pick success by mode for a closed range of completion dates."""
    return pick_success_by_mode(t, since=since, until=until)


def pick_success(t: Tables, since=config.DEFAULT_SINCE, sales: DataFrame | None = None) -> DataFrame:
    """Pick success per completion date, store and fulfilment type; over all of ``sales`` if given."""
    rows = fulfilment_lines(t, since=since, with_mode=False) if sales is None else _from_sales(t, sales, False)
    return _two_level(rows, [], gated=True, with_sales=True)


def open_order_units(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Open consignments and their units per completion date, store and type.

    Counts are not gated and fraud is not tested; only original orders with a
    consignment completed since ``since`` appear.
    """
    rows = fulfilment_lines(t, drop_fraud=False, started_only=False, open_only=True,
                            original=_completed_orders(t, since))
    return _two_level(rows, [], gated=False, with_sales=False)


def picking_detail(t: Tables, as_of=None,
                   lookback_days: int = config.PICKING_LOOKBACK_DAYS,
                   since=config.DEFAULT_SINCE, sales: DataFrame | None = None) -> DataFrame:
    """Recent pick success per consignment and completion day, with the
    order's membership flag and the pickup promise outcome.

    Keeps the joined rows of the pick-success-by-mode report completed on or
    after ``as_of``'s date minus ``lookback_days``, from ``sales`` if given.
    """
    floor = F.date_sub(timefns.ntz(timefns.resolve_as_of(as_of)).cast("date"), lookback_days)
    if sales is None:
        rows = fulfilment_lines(t, since=since, with_mode=True).withColumn("met", _met())
    else:
        rows = _attach_mode(sales, t)
    rows = rows.where(F.col("completed_ts").cast("date") >= floor)
    rows = rows.select(
        "fy_pw", "store_no", F.col("state_name").alias("state"),
        F.col("state_code").alias("state_abv"), F.col("is_member").alias("c_onepass"),
        "ofc_type", "con_no", F.col("completed_ts").cast("date").alias("fk_created_date"),
        "status", "reject_reason", "line_qty", "shipped_quantity", "net_micros", "met")
    keys = ["fy_pw", "store_no", "state", "state_abv", "c_onepass", "ofc_type", "con_no",
            "fk_created_date"]
    level1 = rows.groupBy(*keys, "status", "reject_reason").agg(
        F.count_distinct("con_no").alias("n"), F.sum("line_qty").alias("q"),
        F.sum("shipped_quantity").alias("s"), F.sum("net_micros").alias("net_micros"),
        F.max("met").alias("met"))
    con, assigned, completed = rules.gated_counts("ofc_type", "status", "reject_reason",
                                                  "n", "q", "s")
    level1 = level1.select(*keys, con.alias("con_count"), assigned.alias("p_qty"),
                           completed.alias("s_qty"), "net_micros", "met")
    return level1.groupBy(*keys).agg(
        F.max("met").cast("long").alias("cnc_sla_achieved_count"),
        F.sum("con_count").alias("con_count"),
        F.sum("p_qty").alias("day_p_qty"),
        F.sum("s_qty").alias("day_s_qty"),
        rules.from_micros(F.sum("net_micros")).alias("day_net_sales"))


def member_pickup_rollup(detail: DataFrame) -> DataFrame:
    """Pickup SLA, consignments, units and net sales per fiscal week, store,
    membership flag and fulfilment type, from picking detail rows."""
    keys = ["fy_pw", "store_no", "state", "state_abv", "c_onepass", "ofc_type"]
    agg = detail.groupBy(*keys).agg(
        F.sum("cnc_sla_achieved_count").alias("cnc_sla_achieved_count"),
        F.count_distinct("con_no").alias("count_con_no"),
        F.sum("con_count").alias("net_con_count"),
        F.sum("day_p_qty").alias("sum_unit_p_qty"),
        F.sum("day_s_qty").alias("sum_unit_s_qty"),
        rules.from_micros(F.sum(rules.to_micros("day_net_sales"))).alias("net_sales"))
    return agg.select("fy_pw", "store_no", "state", "state_abv", "c_onepass",
                      "cnc_sla_achieved_count", "count_con_no", "ofc_type", "net_con_count",
                      "sum_unit_p_qty", "sum_unit_s_qty", "net_sales")


def store_hourly_pick_load(t: Tables) -> DataFrame:
    """Picking load per fiscal week, store, store-local weekday and hour.

    For staffing pick shifts: each distinct live consignment row with a pick
    time, at each store on its live store path, counted at the store-local
    weekday (0 = Sunday) and hour of its pick, with the units of its distinct
    live lines. The fiscal week is that of the pick's source-zone date, as in
    the other reports. A store without a location keeps NULL weekday and hour.
    """
    c = (live(t.consignments).where(F.col("picked_ts").isNotNull())
         .select(F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"),
                 "warehouse_pk", "picked_ts").distinct())
    path = store_path(t).select("warehouse_pk", "store_no").distinct()
    c = c.join(path, "warehouse_pk", "inner")
    # Units are summed per consignment before the join, so a consignment with
    # many lines is combined map-side and joins as one row.
    lines = (live(t.consignment_lines)
             .select("pk", "consignment_pk", "quantity", "shipped_quantity").distinct()
             .groupBy("consignment_pk")
             .agg(F.sum("quantity").alias("q"), F.sum("shipped_quantity").alias("s")))
    x = c.join(lines, "consignment_pk", "left")
    x = attach_location(x, t, columns=("timezone",))
    x = attach_week(x, t, "picked_ts")
    local = timefns.store_local_time("picked_ts", "timezone")
    x = x.withColumn("_local", local)
    return x.groupBy(
        "fy_pw", "store_no", timefns.weekday0("_local").alias("local_weekday"),
        F.hour("_local").alias("local_hour"),
    ).agg(
        F.count_distinct("con_no").alias("consignments"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("units_assigned"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("units_completed"))
