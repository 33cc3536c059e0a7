"""Reports derived from the core reports: rates, mixes, scorecards, ageing
buckets, top-k lists and week-over-week changes.

Each takes the core report's rows (a DataFrame) so a caller that already has
them, for example from a written table, does not recompute them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import rules
from pickpack.operators.dimensions import calendar, locations, store_path
from pickpack.plans import orders
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables


def _ratio(num, den) -> F.Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def pick_success_rate(pick_success: DataFrame) -> DataFrame:
    """Units completed over units assigned per fiscal week, store and type."""
    agg = pick_success.groupBy("fy_pw", "store_no", "state_abv", "ofc_type").agg(
        F.sum("units_assigned").alias("units_assigned"),
        F.sum("units_completed").alias("units_completed"))
    psr = F.when(F.col("units_assigned") != 0, _ratio("units_completed", "units_assigned"))
    return agg.withColumn("psr", psr)


def pickup_sla_rate(pickup_sla: DataFrame) -> DataFrame:
    """Share of decided pickups ready by their promise per fiscal week and store."""
    agg = pickup_sla.groupBy("fy_pw", "location_code", "location_name", "state_name").agg(
        F.sum("total_con_count").alias("total"), F.sum("sla_achieved_count").alias("achieved"))
    return agg.withColumn("sla_rate", _ratio("achieved", "total"))


def delivery_pack_sla_rate(pack_sla: DataFrame) -> DataFrame:
    """One- and two-day packing pass rates per fiscal week and store (not
    capped: repeated joined rows can push them above 1)."""
    agg = pack_sla.groupBy("fy_pw", "store_no", "state_abv").agg(
        F.sum("con_total_1day").alias("total"), F.sum("con_pass_1day").alias("pass_1day"),
        F.sum("con_pass_2day").alias("pass_2day"))
    return (agg.withColumn("rate_1day", _ratio("pass_1day", "total"))
            .withColumn("rate_2day", _ratio("pass_2day", "total")))


def dispatch_breach_rate(dispatch: DataFrame) -> DataFrame:
    """Share of counted consignments dispatched after their store-local due
    time, per fiscal week, store and type."""
    counted = dispatch.where(F.col("con_count") > 0)
    agg = counted.groupBy("fy_pw", "store_no", "state", "ofc_type").agg(
        F.count_distinct("con_no").alias("consignments"),
        F.count_distinct(F.when(F.col("c_failed_fulfilment_sla") == 1, F.col("con_no")))
        .alias("breaches"))
    return agg.withColumn("breach_rate", _ratio("breaches", "consignments"))


def delivery_mode_mix(mode_share: DataFrame) -> DataFrame:
    """Each delivery mode's share of the week's orders. The window runs over
    the report's rows, one per week and mode."""
    week = Window.partitionBy("fy_pw")
    return mode_share.select(
        "fy_pw", "delivery_mode", "count_ord_no",
        (F.col("count_ord_no").cast("double") / F.sum("count_ord_no").over(week))
        .alias("order_share"))


def warehouse_states(t: Tables) -> DataFrame:
    """``(warehouse_pk, state_code)`` of every location on a live store path."""
    loc = locations(t).select(F.col("location_code").alias("store_no"), "state_code")
    states = store_path(t).select("warehouse_pk", "store_no").join(loc, "store_no", "inner")
    return t.small("warehouse_states", states.select("warehouse_pk", "state_code"), 200_000)


def split_rate_by_state(t: Tables, since=config.DEFAULT_SINCE) -> DataFrame:
    """Consignments per order per fiscal week and store state; an order split
    across states counts in each."""
    rows = orders.split_rows(t, since).join(warehouse_states(t), "warehouse_pk", "left")
    agg = rows.groupBy("fy_pw", F.col("state_code").alias("state_abv")).agg(
        F.count_distinct("ord_no").alias("ordno"), F.count_distinct("con_no").alias("conno"))
    return agg.withColumn("splits", _ratio("conno", "ordno"))


def _union_measures(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Stack per-key measure frames (each one row per key) with NULL-padded
    columns and combine them with one aggregation instead of outer joins."""
    padded = []
    for df in parts:
        cols = [F.col(k) for k in keys]
        cols += [F.col(m) if m in df.columns else F.lit(None).cast(_TYPES[m]).alias(m)
                 for m in measures]
        padded.append(df.select(*cols))
    stacked = reduce(DataFrame.unionByName, padded)
    return stacked.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


_TYPES = {
    "pickups_total": "long", "pickups_on_time": "long", "deliveries_total": "long",
    "deliveries_pass_1day": "long", "deliveries_pass_2day": "long", "units_assigned": "long",
    "units_completed": "long", "net_sales": "double", "dispatch_counted": "long",
    "dispatch_breaches": "long",
}


def _sum_sales(col: str) -> F.Column:
    return rules.from_micros(F.sum(rules.to_micros(col)))


def store_week_scorecard(pickup: DataFrame, pack: DataFrame, picks: DataFrame,
                         dispatch: DataFrame) -> DataFrame:
    """One row per store and fiscal week with pickup SLA, packing SLA, pick
    success and dispatch breaches. A measure is NULL when its report has no
    row for that store and week."""
    keys = ["fy_pw", "store_no"]
    known = F.col("fy_pw").isNotNull() & F.col("store_no").isNotNull()
    p1 = pickup.withColumnRenamed("location_code", "store_no").where(known).groupBy(*keys).agg(
        F.sum("total_con_count").alias("pickups_total"),
        F.sum("sla_achieved_count").alias("pickups_on_time"))
    p2 = pack.where(known).groupBy(*keys).agg(
        F.sum("con_total_1day").alias("deliveries_total"),
        F.sum("con_pass_1day").alias("deliveries_pass_1day"))
    p3 = picks.where(known).groupBy(*keys).agg(
        F.sum("units_assigned").alias("units_assigned"),
        F.sum("units_completed").alias("units_completed"),
        _sum_sales("wk_net_sales").alias("net_sales"))
    counted = F.when(F.col("con_count") > 0, F.col("con_no"))
    p4 = dispatch.where(known).groupBy(*keys).agg(
        F.count_distinct(counted).alias("dispatch_counted"),
        F.count_distinct(F.when(F.col("c_failed_fulfilment_sla") == 1, counted))
        .alias("dispatch_breaches"))
    measures = ["pickups_total", "pickups_on_time", "deliveries_total", "deliveries_pass_1day",
                "units_assigned", "units_completed", "net_sales", "dispatch_counted",
                "dispatch_breaches"]
    return _union_measures([p1, p2, p3, p4], keys, measures)


def state_week_scorecard(pickup: DataFrame, pack: DataFrame, picks: DataFrame) -> DataFrame:
    """One row per state and fiscal week with pickup SLA, packing SLA and pick
    success. A measure is NULL when its report has no row for that state and
    week."""
    keys = ["fy_pw", "state"]
    known = F.col("fy_pw").isNotNull() & F.col("state").isNotNull()
    p1 = pickup.withColumnRenamed("state_name", "state").where(known).groupBy(*keys).agg(
        F.sum("total_con_count").alias("pickups_total"),
        F.sum("sla_achieved_count").alias("pickups_on_time"))
    p2 = pack.where(known).groupBy(*keys).agg(
        F.sum("con_total_1day").alias("deliveries_total"),
        F.sum("con_pass_1day").alias("deliveries_pass_1day"),
        F.sum("con_pass_2day").alias("deliveries_pass_2day"))
    p3 = picks.where(known).groupBy(*keys).agg(
        F.sum("units_assigned").alias("units_assigned"),
        F.sum("units_completed").alias("units_completed"),
        _sum_sales("wk_net_sales").alias("net_sales"))
    measures = ["pickups_total", "pickups_on_time", "deliveries_total", "deliveries_pass_1day",
                "deliveries_pass_2day", "units_assigned", "units_completed", "net_sales"]
    return _union_measures([p1, p2, p3], keys, measures)


def open_order_age_buckets(ageing: DataFrame) -> DataFrame:
    """Open consignments by state, type and order-age bucket."""
    age = F.col("order_age")
    bucket = (F.when(age <= 1, "0-1").when(age <= 3, "2-3").when(age <= 7, "4-7")
              .when(age <= 14, "8-14").when(age.isNotNull(), "15+"))
    return ageing.groupBy("state_abv", "ofc_type", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("conno").alias("consignments"))


def oldest_open_consignments(ageing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` oldest open consignments per state, ties broken by code.

    The row-number filter lets Spark keep only the top ``k`` rows of each
    state in every partition before the shuffle, so a state holding most of
    the rows never lands whole in one task.
    """
    per_con = ageing.groupBy("state_abv", "conno").agg(
        F.max("order_age").alias("order_age"), F.min("ofc_type").alias("ofc_type"))
    w = Window.partitionBy("state_abv").orderBy(F.col("order_age").desc(), F.col("conno").asc())
    ranked = per_con.withColumn("age_rank", F.row_number().over(w)).where(F.col("age_rank") <= k)
    return ranked.select("state_abv", F.col("age_rank").cast("int"), "conno", "order_age",
                         "ofc_type")


def net_sales_by_state_week(pick_by_mode: DataFrame) -> DataFrame:
    """Net sales (tax excluded, not gated) and consignments per fiscal week,
    state and delivery mode."""
    return pick_by_mode.groupBy("fy_pw", "state_abv", "delivery_mode").agg(
        _sum_sales("wk_net_sales").alias("net_sales"),
        F.sum("consignments").alias("consignments"))


def previous_week(t: Tables) -> DataFrame:
    """``(fy_pw, prev_fy_pw)``: the label of the day seven days before each
    fiscal week's first day."""
    cal = calendar(t).select("cal_date", "fy_pw")
    first = cal.groupBy("fy_pw").agg(F.min("cal_date").alias("first_day"))
    prev = cal.select(F.col("cal_date").alias("_prev_day"), F.col("fy_pw").alias("prev_fy_pw"))
    out = first.join(prev, F.date_sub(first["first_day"], 7) == prev["_prev_day"], "left")
    return t.small("previous_week", out.select("fy_pw", "prev_fy_pw"), 100_000)


def psr_week_over_week(t: Tables, pick_success: DataFrame) -> DataFrame:
    """Each store's weekly pick success rate with the previous fiscal week's
    rate and the change."""
    known = pick_success.where(F.col("fy_pw").isNotNull() & F.col("store_no").isNotNull())
    wk = known.groupBy("store_no", "fy_pw").agg(
        F.sum("units_assigned").alias("units_assigned"),
        F.sum("units_completed").alias("units_completed"))
    wk = wk.withColumn("psr", F.when(F.col("units_assigned") != 0,
                                     _ratio("units_completed", "units_assigned")))
    # The weekly rates are written once and joined with themselves, so the
    # pick-success plan behind them runs once.
    wk = materialize(wk.join(previous_week(t), "fy_pw", "left"), "psr-week-over-week")
    prev = wk.select(F.col("store_no").alias("_p_store"), F.col("fy_pw").alias("_p_week"),
                     F.col("psr").alias("prev_psr"))
    out = wk.join(prev, (wk["store_no"] == prev["_p_store"]) & (wk["prev_fy_pw"] == prev["_p_week"]),
                  "left")
    return out.select("store_no", "fy_pw", "units_assigned", "units_completed", "psr", "prev_psr",
                      (F.col("psr") - F.col("prev_psr")).alias("psr_change"))


def carrier_dispatch_performance(dispatch: DataFrame) -> DataFrame:
    """Dispatch breaches and mean delivery cost per carrier and fiscal week,
    for counted deliveries. Carrier names are compared trimmed and upper-case."""
    rows = dispatch.where(rules.is_delivery("ofc_type") & (F.col("con_count") > 0)).select(
        "fy_pw", F.upper(F.trim("carrier")).alias("carrier_key"), "con_no",
        "con_delivery_cost", "c_failed_fulfilment_sla")
    pairs = rows.groupBy("fy_pw", "carrier_key", "con_no", "con_delivery_cost").agg(
        F.max("c_failed_fulfilment_sla").alias("failed"))
    return pairs.groupBy("fy_pw", "carrier_key").agg(
        F.count_distinct("con_no").alias("consignments"),
        F.count_distinct(F.when(F.col("failed") == 1, F.col("con_no"))).alias("breaches"),
        F.avg(F.col("con_delivery_cost").cast("double")).alias("avg_cost"))


def member_pickup_share(rollup: DataFrame) -> DataFrame:
    """Share of a store's weekly consignments that belong to member orders."""
    agg = rollup.groupBy("fy_pw", "store_no").agg(
        F.sum(F.when(F.col("c_onepass") == 1, F.col("count_con_no")).otherwise(0))
        .alias("member_consignments"),
        F.sum("count_con_no").alias("all_consignments"))
    return agg.withColumn("member_share", F.when(
        F.col("all_consignments") != 0, _ratio("member_consignments", "all_consignments")))


def unfulfilled_units(pick_success: DataFrame) -> DataFrame:
    """Units assigned but not completed per completion date, store and type
    (negative values are kept)."""
    agg = pick_success.groupBy("fk_created_date", "store_no", "ofc_type").agg(
        F.sum("units_assigned").alias("units_assigned"),
        F.sum("units_completed").alias("units_completed"))
    short = F.coalesce(F.col("units_assigned"), F.lit(0)) - F.coalesce(F.col("units_completed"),
                                                                       F.lit(0))
    return agg.withColumn("short_units", short.cast("long"))
