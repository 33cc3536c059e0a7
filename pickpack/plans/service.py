"""Service-level reports: pickup promise SLA, holiday-adjusted packing SLA and
the store-local dispatch deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import rules, timefns
from pickpack.operators.dimensions import (
    attach_location,
    attach_week,
    decode,
    enum_codes,
    locations,
    store_path,
)
from pickpack.operators.holidays import holiday_days
from pickpack.operators.ranking import week_recency_rank
from pickpack.operators.versions import live
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables

# Pickup SLA ---------------------------------------------------------------------


def pickup_sla(t: Tables, as_of=None, since=config.DEFAULT_SINCE, until=None,
               min_window: int = config.PICKUP_MIN_WINDOW_MINUTES) -> DataFrame:
    """Pickups decided and ready by their promise, per fiscal week of the
    packed time, send date and store, sorted by send date.

    Counts live, uncancelled pickups with a promise sent since ``since``, of
    live orders not flagged as fraud, along the live store path. A pickup
    counts once its outcome is decided at ``as_of`` and when its promise
    window is at least ``min_window`` minutes.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    cond = ((F.col("sent_ts") >= timefns.ntz(since)) & F.col("cancelled_ts").isNull()
            & F.col("promise_ts").isNotNull())
    if until is not None:
        cond = cond & (F.col("sent_ts") <= timefns.ntz(until))
    c = live(t.consignments).where(cond).select(
        F.col("code").alias("con_no"), "order_pk", "warehouse_pk", "type_pk", "sent_ts",
        "ready_ts", "promise_ts", "packed_ts")
    c = decode(c, enum_codes(t), "type_pk", "ofc_type", "inner").where(
        F.col("ofc_type") == config.PICKUP_TYPE)
    o = live(t.sales_orders).where(rules.not_fraudulent()).select(
        F.col("pk").alias("_order_pk"), F.col("code").alias("ord_no"))
    c = c.join(o, c["order_pk"] == o["_order_pk"], "inner")
    c = c.join(store_path(t).select("warehouse_pk", "store_no"), "warehouse_pk", "inner")
    c = attach_week(c, t, "packed_ts")
    kept = c.select("fy_pw", "ord_no", "con_no", "sent_ts", "ready_ts", "store_no",
                    "promise_ts").distinct()
    kept = attach_location(kept, t, columns=("location_code", "location_name", "state_name"))
    kept = kept.where(
        F.col("state_name").isNotNull()
        & (timefns.minutes_between("sent_ts", "promise_ts") >= min_window)
        & (rules.pickup_decided("ready_ts", "promise_ts", as_of_col) == 1))
    out = kept.groupBy("fy_pw", F.col("sent_ts").cast("date").alias("stw_date"), "state_name",
                       "location_code", "location_name").agg(
        F.count("con_no").alias("total_con_count"),
        F.count_if(F.col("ready_ts") <= F.col("promise_ts")).alias("sla_achieved_count"))
    return out.select("fy_pw", "stw_date", "total_con_count", "state_name", "location_code",
                      "location_name", "sla_achieved_count").orderBy("stw_date")


def pickup_sla_period(t: Tables, as_of=None, since=config.DEFAULT_SINCE,
                      until="2024-04-27 00:00:00") -> DataFrame:
    """The pickup SLA report for pickups sent within a closed period."""
    return pickup_sla(t, as_of=as_of, since=since, until=until)


# Packing SLA ----------------------------------------------------------------------


def consignment_holiday_counts(t: Tables, as_of=None) -> DataFrame:
    """Public holidays of the store's state between each live consignment's
    send date and its end date (cancel, else packed, else ``as_of``).

    Holidays are counted as distinct dates, pooled over all live rows and
    stores of one consignment code; 0 when none match or no state is known.
    """
    as_of_day = timefns.ntz(timefns.resolve_as_of(as_of)).cast("date")
    c = live(t.consignments).select(
        F.col("code").alias("con_no"), "warehouse_pk",
        F.col("sent_ts").cast("date").alias("start_day"),
        F.coalesce(F.col("cancelled_ts").cast("date"), F.col("packed_ts").cast("date"),
                   as_of_day).alias("end_day"))
    states = store_path(t).select("warehouse_pk", "store_no").join(
        locations(t).select(F.col("location_code").alias("store_no"), "state_code"),
        "store_no", "inner").select("warehouse_pk", "state_code")
    states = t.small("warehouse_states", states, 200_000)
    spans = c.join(states, "warehouse_pk", "left")
    hol = holiday_days(t)
    hits = spans.join(
        hol,
        (spans["state_code"] == hol["holiday_state"])
        & (hol["holiday_date"] >= spans["start_day"]) & (hol["holiday_date"] <= spans["end_day"]),
        "left")
    return hits.groupBy("con_no").agg(F.count_distinct("holiday_date").alias("holiday_count"))


def delivery_population(t: Tables, holiday_counts: DataFrame | None,
                         require_hc: bool = False) -> DataFrame:
    """Live, uncancelled, started deliveries, with their holiday count when
    ``holiday_counts`` is given."""
    c = live(t.consignments).where(F.col("cancelled_ts").isNull()).select(
        F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"), "order_pk",
        "warehouse_pk", "shipping_address_pk", "status_pk", "type_pk", "sent_ts", "packed_ts")
    codes = enum_codes(t)
    c = decode(c, codes, "type_pk", "ofc_type", "inner")
    c = decode(c, codes, "status_pk", "status", "inner")
    c = c.where(rules.is_delivery("ofc_type") & rules.is_started("status"))
    if holiday_counts is None:
        return c
    hc = holiday_counts.select(F.col("con_no").alias("_hc_con_no"), "holiday_count")
    c = c.join(hc, c["con_no"] == hc["_hc_con_no"], "inner" if require_hc else "left")
    return c.drop("_hc_con_no").withColumn(
        "holiday_count", F.coalesce(F.col("holiday_count"), F.lit(0).cast("long")))


def _with_pack_flags(df: DataFrame, sla_days=config.PACK_SLA_DAYS) -> DataFrame:
    minutes = timefns.minutes_between("sent_ts", "packed_ts")
    return (df.withColumn("pack_minutes", minutes)
            .withColumn("pass_1day", rules.pack_pass("pack_minutes", "holiday_count", sla_days[0]))
            .withColumn("pass_2day", rules.pack_pass("pack_minutes", "holiday_count", sla_days[1])))


def delivery_pack_durations(t: Tables, as_of=None, holiday_counts: DataFrame | None = None) -> DataFrame:
    """Holiday-adjusted days from send to pack of each started, uncancelled
    delivery, with the one- and two-day pass flags (weekends count)."""
    hc = holiday_counts if holiday_counts is not None else consignment_holiday_counts(t, as_of)
    d = _with_pack_flags(delivery_population(t, hc, require_hc=False))
    elapsed = F.col("pack_minutes").cast("double") / 1440.0 - F.col("holiday_count")
    return d.select("consignment_pk", "con_no", "holiday_count",
                    elapsed.alias("elapsed_days"), "pass_1day", "pass_2day").distinct()


def delivery_in_flight_age(t: Tables, as_of=None, holiday_counts: DataFrame | None = None) -> DataFrame:
    """Holiday-adjusted age in days of each started, uncancelled delivery at
    ``as_of`` (negative when sent after it)."""
    as_of_text = timefns.resolve_as_of(as_of)
    hc = holiday_counts if holiday_counts is not None else consignment_holiday_counts(t, as_of_text)
    d = delivery_population(t, hc, require_hc=False)
    age = (timefns.minutes_between("sent_ts", timefns.ntz(as_of_text)).cast("double") / 1440.0
           - F.col("holiday_count"))
    return d.select("consignment_pk", "con_no", age.alias("current_age_days")).distinct()


def _delivery_rows(t: Tables, holiday_counts: DataFrame | None) -> DataFrame:
    """Joined rows of the packing SLA report before grouping: deliveries with
    a live order, a live store path, and live origin and destination
    addresses. Repeated joined rows are kept."""
    d = delivery_population(t, holiday_counts, require_hc=True)
    o = live(t.sales_orders).select(F.col("pk").alias("_order_pk"))
    d = d.join(o, d["order_pk"] == o["_order_pk"], "inner").drop("_order_pk")
    addresses = live(t.addresses)
    origin = addresses.select(F.col("pk").alias("store_address_pk"),
                              F.col("district").alias("from_state"))
    # Store addresses are bounded by the number of stores, so the store path
    # with its addresses stays a broadcast dimension.
    path = store_path(t).select("warehouse_pk", "store_no", "store_name", "store_address_pk")
    path = t.small("store_path_origin", path.join(origin, "store_address_pk", "inner"), 200_000)
    d = d.join(path, "warehouse_pk", "inner")
    dest = addresses.select(F.col("pk").alias("_dest_pk"), F.col("district").alias("dest_state"),
                            F.col("postcode").alias("dest_postcode"),
                            F.col("town").alias("dest_suburb"))
    return d.join(dest, d["shipping_address_pk"] == dest["_dest_pk"], "inner").drop("_dest_pk")


def delivery_addresses(t: Tables) -> DataFrame:
    """Origin state and destination state, postcode and suburb of each delivery
    in the packing SLA population; text is copied unchanged."""
    return _delivery_rows(t, None).where(F.col("con_no").isNotNull()).select(
        "consignment_pk", "con_no", "store_no", "from_state", "dest_state", "dest_postcode",
        "dest_suburb").distinct()


def delivery_pack_sla(t: Tables, as_of=None, holiday_counts: DataFrame | None = None,
                      sla_days=config.PACK_SLA_DAYS) -> DataFrame:
    """Deliveries packed within one and two days net of public holidays, per
    fiscal week of the packed date and store.

    The total counts distinct consignment codes; the passes sum the flags over
    every joined row, so the two-day figure includes the one-day figure.
    """
    hc = holiday_counts if holiday_counts is not None else consignment_holiday_counts(t, as_of)
    d = _with_pack_flags(_delivery_rows(t, hc), sla_days)
    d = attach_week(d, t, "packed_ts", columns=("accounting_year", "accounting_month_number",
                                                "financial_week_in_period", "fy_pw"))
    d = attach_location(d, t, columns=("state_name", "state_code"))
    out = d.groupBy(
        "accounting_year", "accounting_month_number", "financial_week_in_period", "fy_pw",
        "store_no", "store_name", F.col("state_name").alias("state"),
        F.col("state_code").alias("state_abv"),
    ).agg(
        F.count_distinct("con_no").alias("con_total_1day"),
        F.sum("pass_1day").cast("long").alias("con_pass_1day"),
        F.sum("pass_2day").cast("long").alias("con_pass_2day"))
    return out


# Dispatch deadline -------------------------------------------------------------------


def _local_times(df: DataFrame, zone: str = "timezone") -> DataFrame:
    return (df
            .withColumn("stw_tz_adj", timefns.store_local_time("sent_ts", zone))
            .withColumn("packed_tz_adj", timefns.store_local_time("packed_ts", zone))
            .withColumn("cancel_tz_adj", timefns.store_local_time("cancelled_ts", zone))
            .withColumn("day_of_wk", timefns.weekday0("stw_tz_adj"))
            .withColumn("tz_adj_due_ts", timefns.dispatch_due("stw_tz_adj"))
            .withColumn("c_failed_fulfilment_sla", timefns.dispatch_breach(
                "packed_tz_adj", "cancel_tz_adj", "tz_adj_due_ts")))


def dispatch_due_times(t: Tables) -> DataFrame:
    """Store-local send, pack and cancel times, the 15:00 dispatch due time and
    the breach flag of each live consignment at each store that owns it."""
    c = live(t.consignments).select(F.col("pk").alias("consignment_pk"), "warehouse_pk",
                                    "sent_ts", "packed_ts", "cancelled_ts")
    c = c.join(store_path(t).select("warehouse_pk", "store_no"), "warehouse_pk", "inner")
    c = c.drop("warehouse_pk").distinct()
    c = attach_location(c, t, columns=("timezone",))
    return _local_times(c).select(
        "consignment_pk", "store_no", "stw_tz_adj", "packed_tz_adj", "cancel_tz_adj",
        "day_of_wk", "tz_adj_due_ts", "c_failed_fulfilment_sla").distinct()


DISPATCH_COLUMNS = [
    "financial_year", "fy_pw", "fyp_rank", "store_no", "store_name", "ord_no", "con_no",
    "carrier", "state", "stw_date", "packed_date", "promise_date", "con_delivery_cost",
    "ofc_type", "con_count", "wk_p_qty", "wk_s_qty", "stw_tz_adj", "packed_tz_adj",
    "day_of_wk", "tz_adj_due_ts", "c_failed_fulfilment_sla",
]


def _dispatch_rows(t: Tables, floor) -> DataFrame:
    c = live(t.consignments).where(rules.completed_ts().cast("date") >= floor).select(
        F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"), "order_pk",
        "warehouse_pk", "status_pk", "type_pk", "carrier", "delivery_cost", "sent_ts",
        "packed_ts", "promise_ts", "cancelled_ts", rules.completed_ts().alias("completed_ts"))
    c = decode(c, enum_codes(t, True), "status_pk", "status", "inner").where(
        rules.is_started("status"))
    c = c.join(store_path(t).select("warehouse_pk", "store_no"), "warehouse_pk", "inner").where(
        F.col("store_no").isNotNull())
    c = decode(c, enum_codes(t, False), "type_pk", "ofc_type")
    o = live(t.sales_orders).where(rules.not_fraudulent()).select(
        F.col("pk").alias("_order_pk"), F.col("code").alias("ord_no"))
    c = c.join(o, c["order_pk"] == o["_order_pk"], "inner")
    # Lines only contribute their unit sums, so they are summed per
    # consignment before the join (sums over repeated joined rows are the
    # same either way, and a consignment with many lines is combined map-side).
    lines = live(t.consignment_lines).groupBy("consignment_pk").agg(
        F.sum("quantity").alias("q"), F.sum("shipped_quantity").alias("s"))
    x = c.join(lines, "consignment_pk", "inner")
    x = attach_location(x, t, columns=("location_code", "location_name", "state_code", "timezone"))
    x = attach_week(x, t, "completed_ts", columns=("fy_pw", "financial_year"))
    x = _local_times(x)
    keys = ["financial_year", "fy_pw", "location_code", "location_name", "ord_no", "con_no",
            "carrier", "state_code", "sent_ts", "packed_ts", "promise_ts", "delivery_cost",
            "ofc_type", "stw_tz_adj", "packed_tz_adj", "day_of_wk", "tz_adj_due_ts",
            "c_failed_fulfilment_sla", "status"]
    agg = x.groupBy(*keys).agg(F.count_distinct("con_no").alias("n"), F.sum("q").alias("q"),
                               F.sum("s").alias("s"))
    con, assigned, completed = rules.gated_counts("ofc_type", "status", None, "n", "q", "s",
                                                  customer_cancel=False)
    return agg.select(
        "financial_year", "fy_pw", F.col("location_code").alias("store_no"),
        F.col("location_name").alias("store_name"), "ord_no", "con_no", "carrier",
        F.col("state_code").alias("state"), F.col("sent_ts").alias("stw_date"),
        F.col("packed_ts").alias("packed_date"), F.col("promise_ts").alias("promise_date"),
        F.col("delivery_cost").alias("con_delivery_cost"), "ofc_type",
        con.alias("con_count"), assigned.alias("wk_p_qty"), completed.alias("wk_s_qty"),
        "stw_tz_adj", "packed_tz_adj", "day_of_wk", "tz_adj_due_ts", "c_failed_fulfilment_sla")


def dispatch_rows(t: Tables, since=config.DISPATCH_SINCE) -> DataFrame:
    """The rows of :func:`dispatch_deadline` without their fiscal week rank, for
    reports that don't need it. Nothing is written or run."""
    return _dispatch_rows(t, timefns.date_lit(since))


def _ranked(rows: DataFrame) -> DataFrame:
    # The rank depends on the weeks present in the result, so the rows are
    # written once and ranked from the table instead of being computed twice.
    out = week_recency_rank(materialize(rows, "dispatch-deadline"))
    return out.select(*DISPATCH_COLUMNS).withColumn("fyp_rank", F.col("fyp_rank").cast("int"))


def dispatch_deadline(t: Tables, since=config.DISPATCH_SINCE) -> DataFrame:
    """Per consignment completed since ``since``: store-local dispatch due time,
    breach flag and gated units, with the fiscal week rank."""
    return _ranked(dispatch_rows(t, since))


def dispatch_deadline_rolling(t: Tables, as_of=None,
                              lookback_days: int = config.PICKING_LOOKBACK_DAYS) -> DataFrame:
    """The dispatch deadline report over completions of the last
    ``lookback_days`` days before ``as_of``'s date (no upper bound)."""
    floor = F.date_sub(timefns.ntz(timefns.resolve_as_of(as_of)).cast("date"), lookback_days)
    # Few consignments are recent, so other lines go before any are shuffled.
    recent = live(t.consignments).where(rules.completed_ts().cast("date") >= floor) \
        .select(F.col("pk").alias("consignment_pk")).distinct()
    lines = t.consignment_lines.join(recent, "consignment_pk", "left_semi")
    return _ranked(_dispatch_rows(t.with_frames(consignment_lines=lines), floor))
