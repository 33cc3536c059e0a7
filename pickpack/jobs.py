"""Job entry points: ``name_job(spark, path)`` loads the tables stored under
``path`` and runs one report with its default parameters.

Reports that read the clock use :data:`pickpack.config.EXTRACT_AS_OF`, the
instant the extracts were taken, unless an ``as_of`` is passed.

The core reports are also published as views of their names, and the
snapshots and shared intermediate results as written tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pickpack import config
from pickpack.plans import consignments as cons
from pickpack.plans import (
    approx,
    derived,
    miss_risk,
    open_orders,
    orders,
    parcels,
    picking,
    quality,
    service,
    stock,
    views,
    workload,
)
from pickpack.sources.sinks import new_folder, publish_table, publish_view, shared_folder
from pickpack.sources.tables import load_tables

AS_OF = config.EXTRACT_AS_OF


def current_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_table(cons.current_orders(load_tables(spark, path)), "current_orders")


def current_consignments_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_table(cons.current_consignments(load_tables(spark, path)), "current_consignments")


def eligible_orders_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.eligible_orders(load_tables(spark, path))


def consignment_store_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.consignment_store(load_tables(spark, path))


def consignment_codes_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.consignment_codes(load_tables(spark, path))


def fiscal_week_labels_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.fiscal_week_labels(load_tables(spark, path))


def consignment_completion_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.consignment_completion(load_tables(spark, path))


def consignment_status_class_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.consignment_status_class(load_tables(spark, path))


def week_recency_rank_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.week_recency_rank(load_tables(spark, path))


def pickup_promise_outcomes_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return cons.pickup_promise_outcomes(load_tables(spark, path), as_of)


def gated_consignment_measures_job(spark: SparkSession, path: str) -> DataFrame:
    return cons.gated_consignment_measures(load_tables(spark, path))


def order_line_prices_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(picking.order_line_prices(load_tables(spark, path)), "order_line_prices")


def line_net_sales_job(spark: SparkSession, path: str) -> DataFrame:
    return picking.line_net_sales(load_tables(spark, path))


def pick_success_by_mode_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(picking.pick_success_by_mode(load_tables(spark, path)), "pick_success_by_mode")


def pick_success_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(picking.pick_success(load_tables(spark, path)), "pick_success")


def pick_success_period_job(spark: SparkSession, path: str) -> DataFrame:
    return picking.pick_success_period(load_tables(spark, path))


def open_order_units_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(picking.open_order_units(load_tables(spark, path)), "open_order_units")


def picking_detail_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return publish_table(picking.picking_detail(load_tables(spark, path), as_of=as_of), "picking_detail")


def store_hourly_pick_load_job(spark: SparkSession, path: str) -> DataFrame:
    return picking.store_hourly_pick_load(load_tables(spark, path))


def member_pickup_rollup_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    return publish_view(picking.member_pickup_rollup(picking.picking_detail(t, as_of=as_of)), "member_pickup_rollup")


def pickup_sla_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return publish_view(service.pickup_sla(load_tables(spark, path), as_of), "pickup_sla")


def pickup_sla_period_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return service.pickup_sla_period(load_tables(spark, path), as_of)


def consignment_holiday_counts_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return publish_table(service.consignment_holiday_counts(load_tables(spark, path), as_of), "consignment_holiday_counts")


def delivery_pack_durations_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return service.delivery_pack_durations(load_tables(spark, path), as_of)


def delivery_in_flight_age_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return service.delivery_in_flight_age(load_tables(spark, path), as_of)


def delivery_addresses_job(spark: SparkSession, path: str) -> DataFrame:
    return service.delivery_addresses(load_tables(spark, path))


def delivery_pack_sla_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return publish_view(service.delivery_pack_sla(load_tables(spark, path), as_of), "delivery_pack_sla")


def dispatch_due_times_job(spark: SparkSession, path: str) -> DataFrame:
    return service.dispatch_due_times(load_tables(spark, path))


def dispatch_deadline_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(service.dispatch_deadline(load_tables(spark, path)), "dispatch_deadline")


def dispatch_deadline_rolling_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return service.dispatch_deadline_rolling(load_tables(spark, path), as_of)


def open_order_ageing_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return publish_view(open_orders.open_order_ageing(load_tables(spark, path), as_of), "open_order_ageing")


def delivery_mode_share_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(orders.delivery_mode_share(load_tables(spark, path)), "delivery_mode_share")


def split_rate_job(spark: SparkSession, path: str) -> DataFrame:
    return publish_view(orders.split_rate(load_tables(spark, path)), "split_rate")


def report_views_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return views.report_views(load_tables(spark, path), as_of)


# Derived reports ------------------------------------------------------------------


def pick_success_rate_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.pick_success_rate(picking.pick_success(load_tables(spark, path)))


def pickup_sla_rate_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return derived.pickup_sla_rate(service.pickup_sla(load_tables(spark, path), as_of))


def delivery_pack_sla_rate_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return derived.delivery_pack_sla_rate(service.delivery_pack_sla(load_tables(spark, path), as_of))


def dispatch_breach_rate_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.dispatch_breach_rate(service.dispatch_rows(load_tables(spark, path)))


def delivery_mode_mix_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.delivery_mode_mix(orders.delivery_mode_share(load_tables(spark, path)))


def split_rate_by_state_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.split_rate_by_state(load_tables(spark, path))


def store_week_scorecard_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    return derived.store_week_scorecard(
        service.pickup_sla(t, as_of), service.delivery_pack_sla(t, as_of),
        picking.pick_success(t), service.dispatch_rows(t))


def state_week_scorecard_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    return derived.state_week_scorecard(
        service.pickup_sla(t, as_of), service.delivery_pack_sla(t, as_of), picking.pick_success(t))


def open_order_age_buckets_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return derived.open_order_age_buckets(
        open_orders.open_order_ageing(load_tables(spark, path), as_of))


def oldest_open_consignments_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return derived.oldest_open_consignments(
        open_orders.open_order_ageing(load_tables(spark, path), as_of))


def net_sales_by_state_week_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.net_sales_by_state_week(picking.pick_success_by_mode(load_tables(spark, path)))


def psr_week_over_week_job(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return derived.psr_week_over_week(t, picking.pick_success(t))


def carrier_dispatch_performance_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.carrier_dispatch_performance(service.dispatch_rows(load_tables(spark, path)))


def member_pickup_share_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    t = load_tables(spark, path)
    return derived.member_pickup_share(
        picking.member_pickup_rollup(picking.picking_detail(t, as_of=as_of)))


def unfulfilled_units_job(spark: SparkSession, path: str) -> DataFrame:
    return derived.unfulfilled_units(picking.pick_success(load_tables(spark, path)))


def customer_cancel_sales_job(spark: SparkSession, path: str) -> DataFrame:
    return picking.customer_cancel_sales(load_tables(spark, path))


# Parcels, stock and workload --------------------------------------------------------


def carrier_transit_sla_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return parcels.carrier_transit_sla(load_tables(spark, path), as_of)


def pickup_collection_lag_job(spark: SparkSession, path: str) -> DataFrame:
    return parcels.pickup_collection_lag(load_tables(spark, path))


def perfect_order_rate_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return parcels.perfect_order_rate(load_tables(spark, path), as_of)


def reorder_after_late_delivery_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return parcels.reorder_after_late_delivery(load_tables(spark, path), as_of)


def product_short_picks_job(spark: SparkSession, path: str) -> DataFrame:
    return stock.product_short_picks(load_tables(spark, path))


def split_product_pairs_job(spark: SparkSession, path: str) -> DataFrame:
    return stock.split_product_pairs(load_tables(spark, path))


def store_backlog_daily_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return workload.store_backlog_daily(load_tables(spark, path), as_of)


def store_workload_forecast_job(spark: SparkSession, path: str, as_of=config.FORECAST_AS_OF) -> DataFrame:
    """The forecast for the last two weeks of the extract, so that it can be compared with what came."""
    return workload.store_workload_forecast(load_tables(spark, path), as_of)


def pickup_miss_risk_job(spark: SparkSession, path: str, as_of=AS_OF) -> DataFrame:
    return miss_risk.pickup_miss_risk(load_tables(spark, path), as_of)


# Data quality ------------------------------------------------------------------------


def consignments_without_store_job(spark: SparkSession, path: str) -> DataFrame:
    return quality.consignments_without_store(load_tables(spark, path))


def orphan_consignment_lines_job(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_consignment_lines(load_tables(spark, path))


def duplicate_current_versions_job(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_current_versions(load_tables(spark, path))


def milestone_order_violations_job(spark: SparkSession, path: str) -> DataFrame:
    return quality.milestone_order_violations(load_tables(spark, path))


def validate_inputs_job(spark: SparkSession, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate the inputs under ``path``; failing rows go to
    ``quarantine_path``, by default a fresh folder in the shared folder."""
    target = quarantine_path or new_folder(spark, "quarantine")
    return quality.validate_inputs(load_tables(spark, path), target)


# Approximate reports -------------------------------------------------------------------


def approx_delivery_mode_share_job(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_delivery_mode_share(load_tables(spark, path))


def approx_split_rate_job(spark: SparkSession, path: str) -> DataFrame:
    return approx.approx_split_rate(load_tables(spark, path))


def pack_time_percentiles_job(spark: SparkSession, path: str) -> DataFrame:
    return approx.pack_time_percentiles(load_tables(spark, path))


# Refresh ------------------------------------------------------------------------------


def refresh_reports_job(spark: SparkSession, path: str, as_of=AS_OF, target: str | None = None) -> DataFrame:
    """Write every report for ``as_of`` as tables under ``target``, by default
    a folder per input snapshot below the shared folder; reruns resume."""
    from pickpack.plans import refresh

    snapshot = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    folder = target or f"{shared_folder(spark)}/reports/{snapshot}"
    return refresh.refresh_reports(load_tables(spark, path), folder, as_of)


# Streaming ----------------------------------------------------------------------------


def consignment_versions_upsert_job(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream the consignment versions under ``path`` into a table keyed by
    ``pk`` until all available rows have arrived, and return the table."""
    from pickpack.streaming import sources, upsert

    folder = folder or new_folder(spark, "consignment-upsert")
    versions = sources.stream_table(spark, path, "consignments")
    upsert.start_upsert(versions, folder).awaitTermination()
    return upsert.current_table(versions, folder).read()


def open_consignments_live_job(spark: SparkSession, path: str, as_of=AS_OF,
                               folder: str | None = None) -> DataFrame:
    """Maintain the open-order ageing list from the streamed consignments."""
    from pickpack.streaming import live_reports, sources

    folder = folder or new_folder(spark, "open-consignments")
    t = load_tables(spark, path)
    stream = sources.stream_table(spark, path, "consignments")
    q = live_reports.start_incremental(t, stream, live_reports.open_orders_batch, folder, as_of=as_of)
    q.awaitTermination()
    return live_reports.read_current(spark, folder, live_reports.OPEN_ORDERS)


def pick_success_streaming_job(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Keep pick success current while consignments and their lines stream in."""
    from pickpack.streaming import live_reports, sources

    folder = folder or new_folder(spark, "pick-success-stream")
    t = load_tables(spark, path)
    stream = live_reports.envelope(sources.stream_table(spark, path, "consignments"),
                                   sources.stream_table(spark, path, "consignment_lines"))
    q = live_reports.start_incremental(t, stream, live_reports.pick_success_batch, folder)
    q.awaitTermination()
    return live_reports.read_pick_success(spark, folder)


def pickup_sla_streaming_job(spark: SparkSession, path: str, as_of=AS_OF,
                             folder: str | None = None) -> DataFrame:
    """Keep the pickup SLA current while consignments stream in."""
    from pickpack.streaming import live_reports, sources

    folder = folder or new_folder(spark, "pickup-sla-stream")
    t = load_tables(spark, path)
    stream = sources.stream_table(spark, path, "consignments")
    q = live_reports.start_incremental(t, stream, live_reports.pickup_sla_batch, folder, as_of=as_of)
    q.awaitTermination()
    return live_reports.read_current(spark, folder, live_reports.PICKUP_SLA)


def overdue_parcels_live_job(spark: SparkSession, path: str, as_of=AS_OF, folder: str | None = None) -> DataFrame:
    """Maintain the list of overdue parcels from the streamed parcel scans."""
    from pickpack.streaming import parcels as live_parcels
    from pickpack.streaming import sources

    folder = folder or new_folder(spark, "overdue-parcels")
    t = load_tables(spark, path)
    q = live_parcels.start_overdue(t, sources.stream_table(spark, path, "parcel_events"), folder, as_of)
    q.awaitTermination()
    return live_parcels.overdue_table(t, folder).read()
