"""The reports as views that users select from by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack.plans import open_orders, orders, picking, service
from pickpack.sources.sinks import materialize, publish_view
from pickpack.sources.tables import Tables


def publish_reports(t: Tables, as_of=None) -> list[str]:
    """Publish the eleven core reports as views, replacing those that exist, and return their names."""
    sales = materialize(picking.consignment_sales(t), "consignment-sales")
    reports = {
        "order_line_prices": picking.order_line_prices(t),
        "pickup_sla": service.pickup_sla(t, as_of),
        "member_pickup_rollup": picking.member_pickup_rollup(picking.picking_detail(t, as_of=as_of, sales=sales)),
        "delivery_pack_sla": service.delivery_pack_sla(t, as_of),
        "delivery_mode_share": orders.delivery_mode_share(t),
        "dispatch_deadline": service.dispatch_deadline(t),
        "open_order_ageing": open_orders.open_order_ageing(t, as_of),
        "open_order_units": picking.open_order_units(t),
        "pick_success_by_mode": picking.pick_success_by_mode(t, sales=sales),
        "pick_success": picking.pick_success(t, sales=sales),
        "split_rate": orders.split_rate(t),
    }
    for name, report in reports.items():
        publish_view(report, name)
    return list(reports)


def _columns_of(view: DataFrame, name: str) -> DataFrame:
    """One row per column of ``view``, counted in one pass over it."""
    filled = [F.count(F.col(c)).alias(f"filled_{i}") for i, c in enumerate(view.columns)]
    counts = view.agg(F.count(F.lit(1)).alias("row_count"), *filled)
    columns = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c.lower()).alias("column_name"),
                 F.col(f"filled_{i}").alias("filled"))
        for i, c in enumerate(view.columns)])
    return (counts.select("row_count", F.explode(columns).alias("c"))
            .select(F.lit(name).alias("view_name"), "c.position", "c.column_name", "row_count", "c.filled"))


def report_views(t: Tables, as_of=None) -> DataFrame:
    """Publish the core reports and list what each view holds: its columns in
    order, its rows, and how many of them have a value in the column."""
    names = publish_reports(t, as_of)
    return reduce(DataFrame.unionByName, [_columns_of(t.spark.table(n), n) for n in names])
