"""Refresh every report for one ``as_of`` into named tables, resumably.

Each report is written to its own attempt folder
``<target>/<report>/as_of=<stamp>/attempt=<id>``. Only after Spark has
committed the files is a one-row entry ``(report, as_of, row_count, path)``
written to the manifest ``<target>/_manifest/<report>.<stamp>``. A
reader takes a table's location from the manifest, so a write interrupted
midway is never seen, and a rerun with the same ``as_of`` skips every report
whose manifest entry exists. Row counts are read back from the committed
files. Downstream reports read their inputs back from the committed tables,
which also cuts their lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pickpack.functions import timefns
from pickpack.plans import open_orders, orders, picking, service
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables

# Reports written, in dependency order.
REPORTS = [
    "order_line_prices",
    "consignment_holiday_counts",
    "picking_detail",
    "pickup_sla",
    "member_pickup_rollup",
    "delivery_pack_sla",
    "delivery_mode_share",
    "dispatch_deadline",
    "open_order_ageing",
    "open_order_units",
    "pick_success_by_mode",
    "pick_success",
    "split_rate",
]


def _stamp(as_of_text: str) -> str:
    return as_of_text.replace("-", "").replace(":", "").replace(" ", "T").split(".")[0]


def read_manifest(spark: SparkSession, target: str, as_of_text: str | None = None) -> DataFrame | None:
    """Committed tables under ``target`` (optionally of one ``as_of``)."""
    try:
        m = spark.read.option("recursiveFileLookup", "true").parquet(f"{target}/_manifest")
    except AnalysisException:
        return None
    if as_of_text is not None:
        m = m.where(F.col("as_of") == timefns.ntz(as_of_text))
    return m


def _committed(spark: SparkSession, target: str, as_of_text: str) -> dict[str, tuple[str, int]]:
    m = read_manifest(spark, target, as_of_text)
    if m is None:
        return {}
    return {r["report"]: (r["path"], r["row_count"])
            for r in m.select("report", "path", "row_count").collect()}


def _sales(t: Tables, inputs: dict[str, DataFrame]) -> DataFrame:
    """Sales per consignment, written when the first report needs them."""
    if "consignment_sales" not in inputs:
        inputs["consignment_sales"] = materialize(picking.consignment_sales(t), "consignment-sales")
    return inputs["consignment_sales"]


def _build(name: str, t: Tables, inputs: dict[str, DataFrame], as_of_text: str) -> DataFrame:
    if name == "order_line_prices":
        return picking.order_line_prices(t)
    if name == "consignment_holiday_counts":
        return service.consignment_holiday_counts(t, as_of_text)
    if name == "picking_detail":
        return picking.picking_detail(t, as_of=as_of_text, sales=_sales(t, inputs))
    if name == "pickup_sla":
        return service.pickup_sla(t, as_of_text)
    if name == "member_pickup_rollup":
        return picking.member_pickup_rollup(inputs["picking_detail"])
    if name == "delivery_pack_sla":
        return service.delivery_pack_sla(t, as_of_text, inputs["consignment_holiday_counts"])
    if name == "delivery_mode_share":
        return orders.delivery_mode_share(t)
    if name == "dispatch_deadline":
        return service.dispatch_deadline(t)
    if name == "open_order_ageing":
        return open_orders.open_order_ageing(t, as_of_text)
    if name == "open_order_units":
        return picking.open_order_units(t)
    if name == "pick_success_by_mode":
        return picking.pick_success_by_mode(t, sales=_sales(t, inputs))
    if name == "pick_success":
        return picking.pick_success(t, sales=_sales(t, inputs))
    if name == "split_rate":
        return orders.split_rate(t)
    raise KeyError(name)


def refresh_reports(t: Tables, target: str, as_of=None) -> DataFrame:
    """Compute every report for ``as_of`` and write each as a table under
    ``target``; returns ``(report, as_of, row_count)`` per table.

    Rerun after a stop with the same ``as_of``, it writes only the tables not
    yet committed and returns the same rows.
    """
    spark = t.spark
    as_of_text = timefns.resolve_as_of(as_of)
    stamp = _stamp(as_of_text)
    target = target.rstrip("/")
    done = _committed(spark, target, as_of_text)
    inputs: dict[str, DataFrame] = {}
    for name in REPORTS:
        if name not in done:
            path = f"{target}/{name}/as_of={stamp}/attempt={uuid.uuid4().hex}"
            _build(name, t, inputs, as_of_text).write.mode("errorifexists").parquet(path)
            count = spark.read.parquet(path).count()
            entry = spark.createDataFrame(
                [(name, path, count)], "report string, path string, row_count long"
            ).withColumn("as_of", timefns.ntz(as_of_text))
            entry.write.mode("overwrite").parquet(f"{target}/_manifest/{name}.{stamp}")
            done[name] = (path, count)
        inputs[name] = spark.read.parquet(done[name][0])
    m = read_manifest(spark, target, as_of_text)
    return m.select("report", "as_of", "row_count")


def read_report(spark: SparkSession, target: str, name: str, as_of) -> DataFrame:
    """A committed report table, located through the manifest."""
    as_of_text = timefns.resolve_as_of(as_of)
    done = _committed(spark, target.rstrip("/"), as_of_text)
    if name not in done:
        raise KeyError(f"{name} has no committed table for {as_of_text}")
    return spark.read.parquet(done[name][0])
