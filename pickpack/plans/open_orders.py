"""Open-order ageing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import timefns
from pickpack.operators.dimensions import (
    attach_location,
    attach_week,
    decode,
    enum_codes,
    store_path,
)
from pickpack.operators.versions import live
from pickpack.sources.tables import Tables


def open_order_ageing(t: Tables, as_of=None, min_year: int = config.OPEN_ORDER_MIN_YEAR) -> DataFrame:
    """Every open consignment of orders created in accounting year
    ``min_year`` or later, with its order's age in days at ``as_of``.

    The store path, status, type and location are looked up over every
    version of those tables, so stale versions repeat rows; there is no
    de-duplication. A consignment without a store keeps NULL state columns.
    """
    as_of_day = timefns.ntz(timefns.resolve_as_of(as_of)).cast("date")
    c = live(t.consignments).where(F.col("cancelled_ts").isNull()).select(
        F.col("code").alias("conno"), "order_pk", "warehouse_pk", "status_pk", "type_pk")
    o = live(t.sales_orders).select(F.col("pk").alias("_order_pk"), "created_ts")
    x = c.join(o, c["order_pk"] == o["_order_pk"], "inner")
    x = attach_week(x, t, "created_ts", columns=("fy_pw", "accounting_year"), how="inner")
    x = x.where(F.col("accounting_year") >= min_year)
    x = x.join(store_path(t, current_only=False).select("warehouse_pk", "store_no"),
               "warehouse_pk", "left")
    codes = enum_codes(t, current_only=False)
    x = decode(x, codes, "status_pk", "status", "inner")
    x = x.where(~F.col("status").isin(*config.CLOSED_STATUSES))
    x = decode(x, codes, "type_pk", "ofc_type")
    x = attach_location(x, t, columns=("state_name", "state_code"))
    return x.select(
        "fy_pw", F.col("state_name").alias("state"), F.col("state_code").alias("state_abv"),
        "ofc_type", F.datediff(as_of_day, F.col("created_ts").cast("date")).alias("order_age"),
        "conno")
