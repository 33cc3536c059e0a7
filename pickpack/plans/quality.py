"""Data-quality checks on the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack.operators.dimensions import enum_codes, locations, store_path
from pickpack.operators.versions import FLAGS, is_live, live
from pickpack.sources.schemas import EXTRACT_TABLES, VERSIONED
from pickpack.sources.tables import Tables


def consignments_without_store(t: Tables) -> DataFrame:
    """Live consignments no report can place: no live store path
    (``no_store``), or a store number with no location (``no_location``)."""
    c = live(t.consignments).select(F.col("pk").alias("consignment_pk"),
                                    F.col("code").alias("con_no"), "warehouse_pk")
    path = store_path(t).select("warehouse_pk", "store_no")
    no_store = (c.join(path, "warehouse_pk", "left_anti")
                .select("consignment_pk", "con_no", "warehouse_pk",
                        F.lit(None).cast("string").alias("store_no"),
                        F.lit("no_store").alias("reason")))
    loc = locations(t).select(F.col("location_code").alias("store_no"))
    unplaced = path.join(loc, "store_no", "left_anti")
    no_location = (c.join(unplaced, "warehouse_pk", "inner")
                   .select("consignment_pk", "con_no", "warehouse_pk", "store_no",
                           F.lit("no_location").alias("reason")))
    return no_store.unionByName(no_location).distinct()


def orphan_consignment_lines(t: Tables) -> DataFrame:
    """Live consignment lines whose consignment or order line is missing
    (``no_consignment``, ``no_order_line``), or whose consignment and order
    line belong to different orders (``other_order``)."""
    # All versions of a key become one row with its orders, so each table is shuffled by key
    # once, and repeated lines are only looked for among those with a problem.
    def orders_of(table: DataFrame, key: str, orders: str) -> DataFrame:
        return live(table).groupBy(F.col("pk").alias(key)).agg(F.collect_set("order_pk").alias(orders))

    x = (live(t.consignment_lines).select("pk", "consignment_pk", "order_line_pk")
         .join(orders_of(t.consignments, "consignment_pk", "_c_orders"), "consignment_pk", "left")
         .join(orders_of(t.order_lines, "order_line_pk", "_ol_orders"), "order_line_pk", "left"))
    problems = F.array(
        F.when(F.col("_c_orders").isNull(), F.lit("no_consignment")),
        F.when(F.col("_ol_orders").isNull(), F.lit("no_order_line")),
        F.when(~F.arrays_overlap("_c_orders", "_ol_orders"), F.lit("other_order")))
    return (x.select("pk", "consignment_pk", "order_line_pk", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()).distinct())


DUPLICATE_TABLES = ("sales_orders", "order_lines", "consignments", "consignment_lines",
                    "addresses", "stores", "enum_values")


def duplicate_current_versions(t: Tables) -> DataFrame:
    """Keys with two or more live rows, per versioned table: the number of
    live rows and of distinct live rows (1 means replication repeats only)."""
    parts = []
    for name in DUPLICATE_TABLES:
        df = live(t.table(name))
        # Keys are counted first, so only rows of repeated keys are compared in full.
        repeated = df.groupBy("pk").count().where("count >= 2 and pk is not null").select("pk")
        df = df.join(repeated, "pk", "left_semi")
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = per_row.groupBy("pk").agg(F.sum("_n").alias("live_rows"),
                                           F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_key.where(F.col("live_rows") >= 2)
                     .select(F.lit(name).alias("table_name"), "pk", "live_rows", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


MILESTONE_RULES = [
    ("picked_before_sent", "picked_ts", "sent_ts"),
    ("packed_before_picked", "packed_ts", "picked_ts"),
    ("packed_before_sent", "packed_ts", "sent_ts"),
    ("ready_before_packed", "ready_ts", "packed_ts"),
    ("cancelled_before_sent", "cancelled_ts", "sent_ts"),
]


def milestone_order_violations(t: Tables) -> DataFrame:
    """Live consignments whose milestones are out of order, one row per broken
    rule; only non-NULL times are compared and equal times break nothing."""
    c = live(t.consignments)
    broken = F.array(*[F.when(F.col(a) < F.col(b), F.lit(rule)) for rule, a, b in MILESTONE_RULES])
    return (c.select(F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"),
                     F.explode(F.filter(broken, lambda r: r.isNotNull())).alias("rule"))
            .distinct())


# Input validation --------------------------------------------------------------------


def _failing_rows(t: Tables) -> DataFrame:
    """``(table_name, rule, row_json, copies)`` for every failing row; a group
    of identical repeated rows is one entry whose ``copies`` counts the rows
    beyond the first."""
    parts = []
    for name in EXTRACT_TABLES:
        df = t.table(name)
        row_json = F.to_json(F.struct(*df.columns))
        key = df.columns[0]
        parts.append(df.where(F.col(key).isNull())
                     .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("rule"),
                             row_json.alias("row_json"), F.lit(1).cast("long").alias("copies")))
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(repeats.select(
            F.lit(name).alias("table_name"), F.lit("repeated_row").alias("rule"),
            F.to_json(F.struct(*df.columns)).alias("row_json"),
            (F.col("_n") - 1).alias("copies")))
        if name in VERSIONED:
            parts.append(df.where(F.col(FLAGS[0]).isNull() | F.col(FLAGS[1]).isNull())
                         .select(F.lit(name).alias("table_name"), F.lit("null_flag").alias("rule"),
                                 row_json.alias("row_json"), F.lit(1).cast("long").alias("copies")))
    c = t.consignments.where(is_live())
    c_json = F.to_json(F.struct(*t.consignments.columns)).alias("row_json")
    orders = live(t.sales_orders).select(F.col("pk").alias("_order_pk")).distinct()
    dangling = c.join(orders, c["order_pk"] == orders["_order_pk"], "left_anti")
    codes = enum_codes(t).select(F.col("pk").alias("_status_pk")).distinct()
    unknown = c.where(F.col("status_pk").isNotNull()).join(
        codes, F.col("status_pk") == codes["_status_pk"], "left_anti")
    early = c.where((F.col("picked_ts") < F.col("sent_ts")) | (F.col("packed_ts") < F.col("sent_ts")))
    for rule, df in (("dangling_order", dangling), ("unknown_status", unknown),
                     ("milestone_before_send", early)):
        parts.append(df.select(F.lit("consignments").alias("table_name"), F.lit(rule).alias("rule"),
                               c_json, F.lit(1).cast("long").alias("copies")))
    return reduce(DataFrame.unionByName, parts)


def validation_rules(t: Tables) -> DataFrame:
    """Every ``(table_name, rule)`` pair that is checked."""
    pairs = []
    for name in EXTRACT_TABLES:
        pairs += [(name, "null_key"), (name, "repeated_row")]
        if name in VERSIONED:
            pairs.append((name, "null_flag"))
    pairs += [("consignments", "dangling_order"), ("consignments", "unknown_status"),
              ("consignments", "milestone_before_send")]
    return t.spark.createDataFrame(pairs, "table_name string, rule string")


def validate_inputs(t: Tables, quarantine_path: str | None = None) -> DataFrame:
    """Count the rows failing each rule of each input table, zero counts
    included. With ``quarantine_path`` the failing rows are first written
    there (with table and rule), and the counts are taken from that table."""
    failing = _failing_rows(t)
    if quarantine_path is not None:
        failing.write.mode("overwrite").partitionBy("table_name", "rule").parquet(quarantine_path)
        failing = t.spark.read.schema(failing.schema).parquet(quarantine_path)
    counts = failing.groupBy("table_name", "rule").agg(F.sum("copies").alias("bad_rows"))
    out = validation_rules(t).join(counts, ["table_name", "rule"], "left")
    return out.select("table_name", "rule",
                      F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"))
