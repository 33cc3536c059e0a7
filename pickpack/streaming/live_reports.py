"""Reports kept current while consignments (and their lines) stream in.

The open-order list and the pickup SLA keep one table of current consignments;
a micro-batch changes only the consignments it has rows of, and then the
consignment codes or send dates that these had before or have now. Pick success
counts all versions, so its rows land as they are, and a batch computes the
completion dates anew that it can change. A replayed batch replaces what its
first run wrote, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pickpack import config
from pickpack.functions import rules
from pickpack.operators.versions import is_live, live
from pickpack.plans import open_orders, picking, service
from pickpack.sources.schemas import SCHEMAS
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables
from pickpack.streaming.keyed_table import KeyedTable

# Incrementally recomputed reports -------------------------------------------------------

_C_COLS = [f.name for f in SCHEMAS["consignments"].fields]
_L_COLS = [f.name for f in SCHEMAS["consignment_lines"].fields]


def envelope(consignments: DataFrame, lines: DataFrame) -> DataFrame:
    """One stream of both row kinds: ``kind`` plus both column sets, the other
    kind's columns NULL. A single query then applies batches in order."""
    def columns(name: str, prefix: str, filled: bool) -> list[Column]:
        return [(F.col(f.name) if filled else F.lit(None).cast(f.dataType)).alias(prefix + f.name) for f in SCHEMAS[name].fields]

    def rows(frame: DataFrame, kind: str) -> DataFrame:
        return frame.select(F.lit(kind).alias("kind"), *columns("consignments", "c_", kind == "c"),
                            *columns("consignment_lines", "l_", kind == "l"))

    return rows(consignments, "c").unionByName(rows(lines, "l"))


def _unwrap(batch: DataFrame, kind: str, prefix: str, cols: list[str]) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(*[F.col(prefix + c).alias(c) for c in cols])


class _Bronze:
    """Append-only landing tables of the streamed row versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def land(self, name: str, rows: DataFrame, batch_id: int):
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch_id={batch_id}")

    def read(self, name: str) -> DataFrame:
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder}/{name}")
        except AnalysisException:
            # Nothing has landed yet.
            return self.spark.createDataFrame([], SCHEMAS[name])


def _overwrite_partitions(df: DataFrame, path: str, partition: str):
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _completion_dates(consignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Completion dates of the live consignments of ``orders``."""
    c = live(consignments).select("order_pk", rules.completed_ts().cast("date").alias("day"))
    return c.join(orders, "order_pk", "left_semi").select("day").distinct()


def pick_success_batch(t: Tables, folder: str, batch: DataFrame, batch_id: int, since=config.DEFAULT_SINCE):
    """Apply one micro-batch to the streamed pick-success table."""
    bronze = _Bronze(t.spark, f"{folder}/bronze")
    new_c = _unwrap(batch, "c", "c_", _C_COLS)
    new_l = _unwrap(batch, "l", "l_", _L_COLS)
    bronze.land("consignments", new_c, batch_id)
    bronze.land("consignment_lines", new_l, batch_id)
    cons = bronze.read("consignments")
    lines = bronze.read("consignment_lines")
    # A new row can change the groups of every completion date of its order:
    # it may qualify the order's lines for pricing.
    touched = new_c.select("order_pk").unionByName(
        new_l.select(F.col("consignment_pk").alias("pk"))
        .join(cons.select("pk", "order_pk"), "pk", "inner").select("order_pk")).distinct()
    days = t.small(f"touched_days_{batch_id}", _completion_dates(cons, touched), 100_000)
    full = t.with_frames(consignments=cons, consignment_lines=lines)
    day_cons = cons.join(days, rules.completed_ts().cast("date") == days["day"], "left_semi")
    rows = picking.fulfilment_lines(full.with_frames(consignments=day_cons), since=since)
    out = picking._two_level(rows, [], gated=True, with_sales=True)
    _overwrite_partitions(out, f"{folder}/result", "fk_created_date")


def _merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """Live rows per ``pk`` once ``new`` has arrived.

    A row that differs from all the old ones of its key replaces them. Rows
    that arrive together all count, and so does a repeat of a current row.
    """
    columns = SCHEMAS["consignments"].names
    both = old.withColumn("_old", F.lit(1)).unionByName(new.withColumn("_old", F.lit(0)))
    rows = both.groupBy(*columns).agg(F.sum("_old").alias("_old"), F.count("*").cast("int").alias("_n"))
    changed = F.max(F.col("_old") == 0).over(Window.partitionBy("pk"))
    return rows.withColumn("_changed", changed).where(~F.col("_changed") | (F.col("_old") == 0)) \
        .select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("_n")))).select(*columns)


def _update(t: Tables, folder: str, batch: DataFrame, batch_id: int, schema: str, key: str, value: Column,
            report: Callable[[Tables], DataFrame]) -> None:
    """Merge ``batch`` into the current consignments, and compute those rows of ``report`` anew whose ``key`` it can change.

    ``value`` tells from a consignment which key its report rows have.
    """
    current = KeyedTable(t.spark, f"{folder}/current", SCHEMAS["consignments"], "pk")
    new = batch.where(is_live()).persist()
    try:
        pks = new.select(F.col("pk").alias("_pk")).distinct()
        old = current.read(before=batch_id).join(pks, F.col("pk").eqNullSafe(F.col("_pk")), "left_semi")
        keys = materialize(old.unionByName(new).select(value.alias(key)).distinct(), "touched-keys")
        current.replace(batch_id, new, _merged(old, new))
    finally:
        new.unpersist()
    touched = current.read().join(keys, value.eqNullSafe(F.col(key)), "left_semi")
    _result(t.spark, folder, schema, key).replace(batch_id, keys, report(t.with_frames(consignments=touched)))


def pickup_sla_batch(t: Tables, folder: str, batch: DataFrame, batch_id: int, as_of=None):
    """Apply one micro-batch to the pickup SLA. A pickup whose send date moves leaves its old date."""
    _update(t, folder, batch, batch_id, *PICKUP_SLA, F.col("sent_ts").cast("date"),
            lambda current: service.pickup_sla(current, as_of))


def open_orders_batch(t: Tables, folder: str, batch: DataFrame, batch_id: int, as_of=None,
                      min_year: int = config.OPEN_ORDER_MIN_YEAR):
    """Apply one micro-batch to the list of open consignments: new ones join
    it, and those that a later version closes or cancels leave it."""
    _update(t, folder, batch, batch_id, *OPEN_ORDERS, F.col("code"),
            lambda current: open_orders.open_order_ageing(current, as_of, min_year))


def start_incremental(t: Tables, stream: DataFrame, apply_batch, folder: str,
                      available_now: bool = True, **params) -> StreamingQuery:
    """Run ``apply_batch`` over each micro-batch of ``stream``. Its tables,
    the result and the checkpoint live under ``folder``."""
    folder = folder.rstrip("/")

    def run(batch: DataFrame, batch_id: int):
        apply_batch(t, folder, batch, batch_id, **params)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation",
                                                         f"{folder}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


PICK_SUCCESS_SCHEMA = ("fy_pw string, fk_created_date date, state string, state_abv string, store_no string, ofc_type string, "
                       "consignments long, units_assigned long, units_completed long, wk_net_sales double")
#: Columns of a report, and the one by which its rows are replaced.
PICKUP_SLA = ("fy_pw string, stw_date date, total_con_count long, state_name string, location_code string, "
              "location_name string, sla_achieved_count long", "stw_date")
OPEN_ORDERS = ("fy_pw string, state string, state_abv string, ofc_type string, order_age int, conno string", "conno")


def _result(spark: SparkSession, folder: str, schema: str, key: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder.rstrip('/')}/result", StructType.fromDDL(schema), key)


def read_current(spark: SparkSession, folder: str, report: tuple[str, str]) -> DataFrame:
    """``PICKUP_SLA`` or ``OPEN_ORDERS`` as of the last batch; empty if no row has qualified or arrived yet."""
    return _result(spark, folder, *report).read()


def read_pick_success(spark: SparkSession, folder: str) -> DataFrame:
    """Pick success as of the last batch; empty if no row has qualified or arrived yet."""
    try:
        return spark.read.schema(PICK_SUCCESS_SCHEMA).parquet(f"{folder.rstrip('/')}/result")
    except AnalysisException:
        return spark.createDataFrame([], PICK_SUCCESS_SCHEMA)
