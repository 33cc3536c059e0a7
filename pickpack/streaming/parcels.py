"""Parcels past their promise, kept current from the stream of scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pickpack import config
from pickpack.functions import timefns
from pickpack.operators.versions import live
from pickpack.sources.tables import Tables
from pickpack.streaming.keyed_table import KeyedTable

OVERDUE = StructType.fromDDL(
    "consignment_pk long, con_no string, carrier string, promise_ts timestamp_ntz, days_overdue int, "
    "last_event string, last_event_ts timestamp_ntz, attempts long")


def parcel_states(events: DataFrame) -> DataFrame:
    """What all scans of a parcel say so far, whatever order they arrived in.

    A finished parcel keeps its entry, because its dispatch scan may arrive
    after its delivery.
    """
    seen = F.col("event_ts").isNotNull()
    age = F.datediff(F.lit("9999-12-31").cast("date"), F.col("event_ts").cast("date"))
    in_day = timefns.micros_between(F.col("event_ts"), F.date_add(F.col("event_ts").cast("date"), 1).cast("timestamp_ntz"))
    # The smallest of these is the latest scan; of several at that time, the first in alphabetical order.
    latest = F.min(F.when(seen, F.struct(age.alias("age"), in_day.alias("left"), "event_code", "event_ts")))
    return events.groupBy("consignment_pk").agg(
        F.max(F.col("event_code") == config.DISPATCHED).alias("dispatched"),
        F.max(F.col("event_code").isin(config.DELIVERED, config.RETURNED)).alias("finished"),
        latest.alias("latest"),
        F.collect_set(F.when(F.col("event_code") == config.ATTEMPTED, F.col("event_ts"))).alias("attempts"))


def start_overdue(t: Tables, events: DataFrame, folder: str, as_of=None, available_now: bool = True) -> StreamingQuery:
    """Keep the list of overdue parcels below ``folder`` current from the stream ``events``.

    Each micro-batch looks only at the parcels it has scans of: those that are
    still under way get their new row, all others leave the list.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    promised = live(t.consignments).where(F.col("promise_ts") < as_of_col) \
        .select(F.col("pk").alias("consignment_pk"), F.col("code").alias("con_no"), "carrier", "promise_ts").distinct()
    table = overdue_table(t, folder)

    def apply(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            rows = changed.where("dispatched AND NOT finished").join(promised, "consignment_pk").select(
                "consignment_pk", "con_no", "carrier", "promise_ts",
                F.datediff(as_of_col.cast("date"), F.col("promise_ts").cast("date")).alias("days_overdue"),
                F.col("latest.event_code").alias("last_event"), F.col("latest.event_ts").alias("last_event_ts"),
                F.size("attempts").cast("long").alias("attempts"))
            table.replace(batch_id, changed, rows)
        finally:
            changed.unpersist()

    writer = parcel_states(events).writeStream.outputMode("update").foreachBatch(apply) \
        .option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def overdue_table(t: Tables, folder: str) -> KeyedTable:
    return KeyedTable(t.spark, f"{folder.rstrip('/')}/overdue", OVERDUE, "consignment_pk")
