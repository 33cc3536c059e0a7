"""A table of current consignments, kept from a stream of row versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pickpack.operators.versions import live
from pickpack.sources.schemas import CONSIGNMENTS
from pickpack.streaming.keyed_table import KeyedTable

CURRENT = StructType([f for f in CONSIGNMENTS.fields if f.name not in ("is_current", "is_deleted")])


def current_table(versions: DataFrame, folder: str) -> KeyedTable:
    return KeyedTable(versions.sparkSession, f"{folder.rstrip('/')}/table", CURRENT, "pk")


def start_upsert(versions: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Merge the live rows of ``versions`` into the table below ``folder``, keyed by ``pk``.

    A later live row takes the place of an earlier one, and one of several
    that arrive together is kept. Stale and deleted rows change nothing.
    """
    table = current_table(versions, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = live(batch).dropDuplicates(["pk"]).persist()
        try:
            table.replace(batch_id, rows, rows)
        finally:
            rows.unpersist()

    writer = versions.writeStream.foreachBatch(merge).option("checkpointLocation", f"{folder.rstrip('/')}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
