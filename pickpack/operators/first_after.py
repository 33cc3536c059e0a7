"""The first event of a key that is not before a given time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_not_before(starts: DataFrame, events: DataFrame, key: str, start: str, ts: str, name: str) -> DataFrame:
    """Add to ``starts`` column ``name``: the earliest ``ts`` of an event with
    the same ``key`` that is not before ``start``, NULL if there is none.

    The first and last event of each key, combined before the shuffle, settle
    almost every row. Only rows that start between the two are compared with
    their key's single events, so a key with very many events costs nothing
    unless one of its rows needs them.
    """
    span = events.groupBy(F.col(key).alias("_key")).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    x = starts.join(span, starts[key] == span["_key"], "left").drop("_key")
    between = (F.col("_first") < F.col(start)) & (F.col(start) <= F.col("_last"))
    unsettled = x.where(between).select(F.col(key).alias("_key"), F.col(start).alias("_start")).distinct()
    single = events.select(F.col(key).alias("_event_key"), F.col(ts).alias("_ts"))
    later = (single.join(unsettled, (F.col("_event_key") == F.col("_key")) & (F.col("_ts") >= F.col("_start")))
             .groupBy("_key", "_start").agg(F.min("_ts").alias("_later")))
    x = x.join(later, (F.col(key) == F.col("_key")) & (F.col(start) == F.col("_start")), "left")
    found = F.when(F.col("_first") >= F.col(start), F.col("_first")).otherwise(F.col("_later"))
    return x.select(*starts.columns, found.alias(name))
