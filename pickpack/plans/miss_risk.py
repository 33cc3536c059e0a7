"""The risk that a pickup misses its promise, known when it is sent to the store."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickpack import config
from pickpack.functions import rules, timefns
from pickpack.operators.dimensions import enum_codes
from pickpack.operators.versions import live
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables

#: Pickups that a warehouse's past miss rate is pulled to the average with.
PRIOR_PICKUPS = 50

FEATURES = ["window", "window_squared", "next_day", "hour_sin", "hour_cos", "weekend", "past_rate"]


def _pickups(t: Tables, as_of) -> DataFrame:
    """Promised, uncancelled pickups whose outcome is decided, with the warehouse they were sent to."""
    pickup = enum_codes(t).where(F.col("code") == config.PICKUP_TYPE).select(F.col("pk").alias("type_pk"))
    c = live(t.consignments).where(F.col("cancelled_ts").isNull() & F.col("promise_ts").isNotNull()) \
        .where(rules.pickup_decided("ready_ts", "promise_ts", as_of) == 1).join(pickup, "type_pk", "left_semi")
    missed = (1 - rules.pickup_met("ready_ts", "promise_ts")).alias("missed")
    return c.select(F.col("pk").alias("consignment_pk"), "sent_ts", "promise_ts", missed, "warehouse_pk") \
        .groupBy("consignment_pk", "sent_ts", "promise_ts", "missed").agg(F.min("warehouse_pk").alias("warehouse_pk"))


def _features(pickups: DataFrame, past: DataFrame, average: float) -> DataFrame:
    """What is known when a pickup is sent: the time to its promise, the time of day and week, and its warehouse's record."""
    window = F.log1p(F.greatest(timefns.minutes_between("sent_ts", "promise_ts"), F.lit(0)).cast("double"))
    angle = F.hour("sent_ts") * (2 * math.pi / 24)
    x = pickups.join(past, "warehouse_pk", "left").withColumns({
        "window": window, "window_squared": window * window,
        "next_day": (F.datediff(F.col("promise_ts").cast("date"), F.col("sent_ts").cast("date")) > 0).cast("double"),
        "hour_sin": F.sin(angle), "hour_cos": F.cos(angle),
        "weekend": F.dayofweek("sent_ts").isin(1, 7).cast("double"),
        "past_rate": F.coalesce("past_rate", F.lit(average))})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(x)


def pickup_miss_risk(t: Tables, as_of=None, split="2024-03-01") -> DataFrame:
    """Risk from 0 to 1 that each pickup sent from ``split`` on misses its
    promise, beside whether it did.

    A logistic regression is fitted on the pickups sent before ``split``. If
    there are none, every risk is 0.5; if all of them had the same outcome, the
    risk is that outcome.
    """
    as_of_col = timefns.ntz(timefns.resolve_as_of(as_of))
    pickups = materialize(_pickups(t, as_of_col), "decided-pickups")
    past, new = (pickups.where(c) for c in (F.col("sent_ts") < timefns.ntz(split), F.col("sent_ts") >= timefns.ntz(split)))
    keys = ["consignment_pk", "sent_ts", "promise_ts", "missed"]
    average = past.agg(F.avg("missed")).first()[0]
    if average is None or average in (0.0, 1.0):
        return new.select(*keys, F.lit(0.5 if average is None else average).alias("risk"))
    # A short record says little, so it is pulled towards the average.
    totals = past.groupBy("warehouse_pk").agg(F.sum("missed").alias("_m"), F.count("*").alias("_n"))
    record = totals.select("warehouse_pk", ((F.col("_m") + PRIOR_PICKUPS * average) / (F.col("_n") + PRIOR_PICKUPS)).alias("past_rate"))
    fitted = LogisticRegression(labelCol="missed", regParam=1e-4).fit(_features(past, record, average))
    scored = fitted.transform(_features(new, record, average))
    return scored.select(*keys, vector_to_array("probability")[1].alias("risk"))
