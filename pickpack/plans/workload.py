"""Work that reaches the stores: the daily backlog, and a forecast for staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickpack.functions import rules, timefns
from pickpack.operators.dimensions import store_path
from pickpack.operators.versions import live
from pickpack.sources.sinks import materialize
from pickpack.sources.tables import Tables

#: Weeks of history that a forecast looks at, and the half-lives, in weeks, that it chooses from.
HISTORY_WEEKS = 26
HALF_LIVES = (2, 4, 8, 16)


def _paths(t: Tables) -> DataFrame:
    return store_path(t).select("warehouse_pk", "store_no").distinct()


def store_backlog_daily(t: Tables, as_of=None) -> DataFrame:
    """Consignments waiting in each store at the end of every day, with the
    day's arrivals and completions.

    Work arrives when it is sent and is cleared when completed, but never
    before it arrived. Every day from the store's first arrival to the day
    before ``as_of`` has a row.
    """
    today = timefns.ntz(timefns.resolve_as_of(as_of)).cast("date")
    work = (live(t.consignments).select("pk", "warehouse_pk", "sent_ts", rules.completed_ts().alias("completed_ts"))
            .join(_paths(t), "warehouse_pk").select("pk", "store_no", "sent_ts", "completed_ts").distinct())
    sent, done = F.col("sent_ts").cast("date"), F.col("completed_ts").cast("date")
    cleared_on = F.when(done.isNotNull(), F.greatest(sent, done))
    moves = F.array(*[F.struct(day.alias("day"), F.lit(into).alias("arrived"), F.lit(1 - into).alias("cleared"))
                      for day, into in ((sent, 1), (cleared_on, 0))])
    days = (work.select("store_no", F.inline(moves)).where(F.col("day") < today)
            .groupBy("store_no", "day").agg(F.sum("arrived").alias("arrived"), F.sum("cleared").alias("cleared")))
    # From here on there is one row per store and day with traffic. The backlog stays the same until the next one.
    store = Window.partitionBy("store_no").orderBy("day")
    days = days.withColumn("backlog", F.sum(F.col("arrived") - F.col("cleared")).over(store)) \
        .withColumn("until", F.coalesce(F.lead("day").over(store), today))
    filled = days.withColumn("each", F.explode(F.sequence("day", F.date_sub("until", 1))))

    def that_day(column: str) -> Column:
        return F.when(F.col("each") == F.col("day"), F.col(column)).otherwise(F.lit(0)).cast("long").alias(column)

    return filled.select("store_no", F.col("each").alias("day"), that_day("arrived"), that_day("cleared"), "backlog")


# Forecast -----------------------------------------------------------------------


def _forecast(daily: DataFrame, origin: dt.date, days: int, half_life: float) -> DataFrame:
    """Expected workload per store and day from ``origin`` on, from the days before it.

    A store's level is its mean week since it opened, with a weight that halves
    every ``half_life`` weeks. The share of each weekday is the same for all stores.
    """
    past = daily.where(F.col("day") < F.lit(origin))
    week = F.floor((F.datediff(F.lit(origin), "day") - 1) / 7)
    weighted = past.withColumn("weighted", F.when(week < HISTORY_WEEKS, F.col("workload") * F.pow(F.lit(0.5), week / half_life)))
    weeks = F.least(F.max(week) + 1, F.lit(HISTORY_WEEKS))
    rate = 0.5 ** (1 / half_life)
    level = weighted.groupBy("store_no").agg(
        (F.coalesce(F.sum("weighted"), F.lit(0.0)) * (1 - rate) / (1 - F.pow(F.lit(rate), weeks))).alias("level"))
    # Seven rows.
    share = weighted.groupBy(F.dayofweek("day").alias("weekday")).agg(F.sum("weighted").alias("s"))
    share = share.select("weekday", (F.col("s") / F.sum("s").over(Window.partitionBy())).alias("share"))
    each = F.explode(F.sequence(F.lit(origin), F.lit(origin + dt.timedelta(days=days - 1)))).alias("day")
    x = level.select("*", each).withColumn("weekday", F.dayofweek("day")).join(F.broadcast(share), "weekday", "left")
    # Rounded, so that the order in which rows are summed doesn't show.
    return x.select("store_no", "day", F.round(F.coalesce(F.col("level") * F.col("share"), F.lit(0.0)), 6).alias("forecast"))


def _compared(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    return forecast.join(daily, ["store_no", "day"], "left") \
        .select("store_no", "day", F.coalesce("workload", F.lit(0)).cast("long").alias("actual"), "forecast")


def store_workload_forecast(t: Tables, as_of, days: int = 14) -> DataFrame:
    """Forecast of the consignments each store will receive on each of the
    ``days`` from ``as_of`` on, beside what it did receive so far.

    Only consignments sent before ``as_of`` shape the forecast. How fast old
    weeks lose weight is chosen by forecasting the last ``days`` before
    ``as_of`` from the time before them.
    """
    origin = dt.date.fromisoformat(str(as_of)[:10])
    sent = live(t.consignments).select("pk", "warehouse_pk", F.col("sent_ts").cast("date").alias("day"))
    daily = materialize(sent.join(_paths(t), "warehouse_pk").select("pk", "store_no", "day").distinct()
                        .groupBy("store_no", "day").agg(F.count("*").alias("workload")), "daily-workload")
    before = daily.where(F.col("day") < F.lit(origin))
    trial = origin - dt.timedelta(days=days)
    errors = [_compared(_forecast(before, trial, days, h), before)
              .agg(F.coalesce(F.sum(F.pow(F.col("forecast") - F.col("actual"), 2)), F.lit(0.0)).alias("error"))
              .select("error", F.lit(h).alias("half_life")) for h in HALF_LIVES]
    best = errors[0]
    for other in errors[1:]:
        best = best.unionByName(other)
    half_life = best.orderBy("error", "half_life").first()["half_life"]
    return _compared(_forecast(before, origin, days, half_life), daily)
