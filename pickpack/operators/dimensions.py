"""Dimension lookups: store path, enumeration codes, fiscal weeks, locations.

Every dimension here is sized by the business (stores, calendar days, codes),
not by order volume. Each is broadcast only after :meth:`Tables.small` has
proven its row bound; otherwise Spark falls back to a shuffle join. The
bounds of all of them are proven together, in one Spark job, the first time
a report asks for any of them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickpack.operators.versions import live
from pickpack.sources.tables import SchemaMismatch, Tables


# Builders of the shared dimensions: key -> (frame builder, row bound).
_SHARED: dict = {}


def shared(key: str, bound: int):
    def register(builder):
        _SHARED[key] = (builder, bound)
        return builder
    return register


def shared_dimension(t: Tables, key: str) -> DataFrame:
    """Shared dimension ``key``, hinted for broadcast when its bound holds.

    The first request proves the bounds of every shared dimension the bundle
    can build, so later requests start no job.
    """
    if not t.proven(key):
        entries = [(key, _frame(t, key), _SHARED[key][1])]
        for other, (_, bound) in _SHARED.items():
            if other != key and not t.proven(other):
                try:
                    entries.append((other, _frame(t, other), bound))
                except (KeyError, AnalysisException, SchemaMismatch):
                    # A table this report does not need is missing or unusable.
                    continue
        t.prove(entries)
    return t.small(key, _frame(t, key), _SHARED[key][1])


def _frame(t: Tables, key: str) -> DataFrame:
    memo_key = "dimension:" + key
    if memo_key not in t.memo:
        t.memo[memo_key] = _SHARED[key][0](t)
    return t.memo[memo_key]


def store_path(t: Tables, current_only: bool = True) -> DataFrame:
    """Warehouse to store: ``(warehouse_pk, store_pk, store_no, store_name,
    store_address_pk)``.

    With ``current_only`` both the bridge and the store must be live, and a
    warehouse without a live path has no row. Otherwise every version of both
    is used and a bridge row without a store keeps NULL store columns. Repeated
    rows are kept, so a shared or replicated path multiplies the rows it joins,
    as the reports require.
    """
    return shared_dimension(t, "store_path_live" if current_only else "store_path_all")


@shared("store_path_live", 200_000)
def _store_path_live(t: Tables) -> DataFrame:
    return _store_path(t, True)


@shared("store_path_all", 200_000)
def _store_path_all(t: Tables) -> DataFrame:
    return _store_path(t, False)


def _store_path(t: Tables, current_only: bool) -> DataFrame:
    bridge = t.store_warehouses.select("warehouse_pk", "store_pk", "is_current", "is_deleted")
    stores = t.stores.select(
        F.col("pk").alias("store_pk"),
        "store_no",
        F.col("name").alias("store_name"),
        F.col("address_pk").alias("store_address_pk"),
        "is_current",
        "is_deleted",
    )
    if current_only:
        path = live(bridge).join(live(stores), "store_pk", "inner")
    else:
        path = bridge.drop("is_current", "is_deleted").join(
            stores.drop("is_current", "is_deleted"), "store_pk", "left")
    return path.select("warehouse_pk", "store_pk", "store_no", "store_name", "store_address_pk")


def enum_codes(t: Tables, current_only: bool = True) -> DataFrame:
    """``(pk, code)`` of enumeration values: live rows, or every version."""
    return shared_dimension(t, "enum_live" if current_only else "enum_all")


@shared("enum_live", 10_000)
def _enum_live(t: Tables) -> DataFrame:
    return live(t.enum_values).select("pk", "code")


@shared("enum_all", 10_000)
def _enum_all(t: Tables) -> DataFrame:
    return t.enum_values.select("pk", "code")


def decode(df: DataFrame, codes: DataFrame, fk: str, name: str, how: str = "left") -> DataFrame:
    """Add the code of enumeration key ``fk`` as column ``name``.

    ``codes`` comes from :func:`enum_codes`; one key can match several rows
    (several versions), each giving a row.
    """
    c = codes.select(F.col("pk").alias(f"_{name}_pk"), F.col("code").alias(name))
    return df.join(c, df[fk] == c[f"_{name}_pk"], how).drop(f"_{name}_pk")


def week_label(year, period, week) -> Column:
    """``FY{year}P{period:02}W{week}``; NULL when any part is NULL."""
    return F.concat(
        F.lit("FY"), F.col(year).cast("string"),
        F.lit("P"), F.lpad(F.col(period).cast("string"), 2, "0"),
        F.lit("W"), F.col(week).cast("string"),
    )


def calendar(t: Tables) -> DataFrame:
    """One row per day: date, fiscal label ``fy_pw`` and the calendar parts."""
    return shared_dimension(t, "fiscal_calendar")


@shared("fiscal_calendar", 100_000)
def _calendar(t: Tables) -> DataFrame:
    return t.fiscal_calendar.select(
        F.col("date").alias("cal_date"),
        week_label("accounting_year", "accounting_month_number",
                   "financial_week_in_period").alias("fy_pw"),
        "accounting_year",
        "accounting_month_number",
        "financial_week_in_period",
        "financial_year",
        "financial_week_in_year",
    )


def attach_week(df: DataFrame, t: Tables, ts: str | Column, columns=("fy_pw",),
                how: str = "left") -> DataFrame:
    """Add calendar columns for the date of ``ts`` (left join: NULL when the
    time is NULL or its date has no calendar row)."""
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    cal = calendar(t).select("cal_date", *columns)
    out = df.withColumn("_week_date", ts_col.cast("date"))
    return out.join(cal, out["_week_date"] == cal["cal_date"], how).drop("_week_date", "cal_date")


def locations(t: Tables) -> DataFrame:
    """Reporting locations keyed by store number."""
    return shared_dimension(t, "locations")


@shared("locations", 100_000)
def _locations(t: Tables) -> DataFrame:
    return t.locations.select("location_code", "location_name", "state_name", "state_code",
                              "timezone")


def attach_location(df: DataFrame, t: Tables, store_no: str = "store_no",
                    columns=("location_code", "location_name", "state_name", "state_code", "timezone"),
                    how: str = "left") -> DataFrame:
    """Add location columns by exact store number."""
    loc = locations(t).select("location_code", *[c for c in columns if c != "location_code"])
    out = df.join(loc, df[store_no] == loc["location_code"], how)
    if "location_code" not in columns:
        out = out.drop("location_code")
    return out


def delivery_mode_codes(t: Tables) -> DataFrame:
    """``(_mode_pk, delivery_mode)`` of every delivery mode."""
    return shared_dimension(t, "delivery_modes")


@shared("delivery_modes", 10_000)
def _delivery_modes(t: Tables) -> DataFrame:
    return t.delivery_modes.select(F.col("pk").alias("_mode_pk"),
                                   F.col("code").alias("delivery_mode"))
