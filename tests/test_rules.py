"""Hand-worked cases of the business rules on small tables built here."""

import datetime as dt

import pytest

from pickpack.functions import timefns
from pickpack.plans import open_orders, orders, service
from tests.builders import build, calendar_rows, consignment, order, ts


def test_dispatch_due_time_cells(spark):
    cases = [
        ("2024-01-15 11:59:59", "Australia/Melbourne", "2024-01-15 11:59:59", 1, "2024-01-15 15:00:00"),
        ("2024-01-15 12:00:00", "Australia/Melbourne", "2024-01-15 12:00:00", 1, "2024-01-16 15:00:00"),
        ("2024-01-15 14:30:00", "Australia/Perth", "2024-01-15 11:30:00", 1, "2024-01-15 15:00:00"),
        ("2024-01-15 01:00:00", "Australia/Perth", "2024-01-14 22:00:00", 0, "2024-01-15 15:00:00"),
        ("2024-01-19 12:15:00", "Australia/Adelaide", "2024-01-19 11:45:00", 5, "2024-01-19 15:00:00"),
        ("2024-01-19 12:00:00", "Australia/Melbourne", "2024-01-19 12:00:00", 5, "2024-01-22 15:00:00"),
        ("2024-01-20 09:00:00", "Australia/Melbourne", "2024-01-20 09:00:00", 6, "2024-01-22 15:00:00"),
        ("2024-01-16 08:00:00", None, None, None, None),
    ]
    df = spark.createDataFrame([(ts(s), z) for s, z, *_ in cases], "sent timestamp_ntz, zone string")
    local = timefns.store_local_time("sent", "zone")
    out = df.select(local.alias("local"), timefns.weekday0(local).alias("dow"),
                    timefns.dispatch_due(local).alias("due")).collect()
    for row, (_, _, exp_local, exp_dow, exp_due) in zip(out, cases):
        assert row["local"] == ts(exp_local)
        assert row["dow"] == exp_dow
        assert row["due"] == ts(exp_due)


def test_dispatch_breach_flag(spark):
    due = "2024-01-15 15:00:00"
    cases = [  # (packed, cancelled, expected)
        ("2024-01-15 15:00:00", None, 0),
        ("2024-01-15 15:00:01", None, 1),
        ("2024-01-15 14:00:00", "2024-01-15 16:00:00", 1),
        ("2024-01-15 16:00:00", "2024-01-15 14:00:00", 0),
        (None, None, 0),
    ]
    df = spark.createDataFrame([(ts(p), ts(c), ts(due)) for p, c, _ in cases],
                               "packed timestamp_ntz, cancelled timestamp_ntz, due timestamp_ntz")
    got = [r[0] for r in df.select(timefns.dispatch_breach("packed", "cancelled", "due")).collect()]
    assert got == [e for *_, e in cases]


def test_minute_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2024-01-02 10:00:59"), ts("2024-01-02 11:40:00")),
         (ts("2024-01-02 10:00:00"), ts("2024-01-02 11:39:59")),
         (ts("2024-01-02 23:59:00"), ts("2024-01-03 00:01:00")),
         (ts("2024-01-02 10:00:00"), None)], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(timefns.minutes_between("a", "b")).collect()]
    assert got == [100, 99, 2, None]


def test_pickup_sla_promise_cases(spark):
    cases = [  # (sent, promise, ready): in total, achieved
        ("10:00:00", "11:40:00", "11:40:00"),  # yes, yes
        ("10:00:00", "11:40:00", "11:40:01"),  # yes, no
        ("10:00:00", "11:39:00", "11:00:00"),  # no: 99 minutes
        ("10:00:59", "11:40:00", "11:00:00"),  # yes: 100 boundaries, yes
        ("10:00:00", "13:00:00", None),        # yes: overdue, no
        ("10:00:00", "14:00:00", None),        # no: undecided at 14:00
    ]
    day = "2024-01-02 "
    t = build(
        spark,
        sales_orders=[order(i) for i in range(1, 7)],
        consignments=[consignment(i, i, ctype="INSTORE_PICKUP", status="READY_FOR_PICKUP",
                                  sent=day + s, promise=day + p,
                                  ready=None if r is None else day + r)
                      for i, (s, p, r) in enumerate(cases, start=1)])
    rows = service.pickup_sla(t, as_of="2024-01-02 14:00:00").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["fy_pw"], r["stw_date"], r["location_code"]) == (None, dt.date(2024, 1, 2), "1001")
    assert (r["total_con_count"], r["sla_achieved_count"]) == (4, 2)


def test_split_rate_example(spark):
    t = build(
        spark,
        sales_orders=[order(1, "A"), order(2, "B"), order(3, "C", fraud=None)],
        consignments=[consignment(1, 1), consignment(2, 1), consignment(3, 2),
                      consignment(4, 2, cancelled="2024-01-02 12:00:00"), consignment(5, 3)])
    rows = orders.split_rate(t).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["ordno"], r["conno"], r["splits"], r["fyp_rank"]) == (2, 3, 1.5, 1)
    assert r["fy_pw"] == "FY2024P07W2"


def test_order_age_counts_midnights(spark):
    t = build(spark, sales_orders=[order(1, created="2024-01-02 23:59:00")],
              consignments=[consignment(1, 1, status="PICKED", sent="2024-01-02 23:59:30")])
    rows = open_orders.open_order_ageing(t, as_of="2024-01-03 00:01:00").collect()
    assert [(r["order_age"], r["conno"], r["state_abv"]) for r in rows] == [(1, "C1", "VIC")]


def test_holiday_counts_and_pack_flags(spark):
    cal = [row if row[0] != dt.date(2024, 1, 26) else row[:6] + (["VIC", "NSW"],)
           for row in calendar_rows()]
    cal = [row if row[0] != dt.date(2024, 1, 27) else row[:6] + (["WA"],) for row in cal]
    t = build(spark, calendar=cal, sales_orders=[order(1)],
              consignments=[
                  consignment(1, 1, status="PACKED", sent="2024-01-25 10:00:00",
                              packed="2024-01-27 10:00:00"),
                  consignment(2, 1, status="PACKED", sent="2024-01-20 10:00:00",
                              packed="2024-01-22 10:01:00"),
                  consignment(3, 1, status="PICKED", sent="2024-01-20 10:00:00")])
    hc = {r["con_no"]: r["holiday_count"]
          for r in service.consignment_holiday_counts(t, "2024-02-01 00:00:00").collect()}
    assert hc == {"C1": 1, "C2": 0, "C3": 1}
    d = {r["con_no"]: (r["pass_1day"], r["pass_2day"], r["elapsed_days"])
         for r in service.delivery_pack_durations(t, "2024-02-01 00:00:00").collect()}
    assert d["C1"] == (1, 1, 1.0)
    assert d["C2"][:2] == (0, 0)
    assert d["C3"] == (0, 0, None)


def test_stale_versions_change_nothing(spark):
    base = dict(sales_orders=[order(1), order(2)],
                consignments=[consignment(1, 1, packed="2024-01-03 10:00:00"),
                              consignment(2, 2, packed="2024-01-04 10:00:00")])
    t1 = build(spark, **base)
    stale = dict(sales_orders=base["sales_orders"] + [order(1, fraud=1, current=False),
                                                      order(2, current=None)],
                 consignments=base["consignments"] + [
                     consignment(1, 1, packed="2023-05-03 10:00:00", current=False),
                     consignment(2, 2, deleted=True), consignment(3, 2, deleted=None)])
    t2 = build(spark, **stale)
    for report in (orders.delivery_mode_share, orders.split_rate):
        assert sorted(report(t1).collect()) == sorted(report(t2).collect())
