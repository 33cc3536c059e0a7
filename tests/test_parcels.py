"""Parcel, stock and workload reports on small tables with results worked out by hand."""

import datetime as dt
import random
import statistics

from pickpack import jobs
from pickpack.operators.median import exact_median
from pickpack.plans import miss_risk, parcels, stock, workload
from tests.builders import build, con_line, consignment, line, order, ts
from tests.test_late_versions import write

PICKUP = {"ctype": "INSTORE_PICKUP", "status": "READY_FOR_PICKUP"}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_transit_starts_at_dispatch_and_ignores_earlier_deliveries(spark):
    sent = consignment(1, 1, carrier=" Roo Post ", promise="2024-01-05 00:00:00")
    lost = consignment(2, 1, carrier="ROO POST", promise="2024-01-05 00:00:00", address=501)
    t = build(spark, consignments=[sent, sent, lost], parcel_events=[
        (1, "DELIVERED", "2024-01-02 08:00:00"), (1, "DISPATCHED", "2024-01-03 12:00:00"), (1, "DISPATCHED", "2024-01-03 12:05:00"),
        (1, "DELIVERED", "2024-01-05 12:00:00"), (1, "DELIVERED", "2024-01-05 00:00:00"), (2, "DISPATCHED", "2024-01-03 12:00:00"),
        (2, "DELIVERED", None), (3, "DISPATCHED", "2024-01-03 12:00:00")])
    got = parcels.carrier_transit_sla(t, "2024-01-04 00:00:00").collect()
    # The lost parcel has no known address, and its promise is still ahead.
    assert sorted((r.dest_state or "", tuple(r)[2:]) for r in got) == [("", (1, 0, None, 0, 0)), ("VIC", (1, 1, 1.5, 1, 1))]
    assert {r.carrier_key for r in got} == {"ROO POST"}


def test_collection_lag_has_an_exact_median(spark):
    ready = [consignment(i, 1, ready="2024-01-02 10:00:00", **PICKUP) for i in range(1, 6)]
    at = ["2024-01-02 11:00:00", "2024-01-02 12:30:00", "2024-01-02 14:00:00", "2024-01-03 10:00:00"]
    t = build(spark, consignments=[*ready, ready[0]], parcel_events=[
        *[(i + 1, "COLLECTED", when) for i, when in enumerate(at)], (1, "COLLECTED", "2024-01-02 09:00:00"),
        (2, "COLLECTED", "2024-01-02 12:31:00"), (5, "COLLECTED", "2024-01-02 09:59:59")])
    assert rows(parcels.pickup_collection_lag(t), "*") == [("FY2024P07W2", "1001", 5, 4, 7.875, 3.25, 24.0)]


def test_median_of_groups_with_ties_and_null_keys(spark):
    rng = random.Random(5)
    data = [(rng.choice(["a", "b", None]), rng.choice([rng.randrange(50), rng.randrange(10_000), None])) for _ in range(900)]
    data += [("a", 7)] * 400 + [("single", 3), ("nothing", None)]
    df = spark.createDataFrame(data, "g string, v long")
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", 100).collect()}
    want = {g: [v for k, v in data if k == g and v is not None] for g in {g for g, _ in data}}
    assert got == {g: statistics.median(v) for g, v in want.items() if v}


def test_perfect_order_needs_every_consignment_and_line(spark):
    promise = "2024-01-05 00:00:00"
    t = build(
        spark,
        sales_orders=[order(i) for i in range(1, 7)],
        order_lines=[line(10, 1, qty=2), line(20, 2, qty=2), line(30, 3, qty=1), line(40, 4, qty=1), line(60, 6, qty=None)],
        consignments=[
            consignment(1, 1, promise=promise, ready="2024-01-04 00:00:00", **PICKUP), consignment(11, 1, promise=promise),
            consignment(2, 2, promise=promise), consignment(3, 3, promise=promise, cancelled="2024-01-03 00:00:00"),
            consignment(4, 4, promise=promise), consignment(44, 4), consignment(6, 6, promise=promise)],
        # Order 1 is complete over both consignments. Order 2 lacks a unit that another order's consignment shipped.
        consignment_lines=[con_line(1, 1, 10), con_line(2, 11, 10), con_line(3, 2, 20), con_line(3, 2, 20), con_line(4, 1, 20),
                           con_line(5, 3, 30)],
        parcel_events=[(11, "DELIVERED", promise), (2, "DELIVERED", "2024-01-04 00:00:00"), (3, "DELIVERED", "2024-01-02 00:00:00"),
                       (6, "DELIVERED", "2024-01-05 00:00:01")])
    # Order 4 has a consignment without a promise, order 5 no consignment.
    assert rows(parcels.perfect_order_rate(t, "2024-02-01 00:00:00"), "*") == [("FY2024P07W2", "standard", 4, 2, 3, 1, 0.25)]


def test_reorder_counts_other_orders_after_the_first_delivery(spark):
    def sent(pk, order_pk, home, promise="2024-01-05 00:00:00"):
        return consignment(pk, order_pk, address=home, promise=promise)

    t = build(
        spark,
        sales_orders=[order(1, "A"), order(2, "A", created="2024-01-20 00:00:00"), order(3, "B"), order(4, "C", created="2024-01-20 00:00:00"),
                      order(5, "D"), order(6, "E", created="2024-01-07 00:00:00"), order(7, "F"), order(8, "G")],
        # Home 1: an amended copy is no new order. Home 2: late, then a new order. Home 3: ordered again before its delivery.
        # Home 4 was delivered too recently, home 5 never promised.
        consignments=[sent(1, 1, 1), sent(2, 2, 1), sent(3, 3, 2), sent(4, 4, 2), sent(5, 5, 3), sent(6, 6, 3), sent(7, 7, 4), sent(8, 8, 5, None)],
        parcel_events=[(1, "DELIVERED", "2024-01-04 00:00:00"), (3, "DELIVERED", "2024-01-06 00:00:00"), (5, "DELIVERED", "2024-01-08 00:00:00"),
                       (7, "DELIVERED", "2024-03-30 00:00:00"), (8, "DELIVERED", "2024-01-04 00:00:00")])
    got = parcels.reorder_after_late_delivery(t, "2024-05-01 00:00:00", days=90)
    month = dt.date(2024, 1, 1)
    assert rows(got, "*") == [(month, 0, 1, 0, 0.0), (month, 1, 2, 1, 0.5)]


def test_short_picks_count_units_once(spark):
    t = build(
        spark,
        order_lines=[line(10, 1, product=1), line(10, 1, product=1, total=99), line(20, 1, product=2), line(30, 1, product=77)],
        consignments=[consignment(1, 1), consignment(2, 1, reject="CANCELLED_BY_CUSTOMER"), consignment(3, 1, warehouse=999)],
        consignment_lines=[con_line(1, 1, 10, 5, 3), con_line(1, 1, 10, 5, 3), con_line(2, 1, 20, 1, 2), con_line(3, 2, 10, 9, 0),
                           con_line(4, 3, 10, 1, 0), con_line(5, 1, 10, 1, None), con_line(6, 1, 30, 0, 0), con_line(7, 1, 88, 4, 0)],
        products=[(1, " SKU1 ", 1, "online"), (2, "SKU1", 2, "staged")],
        # One warehouse serves two stores.
        stores=[(10, "1001", "North", 900, True, False), (11, "1002", "South", 900, True, False)],
        store_warehouses=[(10, 100, True, False), (11, 100, True, False)])
    got = {r.sku_no: tuple(r)[1:] for r in stock.product_short_picks(t).collect()}
    assert got == {"SKU1": (3, 7, 5, 3, 2, 2, 3 / 7), None: (1, 0, 0, 0, 0, 0, None)}


def test_split_pairs_need_one_consignment_that_holds_both(spark):
    # Five orders of A and B: two in one parcel, three in two. C is in four orders only.
    orders, lines, cons, con_lines = [], [], [], []
    for o in range(1, 6):
        orders.append(order(o))
        lines += [line(o * 10 + p, o, product=p) for p in (1, 2, 3)]
        cons += [consignment(o, o), consignment(o + 100, o)]
        con_lines += [con_line(o * 10 + 1, o, o * 10 + 1), con_line(o * 10 + 2, o if o < 3 else o + 100, o * 10 + 2)]
        con_lines += [con_line(o * 10 + 3, o, o * 10 + 3)] * 2 if o < 5 else []
    t = build(spark, sales_orders=orders, order_lines=lines, consignments=cons, consignment_lines=con_lines,
              products=[(1, "B", 1, None), (2, " A", 1, None), (3, "C", 1, None)])
    assert rows(stock.split_product_pairs(t), "*") == [("A", "B", 5, 3, 0.6)]
    assert len(rows(stock.split_product_pairs(t, min_orders=4), "*")) == 3


def test_backlog_has_every_day_and_never_clears_before_arrival(spark):
    t = build(spark, consignments=[
        consignment(1, 1, sent="2024-01-02 10:00:00", packed="2024-01-04 09:00:00"),
        consignment(2, 1, sent="2024-01-02 11:00:00"), consignment(2, 1, sent="2024-01-02 11:00:00"),
        consignment(3, 1, sent="2024-01-05 11:00:00", packed="2024-01-03 09:00:00"),
        consignment(4, 1, sent="2024-01-07 11:00:00")])
    got = rows(workload.store_backlog_daily(t, "2024-01-07 00:00:00"), "day", "arrived", "cleared", "backlog")
    assert got == [(dt.date(2024, 1, d), *rest) for d, rest in
                   ((2, (2, 0, 2)), (3, (0, 0, 2)), (4, (0, 1, 1)), (5, (1, 1, 1)), (6, (0, 0, 1)))]


def test_forecast_follows_the_week_and_ignores_later_sends(spark):
    # Four consignments every Monday and one every Thursday, for ten weeks.
    first = dt.datetime(2024, 1, 1, 9)
    sends = [first + dt.timedelta(weeks=w, days=d) for w in range(12) for d, n in ((0, 4), (3, 1)) for _ in range(n)]
    cons = [consignment(i, 1, sent=str(at)) for i, at in enumerate(sends)]

    def forecast(consignments):
        return {r.day: r for r in workload.store_workload_forecast(build(spark, consignments=consignments), "2024-03-11", 14).collect()}

    got = forecast(cons)
    assert len(got) == 14 and sum(r.actual for r in got.values()) == 10
    for day, r in got.items():
        assert abs(r.forecast - {0: 4, 3: 1}.get(day.weekday(), 0)) < 1e-9
    before = [c for c, at in zip(cons, sends) if at < dt.datetime(2024, 3, 11)]
    assert {d: (r.actual, r.forecast) for d, r in forecast(before).items()} == {d: (0, r.forecast) for d, r in got.items()}


def test_short_promises_are_riskier_and_outcomes_do_not_leak(spark):
    rng = random.Random(11)

    def pickup(pk, late_change=False):
        sent = dt.datetime(2024, 1, 1) + dt.timedelta(hours=pk)
        hours = 1 + pk % 5
        missed = rng.random() < 0.9 - hours * 0.17
        ready = sent + dt.timedelta(hours=hours + (1 if missed != late_change else -0.5))
        return consignment(pk, 1, sent=str(sent), ready=str(ready), promise=str(sent + dt.timedelta(hours=hours)),
                           warehouse=100 + pk % 3, **PICKUP)

    def risks(consignments):
        found = miss_risk.pickup_miss_risk(build(spark, consignments=consignments), "2024-06-17 00:00:00", "2024-02-01").collect()
        return {r.consignment_pk: (r.missed, r.risk) for r in found}

    past = [pickup(i) for i in range(700)]
    new = [pickup(i) for i in range(800, 1100)]
    got = risks(past + new)
    assert len(got) == 300 and all(0 <= risk <= 1 for _, risk in got.values())
    missed, met = ([risk for m, risk in got.values() if m == kind] for kind in (1, 0))
    pairs = [(a > b) + (a == b) / 2 for a in missed for b in met]
    assert sum(pairs) / len(pairs) > 0.65
    turned = risks(past + [pickup(i, late_change=True) for i in range(800, 1100)])
    assert {k: r for k, (_, r) in turned.items()} == {k: r for k, (_, r) in got.items()}
    assert {r for _, r in risks(new).values()} == {0.5}


def test_overdue_parcels_leave_whatever_order_scans_arrive_in(spark, tmp_path):
    promise = "2024-01-05 00:00:00"
    cons = [consignment(i, 1, carrier="Roo Post", promise=promise) for i in (1, 2, 3)] + [consignment(4, 1)]

    def scans(*events):
        return build(spark, consignments=cons, parcel_events=events)

    root = write(scans((1, "DISPATCHED", "2024-01-03 00:00:00"), (2, "DISPATCHED", "2024-01-03 00:00:00"), (3, "DELIVERED", "2024-01-04 00:00:00"),
                       (4, "DISPATCHED", "2024-01-03 00:00:00")), tmp_path / "in")
    folder = str(tmp_path / "out")

    def listed():
        found = jobs.overdue_parcels_live_job(spark, root, as_of="2024-01-10 12:00:00", folder=folder)
        return rows(found, "consignment_pk", "days_overdue", "last_event", "last_event_ts", "attempts")

    at = ts("2024-01-03 00:00:00")
    assert listed() == [(1, 5, "DISPATCHED", at, 0), (2, 5, "DISPATCHED", at, 0)]
    # Parcel 3's dispatch scan comes after its delivery; parcel 1 was tried twice, once reported twice and once without a time.
    write(scans((3, "DISPATCHED", "2024-01-03 00:00:00"), (2, "RETURNED", None), (1, "ATTEMPTED", "2024-01-06 00:00:00"),
                (1, "ATTEMPTED", "2024-01-06 00:00:00"), (1, "ATTEMPTED", "2024-01-03 00:00:00"), (1, "ATTEMPTED", None)),
          root, ["parcel_events"], "append")
    assert listed() == [(1, 5, "ATTEMPTED", ts("2024-01-06 00:00:00"), 2)]
    write(scans((1, "DELIVERED", "2024-01-01 00:00:00")), root, ["parcel_events"], "append")
    assert listed() == []
