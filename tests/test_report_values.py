"""The core reports on one small set of orders, with every figure worked out by hand.

The orders are made up. Two stores share the warehouse, so each consignment
counts at both; only the first has a location. The delivery type has an outdated
second name, which the reports built on picking show as a type of its own.

========  =====  ==============  =========================================  ==========================
code      order  type            status                                     lines (ordered, shipped)
========  =====  ==============  =========================================  ==========================
C1        O1     delivery        sent 2 Jan 10:00, packed 3 Jan 16:00       10: 2, 1; O2's line 20: 9, 9
C2        O1     pickup          cancelled by the customer on 3 Jan 09:00   10: 1, 1
C3        O2     delivery        picked 3 Jan 12:00, never packed           20: 2, 2
C4        O3     delivery        picked 3 Jan 13:00; the order is a fraud   30: 1, 0
C5        O2     delivery        waiting                                    20: 3, NULL
C6        O1     pickup          ready 4 Jan 11:00, promised for 12:00      10: 1, 1 (replicated twice)
========  =====  ==============  =========================================  ==========================

A unit of line 10 costs 22 with a tenth off, so 19.80, or 18.00 without tax. The
discount of order O2 is unknown, and so are its sales.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pickpack import load_tables
from pickpack.operators.ranking import week_recency_rank
from pickpack.plans import orders, picking, service
from pickpack.sources.tables import SchemaMismatch
from tests.builders import REJECT, STATUS, TYPE, build, calendar_rows, con_line, consignment, line, order, ts

WEEK = "FY2024P07W2"
JAN = [None, *(dt.date(2024, 1, d) for d in range(1, 32))]
AS_OF = "2024-01-13 08:00:00"
DELIVERY = ("HOME_DELIVERY", "TO_DOOR")
VIC, NOWHERE = ("Victoria", "VIC", "1001"), (None, None, "1002")


@pytest.fixture(scope="module")
def t(spark):
    codes = [(pk, "Code", code, True, False) for group in (STATUS, TYPE, REJECT) for code, pk in group.items()]
    holiday = [(*row[:-1], ["VIC", "WA"] if row[0] == JAN[2] else []) for row in calendar_rows()]
    return build(
        spark,
        sales_orders=[order(1, subtotal=100, discounts=10, member=1), order(2, subtotal=50, mode=2), order(3, fraud=1, subtotal=10, discounts=0)],
        order_lines=[line(10, 1, qty=2, total=44), line(10, 1, qty=2, total=44), line(20, 2, qty=1, total=11), line(30, 3)],
        consignments=[
            consignment(1, 1, picked="2024-01-03 15:00:00", packed="2024-01-03 16:00:00", carrier="Roo Post", cost=5),
            consignment(2, 1, ctype="INSTORE_PICKUP", status="CANCELLED", reject="CANCELLED_BY_CUSTOMER", cancelled="2024-01-03 09:00:00"),
            consignment(3, 2, status="PICKED", picked="2024-01-03 12:00:00"), consignment(4, 3, status="PICKED", picked="2024-01-03 13:00:00"),
            consignment(5, 2, status="WAVED"),
            consignment(6, 1, ctype="INSTORE_PICKUP", status="READY_FOR_PICKUP", packed="2024-01-04 10:00:00", ready="2024-01-04 11:00:00",
                        promise="2024-01-04 12:00:00")],
        consignment_lines=[con_line(1, 1, 10, 2, 1), con_line(2, 1, 20, 9, 9), con_line(3, 2, 10), con_line(4, 3, 20, 2, 2), con_line(5, 4, 30, 1, 0),
                           con_line(6, 5, 20, 3, None), con_line(7, 6, 10), con_line(7, 6, 10), con_line(8, 1, 10, 50, 50, current=False)],
        stores=[(10, "1001", "North", 900, True, False), (11, "1002", "South", 900, True, False)],
        store_warehouses=[(10, 100, True, False), (11, 100, True, False)],
        calendar=holiday, enum_values=[*codes, (TYPE["HOME_DELIVERY"], "Code", "TO_DOOR", False, False)])


def rows(df, *columns):
    found = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*(columns or df.columns)).collect()]
    return sorted(found, key=repr)


def expected(*found):
    return sorted(found, key=repr)


def at_both(make):
    return [make(place) for place in (VIC, NOWHERE)]


def test_pick_success(t):
    by_mode = []
    for place in (VIC, NOWHERE):
        for kind in DELIVERY:
            by_mode += [(WEEK, JAN[3], *place, kind, "standard", 1, 2, 1, 18.0), (None, JAN[3], *place, kind, "express", 0, 0, 0, None)]
        by_mode += [(None, JAN[3], *place, "INSTORE_PICKUP", "standard", 0, 0, 0, 18.0), (WEEK, JAN[4], *place, "INSTORE_PICKUP", "standard", 1, 2, 2, 36.0)]
    assert rows(picking.pick_success_by_mode(t)) == expected(*by_mode)
    assert rows(picking.pick_success(t)) == expected(*(r[:6] + r[7:] for r in by_mode))
    assert rows(picking.pick_success_period(t, until="2024-01-03")) == expected(*(r for r in by_mode if r[1] == JAN[3]))
    assert rows(picking.pick_success(t, since="2024-01-04")) == expected(*(r[:6] + r[7:] for r in by_mode if r[1] == JAN[4]))


def test_line_net_sales_leave_out_lines_of_other_orders(t):
    want = [(1, 10, 1, 18.0), (2, 10, 1, 18.0), (3, 20, 2, None), (4, 30, 0, 0.0), (5, 20, None, None), (6, 10, 1, 18.0), (6, 10, 1, 18.0)]
    assert rows(picking.line_net_sales(t), "consignment_pk", "oren_pk", "shipped_quantity", "net_sales") == expected(*want)


def test_open_units_ignore_gates_and_fraud(t):
    want = [r for kind in DELIVERY for place in (VIC, NOWHERE)
            for r in ((None, JAN[3], *place, kind, 2, 3, 2), (None, None, *place, kind, 1, 3, None))]
    assert rows(picking.open_order_units(t)) == expected(*want)


def test_picking_detail_and_member_rollup(t):
    detail = picking.picking_detail(t, AS_OF)
    want = []
    for state, short, store in (VIC, NOWHERE):
        place = (store, state, short)
        for kind in DELIVERY:
            want += [(WEEK, *place, 1, kind, "C1", JAN[3], 0, 1, 2, 1, 18.0), (None, *place, 0, kind, "C3", JAN[3], 0, 0, 0, 0, None)]
        want += [(None, *place, 1, "INSTORE_PICKUP", "C2", JAN[3], 0, 0, 0, 0, 18.0), (WEEK, *place, 1, "INSTORE_PICKUP", "C6", JAN[4], 1, 1, 2, 2, 36.0)]
    assert rows(detail) == expected(*want)
    assert rows(picking.picking_detail(t, "2024-01-14 00:00:00"), "con_no") == [("C6",)] * 2
    rollup = [(w, *place, member, met, 1, kind, n, p, s, net) for w, *place, member, kind, _, _, met, n, p, s, net in want]
    assert rows(picking.member_pickup_rollup(detail)) == expected(*rollup)


def test_dispatch_deadline(t):
    due = ts("2024-01-02 15:00:00")
    columns = ["fy_pw", "fyp_rank", "store_no", "con_no", "ofc_type", "con_count", "wk_p_qty", "wk_s_qty", "tz_adj_due_ts", "c_failed_fulfilment_sla"]
    want = []
    for store, at, late in (("1001", due, 1), (None, None, 0)):
        for kind in DELIVERY:
            want += [(WEEK, 1, store, "C1", kind, 1, 11, 10, at, late), (WEEK, 1, store, "C3", kind, 0, 0, 0, at, 0)]
        want += [(WEEK, 1, store, "C2", "INSTORE_PICKUP", 0, 1, 1, at, late), (WEEK, 1, store, "C6", "INSTORE_PICKUP", 1, 2, 2, at, late)]
    assert rows(service.dispatch_deadline(t), *columns) == expected(*want)
    assert rows(service.dispatch_deadline_rolling(t, "2024-01-14 00:00:00"), *columns) == expected(*(r for r in want if r[3] == "C6"))


def test_pack_sla_and_ages_are_net_of_holidays(t):
    # C1 took 1,800 minutes with one holiday on the way; C3 and C4 were never packed.
    packed, waiting = (2024, 7, 2, WEEK), (None,) * 4
    want = [r for (state, short, store), name in ((VIC, "North"), (NOWHERE, "South"))
            for r in ((*packed, store, name, state, short, 1, 1, 1), (*waiting, store, name, state, short, 2, 0, 0))]
    assert rows(service.delivery_pack_sla(t, AS_OF)) == expected(*want)
    age = round((10 * 1440 + 22 * 60) / 1440 - 1, 9)
    assert rows(service.delivery_in_flight_age(t, AS_OF), "con_no", "current_age_days") == [("C1", age), ("C3", age), ("C4", age)]
    assert rows(service.delivery_addresses(t), "con_no", "store_no", "from_state", "dest_postcode", "dest_suburb") == expected(
        *((c, s, "VIC", "3000", "Testville") for c in ("C1", "C3", "C4") for s in ("1001", "1002")))


def test_delivery_mode_share(t):
    assert rows(orders.delivery_mode_share(t)) == expected((WEEK, 1, 2, "standard"), (WEEK, 1, 1, "express"))


def test_pickup_sla_is_sorted_by_date(spark):
    cons = [consignment(i, 1, ctype="INSTORE_PICKUP", status="READY_FOR_PICKUP", sent=f"2024-01-{day:02} 10:00:00", ready=f"2024-01-{day:02} 11:00:00",
                        promise=f"2024-01-{day:02} 12:00:00") for i, day in enumerate((9, 3, 20, 5, 12))]
    dates = [r.stw_date for r in service.pickup_sla(build(spark, sales_orders=[order(1)], consignments=cons), AS_OF).collect()]
    assert dates == [JAN[d] for d in (3, 5, 9, 12, 20)]


def test_unknown_week_ranks_first(spark):
    weeks = spark.createDataFrame([("FY2024P01W1",), (None,), ("FY2024P12W4",), ("FY2024P01W1",)], "fy_pw string")
    want = [("FY2024P01W1", 3), ("FY2024P01W1", 3), ("FY2024P12W4", 2), (None, 1)]
    assert rows(week_recency_rank(weeks)) == rows(week_recency_rank(weeks, per_week=True)) == expected(*want)


def test_other_schema_is_refused(spark, t, tmp_path):
    t.delivery_modes.withColumn("pk", F.col("pk").cast("int")).write.parquet(f"{tmp_path}/delivery_modes.parquet")
    with pytest.raises(SchemaMismatch, match="delivery_modes"):
        load_tables(spark, str(tmp_path)).delivery_modes.count()
