"""Reports derived from other reports' rows, worked out by hand on a few made-up rows."""

import datetime as dt

import pytest

from pickpack.plans import derived, picking
from tests.builders import build, consignment, order
from tests.test_report_values import DELIVERY, NOWHERE, VIC, expected, rows, t

WEEKS = ["FY2024P07W1", "FY2024P07W2"]
DAY = dt.date(2024, 1, 3)


@pytest.fixture(scope="module")
def picks(spark):
    return spark.createDataFrame([
        (WEEKS[0], DAY, "Victoria", "VIC", "1001", "INSTORE_PICKUP", 3, 10, 9, 20.25), (WEEKS[0], DAY, "Victoria", "VIC", "1001", "INSTORE_PICKUP", 1, 10, 6, None),
        (WEEKS[1], DAY, "Victoria", "VIC", "1001", "INSTORE_PICKUP", 2, 4, 4, 1.5), (WEEKS[1], DAY, "Victoria", "VIC", "1002", "HOME_DELIVERY", 0, 0, None, 0.0),
        (None, DAY, "Victoria", "VIC", "1001", "HOME_DELIVERY", 1, None, 2, 7.0)],
        "fy_pw string, fk_created_date date, state string, state_abv string, store_no string, ofc_type string, "
        "consignments long, units_assigned long, units_completed long, wk_net_sales double")


@pytest.fixture(scope="module")
def dispatch(spark):
    return spark.createDataFrame([
        (WEEKS[0], "1001", "VIC", "HOME_DELIVERY", "C1", " roo post", 4.0, 1, 1), (WEEKS[0], "1002", "VIC", "HOME_DELIVERY", "C1", "ROO POST", 4.0, 1, 0),
        (WEEKS[0], "1001", "VIC", "HOME_DELIVERY", "C2", "Roo Post", 7.0, 1, 0), (WEEKS[0], "1001", "VIC", "HOME_DELIVERY", "C3", "Roo Post", 99.0, 0, 1),
        (WEEKS[0], "1001", "VIC", "INSTORE_PICKUP", "C4", None, None, 1, 1)],
        "fy_pw string, store_no string, state string, ofc_type string, con_no string, carrier string, con_delivery_cost double, "
        "con_count long, c_failed_fulfilment_sla int")


def test_pick_rates(spark, picks):
    assert rows(derived.pick_success_rate(picks)) == expected(
        (WEEKS[0], "1001", "VIC", "INSTORE_PICKUP", 20, 15, 0.75), (WEEKS[1], "1001", "VIC", "INSTORE_PICKUP", 4, 4, 1.0),
        (WEEKS[1], "1002", "VIC", "HOME_DELIVERY", 0, None, None), (None, "1001", "VIC", "HOME_DELIVERY", None, 2, None))
    assert rows(derived.psr_week_over_week(build(spark), picks)) == expected(
        ("1001", WEEKS[0], 20, 15, 0.75, None, None), ("1001", WEEKS[1], 4, 4, 1.0, 0.75, 0.25), ("1002", WEEKS[1], 0, None, None, None, None))
    assert rows(derived.unfulfilled_units(picks)) == expected(
        (DAY, "1001", "INSTORE_PICKUP", 24, 19, 5), (DAY, "1002", "HOME_DELIVERY", 0, None, 0), (DAY, "1001", "HOME_DELIVERY", None, 2, -2))


def test_breaches_count_counted_consignments_once(dispatch):
    assert rows(derived.dispatch_breach_rate(dispatch)) == expected(
        (WEEKS[0], "1001", "VIC", "HOME_DELIVERY", 2, 1, 0.5), (WEEKS[0], "1002", "VIC", "HOME_DELIVERY", 1, 0, 0.0),
        (WEEKS[0], "1001", "VIC", "INSTORE_PICKUP", 1, 1, 1.0))
    assert rows(derived.carrier_dispatch_performance(dispatch)) == [(WEEKS[0], "ROO POST", 2, 1, 5.5)]


def test_service_rates_and_state_scorecard(spark, picks):
    pickups = spark.createDataFrame([(WEEKS[0], "1001", "NORTH", "Victoria", 3, 1), (WEEKS[0], "1001", "NORTH", "Victoria", 1, 1), (WEEKS[1], "1009", "WEST", None, 2, 2)],
                                    "fy_pw string, location_code string, location_name string, state_name string, total_con_count long, sla_achieved_count long")
    packs = spark.createDataFrame([(WEEKS[0], "1001", "Victoria", "VIC", 4, 1, 3), (None, "1001", "Victoria", "VIC", 2, 0, 0)],
                                  "fy_pw string, store_no string, state string, state_abv string, con_total_1day long, con_pass_1day long, con_pass_2day long")
    assert rows(derived.pickup_sla_rate(pickups)) == expected((WEEKS[0], "1001", "NORTH", "Victoria", 4, 2, 0.5), (WEEKS[1], "1009", "WEST", None, 2, 2, 1.0))
    assert rows(derived.delivery_pack_sla_rate(packs)) == expected((WEEKS[0], "1001", "VIC", 4, 1, 3, 0.25, 0.75), (None, "1001", "VIC", 2, 0, 0, 0.0, 0.0))
    assert rows(derived.state_week_scorecard(pickups, packs, picks)) == expected(
        (WEEKS[0], "Victoria", 4, 2, 4, 1, 3, 20, 15, 20.25), (WEEKS[1], "Victoria", None, None, None, None, None, 4, 4, 1.5))


def test_mode_mix(spark):
    share = spark.createDataFrame([(WEEKS[0], 3, 4, "standard"), (WEEKS[0], 1, 1, None), (None, 2, 2, "express")],
                                  "fy_pw string, count_ord_no long, count_con_no long, delivery_mode string")
    assert rows(derived.delivery_mode_mix(share)) == expected((WEEKS[0], "standard", 3, 0.75), (WEEKS[0], None, 1, 0.25), (None, "express", 2, 1.0))


def test_split_rate_by_state(spark):
    cons = [consignment(i, o, packed="2024-01-03 10:00:00", warehouse=w) for i, o, w in ((1, 1, 100), (2, 1, 100), (3, 2, 100), (4, 2, 999))]
    assert rows(derived.split_rate_by_state(build(spark, sales_orders=[order(1), order(2)], consignments=cons))) == expected(
        (WEEKS[1], "VIC", 2, 3, 1.5), (WEEKS[1], None, 1, 1, 1.0))


def test_open_order_lists(spark):
    ages = [("VIC", "INSTORE_PICKUP", age, f"C{i:02}") for i, age in enumerate((0, 1, 2, 3, 4, 7, 8, 14, 15, 400, 400, None))] + [("VIC", "HOME_DELIVERY", 1, "C00")]
    open_orders = spark.createDataFrame(ages, "state_abv string, ofc_type string, order_age int, conno string")
    buckets = [("0-1", 2), ("2-3", 2), ("4-7", 2), ("8-14", 2), ("15+", 3), (None, 1)]
    assert rows(derived.open_order_age_buckets(open_orders)) == expected(
        *(("VIC", "INSTORE_PICKUP", b, n, n) for b, n in buckets), ("VIC", "HOME_DELIVERY", "0-1", 1, 1))
    oldest = derived.oldest_open_consignments(open_orders, 4).orderBy("age_rank").collect()
    assert [(r.conno, r.order_age) for r in oldest] == [("C09", 400), ("C10", 400), ("C08", 15), ("C07", 14)]


def test_sales_and_members(spark, t):
    both = [place[1] for place in (VIC, NOWHERE)]
    assert rows(derived.net_sales_by_state_week(picking.pick_success_by_mode(t))) == expected(
        *(r for state in both for r in ((WEEKS[1], state, "standard", 18.0 * 4, 3), (None, state, "standard", 18.0, 0), (None, state, "express", None, 0))))
    at = dt.datetime(2024, 1, 3, 9)
    assert rows(picking.customer_cancel_sales(t)) == [(None, at, s, "INSTORE_PICKUP", "standard", "CANCELLED", 18.0) for s in ("1001", "1002")]
    rollup = picking.member_pickup_rollup(picking.picking_detail(t, "2024-01-13 08:00:00"))
    types = len(DELIVERY)
    assert rows(derived.member_pickup_share(rollup)) == expected(
        *(r for s in ("1001", "1002") for r in ((WEEKS[1], s, types + 1, types + 1, 1.0), (None, s, 1, types + 1, round(1 / 3, 9)))))
