"""Approximate reports stay within their estimators' error of exact answers."""

import os

from pickpack import jobs
from pickpack.plans import approx, orders
from tests.compare import duck


def _within(estimate, exact):
    size = 2 ** approx.SKETCH_SIZE_LOG
    if exact < size:
        return estimate == exact
    # Four standard deviations of the sketch's relative error.
    return abs(estimate - exact) <= 4 * exact / size ** 0.5


def test_approx_mode_share_matches_exact_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    keys = ["fy_pw", "delivery_mode"]
    got = {tuple(r[k] for k in keys): (r["count_ord_no"], r["count_con_no"])
           for r in jobs.approx_delivery_mode_share_job(spark, folder).collect()}
    want = {tuple(r[k] for k in keys): (r["count_ord_no"], r["count_con_no"])
            for r in jobs.delivery_mode_share_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert all(_within(e, x) for e, x in zip(got[key], exact)), (key, got[key], exact)


def test_approx_split_rate_matches_exact_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    keys = orders.SPLIT_KEYS
    got = {tuple(r[k] for k in keys): r for r in jobs.approx_split_rate_job(spark, folder).collect()}
    want = {tuple(r[k] for k in keys): r for r in jobs.split_rate_job(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert _within(g["ordno"], w["ordno"]) and _within(g["conno"], w["conno"])
        assert g["fyp_rank"] == w["fyp_rank"]


# Independent statement of the population behind the pack-time percentiles:
# started, uncancelled, packed deliveries with a live store path, per fiscal
# week of packing and store, one value per consignment and pack time.
POPULATION_SQL = """
WITH cal AS (
    SELECT date, 'FY' || accounting_year::VARCHAR || 'P'
                 || lpad(accounting_month_number::VARCHAR, 2, '0')
                 || 'W' || financial_week_in_period::VARCHAR AS fy_pw
    FROM fiscal_calendar
), pop AS (
    SELECT DISTINCT cal.fy_pw, st.store_no, c.pk AS consignment_pk,
           date_diff('minute', c.sent_ts, c.packed_ts) AS minutes
    FROM consignments c
    JOIN enum_values ty ON ty.pk = c.type_pk AND ty.is_current AND NOT ty.is_deleted
    JOIN enum_values s ON s.pk = c.status_pk AND s.is_current AND NOT s.is_deleted
    JOIN store_warehouses sw ON sw.warehouse_pk = c.warehouse_pk
         AND sw.is_current AND NOT sw.is_deleted
    JOIN stores st ON st.pk = sw.store_pk AND st.is_current AND NOT st.is_deleted
    LEFT JOIN cal ON cal.date = CAST(c.packed_ts AS DATE)
    WHERE c.is_current AND NOT c.is_deleted AND c.cancelled_ts IS NULL
      AND c.packed_ts IS NOT NULL AND ty.code <> 'INSTORE_PICKUP'
      AND s.code NOT IN ('SENT_TO_WAREHOUSE', 'WAVED')
)
SELECT fy_pw, store_no, count(DISTINCT consignment_pk) AS consignments,
       list(minutes ORDER BY minutes) AS values
FROM pop GROUP BY ALL
"""


def test_pack_time_percentiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(fy, store): (n, vals)
             for fy, store, n, vals in duck(folder).execute(POPULATION_SQL).fetchall()}
    rows = jobs.pack_time_percentiles_job(spark, folder).collect()
    assert {(r["fy_pw"], r["store_no"]) for r in rows} == set(exact)
    for r in rows:
        n, vals = exact[(r["fy_pw"], r["store_no"])]
        assert r["consignments"] == n
        tol = len(vals) / 10_000 + 1
        for p, v in ((0.5, r["p50_minutes"]), (0.9, r["p90_minutes"])):
            assert v in vals
            below = sum(x < v for x in vals)
            at_most = sum(x <= v for x in vals)
            assert below <= p * len(vals) + tol and at_most >= p * len(vals) - tol
