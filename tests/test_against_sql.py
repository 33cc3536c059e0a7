"""Snapshots, data-quality and parcel reports equal their independent SQL."""

import os

import pytest

from tests.compare import diff, duck, rows_of_duck, rows_of_spark
from tests.reference import PAIRS

# The odd-rows snapshot has NULL flags, repeated rows and repeated keys.
CORE_ON_ODD = {
    "consignment_codes", "duplicate_current_versions",
    "orphan_consignment_lines", "validate_inputs", "carrier_transit_sla", "pickup_collection_lag",
    "perfect_order_rate", "reorder_after_late_delivery", "product_short_picks", "split_product_pairs",
    "store_backlog_daily", "overdue_parcels_live",
}


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


def _check(spark, connections, folder, name, job, sql):
    con = connections.setdefault(folder, duck(folder))
    df = job(spark, folder)
    cols, expected = rows_of_duck(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    assert got, f"{name} returned no rows"
    problems = diff(got, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_small_snapshot(spark, data_root, connections, name, job, sql):
    _check(spark, connections, os.path.join(data_root, "sf0.001"), name, job, sql)


@pytest.mark.parametrize("name,job,sql", [p for p in PAIRS if p[0] in CORE_ON_ODD],
                         ids=[p[0] for p in PAIRS if p[0] in CORE_ON_ODD])
def test_odd_rows(spark, data_root, connections, name, job, sql):
    _check(spark, connections, os.path.join(data_root, "odd"), name, job, sql)
