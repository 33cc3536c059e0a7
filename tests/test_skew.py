"""Reports stay exact when one order holds most of the rows and Spark splits
its partitions at run time.

The tables are built here: one hot order with three consignments and most of
the lines (some lines repeated as replicated copies), beside a few ordinary
orders. Automatic broadcasting is off and the skew thresholds are tiny, so
the fact joins are sort-merge joins that adaptive execution may split.
"""

import pytest
from pyspark.sql import functions as F

from pickpack import load_tables
from pickpack.plans import picking
from tests.builders import build, con_line, consignment, line, order
from tests.compare import TABLES, diff

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    # These tables are so small that a step before a join would end in one task, with nothing left to split.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
    "spark.sql.shuffle.partitions": "8",
}


@pytest.fixture(scope="module")
def hot_folder(spark, tmp_path_factory):
    hot_lines = 240
    orders = [order(1, subtotal=2400, discounts=240)] + [order(i, subtotal=20, discounts=0)
                                                          for i in range(2, 12)]
    lines = [line(i, 1, qty=2, total=20) for i in range(1, hot_lines + 1)]
    lines += [line(1, 1, qty=2, total=20)] * 30
    lines += [line(1000 + i, i, qty=1, total=20) for i in range(2, 12)]
    # The third hot consignment is picked but not yet packed, so still open.
    cons = [consignment(j, 1, packed=f"2024-01-0{j + 1} 12:00:00", picked="2024-01-02 11:00:00")
            for j in (1, 2)]
    cons += [consignment(3, 1, status="PICKED", picked="2024-01-04 11:00:00")]
    cons += [consignment(10 + i, i, packed="2024-01-03 12:00:00") for i in range(2, 12)]
    cl = [con_line(i, 1 + (i % 3), i, qty=2, shipped=2 - (i % 2))
          for i in range(1, hot_lines + 1)]
    cl += [con_line(1, 2, 1, qty=2, shipped=1)] * 20
    cl += [con_line(1000 + i, 10 + i, 1000 + i) for i in range(2, 12)]
    t = build(spark, sales_orders=orders, order_lines=lines, consignments=cons,
              consignment_lines=cl)
    folder = str(tmp_path_factory.mktemp("hot"))
    for name in TABLES:
        t.table(name).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def skewed(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_hot_order_totals(spark, hot_folder, skewed):
    """240 hot lines of two units at 10 each, a tenth off: odd lines ship one unit, even ones two; ten plain lines
    of one unit at 20. Line prices are per distinct line; repeated copies don't add units."""
    t = load_tables(spark, hot_folder)
    prices = picking.order_line_prices(t).agg(F.count("*"), F.sum("adj_item_base_price"), F.sum("discount_per_item")).first()
    assert tuple(prices) == (250, 240 * 10 + 10 * 20, 240.0)


@pytest.mark.parametrize("report", [picking.order_line_prices, picking.pick_success], ids=lambda report: report.__name__)
def test_hot_order_is_split(spark, hot_folder, skewed, report):
    rows = report(load_tables(spark, hot_folder))
    rows.collect()
    assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
