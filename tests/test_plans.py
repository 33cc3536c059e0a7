"""Plan shape of the reports as it would be at full scale.

With automatic broadcasting switched off (as it is for the fact tables at
full size) only dimensions proven small may be broadcast, no report may pair
rows without a join key or run Python per row, and the version filters and
column pruning must reach the Parquet scans.
"""

import os
import re

import pytest

from pickpack import jobs

FACTS = ("sales_orders.parquet", "order_lines.parquet", "consignments.parquet",
         "consignment_lines.parquet")

REPORTS = ["order_line_prices", "pickup_sla", "member_pickup_rollup", "delivery_pack_sla",
           "delivery_mode_share", "dispatch_deadline", "open_order_ageing", "open_order_units",
           "pick_success_by_mode", "pick_success", "split_rate", "consignment_holiday_counts",
           "picking_detail", "store_week_scorecard", "oldest_open_consignments",
           "approx_delivery_mode_share", "pack_time_percentiles", "validate_inputs"]


@pytest.fixture(scope="module")
def plans(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "100000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield {name: getattr(jobs, name + "_job")(spark, folder)._jdf.queryExecution()
               .executedPlan().toString() for name in REPORTS}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _subtrees(plan: str, marker: str):
    """Text of every subtree whose root line contains ``marker``."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            body = [line]
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                    break
                body.append(nxt)
            yield "\n".join(body)


@pytest.mark.parametrize("name", REPORTS)
def test_no_pairing_without_keys_or_python_rows(plans, name):
    plan = plans[name]
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", REPORTS)
def test_only_dimensions_are_broadcast(plans, name):
    for tree in _subtrees(plans[name], "BroadcastExchange"):
        scanned = [f for f in FACTS if re.search(rf"\b{re.escape(f)}", tree)]
        assert not scanned, f"{name} broadcasts a scan of {scanned}"
        # Addresses are broadcast only as the stores' own addresses, a side
        # as small as the proven store path.
        if "addresses.parquet" in tree:
            assert "stores.parquet" in tree, f"{name} broadcasts customer addresses"


def test_version_filters_reach_the_scan(plans):
    plan = plans["pick_success"]
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "consignments.parquet" in line]
    assert scans
    for line in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", line).group(1)
        assert "EqualTo(is_current,true)" in pushed
        assert "Not(EqualTo(is_deleted,true))" in pushed or "EqualTo(is_deleted,false)" in pushed


def test_scans_read_only_needed_columns(plans):
    plan = plans["split_rate"]
    schemas = re.findall(r"consignments\.parquet.*?ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for cols in schemas:
        assert "delivery_cost" not in cols and "carrier" not in cols


def test_top_k_limits_each_state_before_the_shuffle(plans):
    plan = plans["oldest_open_consignments"]
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial != -1
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(state_abv" in line]
    # The partial limit sits below (after, in the printed tree) the shuffle by state.
    assert limits and exchanges and min(limits) > min(exchanges)


@pytest.mark.parametrize("name", ["dispatch_deadline", "split_rate", "psr_week_over_week"])
def test_fact_tables_are_read_once_per_use(spark, data_root, name):
    plan = getattr(jobs, name + "_job")(spark, os.path.join(data_root, "sf0.001"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet [^\n]*consignment_lines\.parquet", text)) <= 1


def test_orphan_lines_read_each_table_once(spark, data_root):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folder = os.path.join(data_root, "sf0.001")
        plan = jobs.orphan_consignment_lines_job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("FileScan parquet") == 3
    # Lines are shuffled by each of their two keys, the other tables by their own.
    assert plan.count("Exchange hashpartitioning") == 4
