"""Reports when later versions arrive, when nothing qualifies, and when inputs are clean."""

from pickpack import jobs
from pickpack.plans import derived, quality
from tests.builders import build, consignment, order
from tests.compare import TABLES


def write(tables, root, names=TABLES, mode="errorifexists"):
    for name in names:
        tables.table(name).coalesce(1).write.mode(mode).parquet(f"{root}/{name}.parquet")
    return str(root)


def test_closed_consignment_leaves_the_open_list(spark, tmp_path):
    picked = consignment(1, 1, status="PICKED", picked="2024-01-02 11:00:00")
    waiting = consignment(2, 1, status="WAVED")
    packed = consignment(1, 1, status="PACKED", picked="2024-01-02 11:00:00", packed="2024-01-02 12:00:00")
    root = write(build(spark, sales_orders=[order(1)], consignments=[picked, waiting]), tmp_path / "in")
    folder = str(tmp_path / "out")

    def listed():
        return sorted(r.conno for r in jobs.open_consignments_live_job(spark, root, folder=folder).collect())

    assert listed() == ["C1", "C2"]
    write(build(spark, consignments=[packed]), root, ["consignments"], "append")
    assert listed() == ["C2"]


def test_later_version_of_a_pickup_counts_once(spark, tmp_path):
    def pickup(ready):
        return consignment(1, 1, status="READY_FOR_PICKUP" if ready else "PICKED", ctype="INSTORE_PICKUP", ready=ready,
                           promise="2024-01-02 15:00:00")

    root = write(build(spark, sales_orders=[order(1)], consignments=[pickup(None)]), tmp_path / "in")
    folder = str(tmp_path / "out")
    first = jobs.pickup_sla_streaming_job(spark, root, folder=folder).collect()
    assert [(r.total_con_count, r.sla_achieved_count) for r in first] == [(1, 0)]
    write(build(spark, consignments=[pickup("2024-01-02 12:00:00")]), root, ["consignments"], "append")
    second = jobs.pickup_sla_streaming_job(spark, root, folder=folder).collect()
    assert [(r.total_con_count, r.sla_achieved_count) for r in second] == [(1, 1)]


def test_pickup_that_moves_or_is_cancelled_leaves_its_old_day(spark, tmp_path):
    def pickup(pk, sent, **changes):
        return consignment(pk, 1, status="PICKED", ctype="INSTORE_PICKUP", sent=sent, promise="2024-01-04 15:00:00", **changes)

    root = write(build(spark, sales_orders=[order(1)], consignments=[pickup(1, "2024-01-02 09:00:00"), pickup(2, "2024-01-03 09:00:00")]),
                 tmp_path / "in")
    folder = str(tmp_path / "out")

    def days():
        return sorted((str(r.stw_date), r.total_con_count) for r in jobs.pickup_sla_streaming_job(spark, root, folder=folder).collect())

    assert days() == [("2024-01-02", 1), ("2024-01-03", 1)]
    write(build(spark, consignments=[pickup(1, "2024-01-03 10:00:00")]), root, ["consignments"], "append")
    assert days() == [("2024-01-03", 2)]
    write(build(spark, consignments=[pickup(2, "2024-01-03 09:00:00", cancelled="2024-01-03 11:00:00")]), root, ["consignments"], "append")
    assert days() == [("2024-01-03", 1)]


def test_later_row_takes_the_place_of_an_earlier_one(spark, tmp_path):
    root = write(build(spark, consignments=[consignment(1, 1), consignment(2, 1)]), tmp_path / "in")
    folder = str(tmp_path / "out")

    def orders():
        return sorted((r.pk, r.order_pk) for r in jobs.consignment_versions_upsert_job(spark, root, folder=folder).collect())

    assert orders() == [(1, 1), (2, 1)]
    write(build(spark, consignments=[consignment(1, 7), consignment(2, 8, current=False), consignment(3, 9)]), root, ["consignments"], "append")
    assert orders() == [(1, 7), (2, 1), (3, 9)]


def test_streams_without_a_qualifying_row_are_empty(spark, tmp_path):
    root = write(build(spark, consignments=[consignment(1, 1, current=False)]), tmp_path / "in")
    assert jobs.pickup_sla_streaming_job(spark, root).collect() == []
    assert jobs.pick_success_streaming_job(spark, root).collect() == []


def test_clean_inputs_have_zero_counts(spark, tmp_path):
    found = quality.validate_inputs(build(spark), str(tmp_path / "quarantine")).collect()
    assert len(found) > len(TABLES) and {r.bad_rows for r in found} == {0}


def test_week_with_only_uncounted_dispatches_is_listed(spark):
    pickup = spark.createDataFrame([], "fy_pw string, location_code string, total_con_count long, sla_achieved_count long")
    pack = spark.createDataFrame([], "fy_pw string, store_no string, con_total_1day long, con_pass_1day long")
    picks = spark.createDataFrame([], "fy_pw string, store_no string, units_assigned long, units_completed long, wk_net_sales double")
    dispatch = spark.createDataFrame([("FY2024P07W1", "1001", "C1", 0, 1)],
                                     "fy_pw string, store_no string, con_no string, con_count long, c_failed_fulfilment_sla int")
    row, = derived.store_week_scorecard(pickup, pack, picks, dispatch).collect()
    assert (row.dispatch_counted, row.dispatch_breaches, row.pickups_total) == (0, 0, None)
