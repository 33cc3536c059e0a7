"""Published reports can be selected from by name."""

from pickpack import jobs
from pickpack.plans import picking
from pickpack.plans.views import report_views
from tests.builders import build, con_line, consignment, line, order


def _small(spark):
    return build(spark, sales_orders=[order(1, subtotal=20, discounts=0)], order_lines=[line(1, 1, qty=1, total=20)],
                 consignments=[consignment(1, 1, packed="2024-01-03 12:00:00")], consignment_lines=[con_line(1, 1, 1)])


def test_views_list_their_columns(spark):
    rows = report_views(_small(spark), "2024-01-10 00:00:00").collect()
    split = [(r.position, r.column_name, r.row_count, r.filled) for r in rows if r.view_name == "split_rate"]
    assert [c for _, c, _, _ in split] == spark.table("split_rate").columns
    assert {(n, filled) for _, _, n, filled in split} == {(1, 1)}
    assert len({r.view_name for r in rows}) == 11
    # No consignment is open, and the view still lists its columns.
    empty = [r for r in rows if r.view_name == "open_order_units"]
    assert empty and all(r.row_count == r.filled == 0 for r in empty)


def test_pick_success_views_share_one_table_of_sales(spark):
    t = _small(spark)
    t = t.with_frames(delivery_modes=t.delivery_modes.union(t.delivery_modes),  # repeated modes count twice by mode only
                      consignment_lines=t.consignment_lines.union(t.consignment_lines))
    report_views(t, "2024-01-10 00:00:00")
    alone = {"pick_success": picking.pick_success(t), "pick_success_by_mode": picking.pick_success_by_mode(t),
             "member_pickup_rollup": picking.member_pickup_rollup(picking.picking_detail(t, as_of="2024-01-10 00:00:00"))}
    for name, report in alone.items():
        view = spark.table(name)
        assert view.inputFiles() and all("consignment-sales" in f for f in view.inputFiles())
        assert view.collect() == report.collect() != []


def test_jobs_publish_their_result(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job, name in ((jobs.current_orders_job, "current_orders"), (jobs.split_rate_job, "split_rate"),
                      (jobs.picking_detail_job, "picking_detail")):
        spark.catalog.dropTempView(name)
        rows = job(spark, folder).count()
        assert rows == spark.sql(f"SELECT count(*) FROM {name}").first()[0] > 0
