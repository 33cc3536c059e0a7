"""Streamed reports end equal to their batch reports when rows arrive in
several batches and the query is stopped and restarted between them."""

import os

import pytest
from pyspark.sql import functions as F

from pickpack import jobs
from pickpack.sources.schemas import SCHEMAS
from tests.compare import diff, rows_of_spark

STREAMED = ("consignments", "consignment_lines")
CHUNKS = 3


@pytest.fixture(scope="module")
def arrivals(spark, data_root, tmp_path_factory):
    """A copy of the smallest snapshot whose streamed tables are folders that
    fill in ``CHUNKS`` arrivals; returns (root, function adding the next one)."""
    src = os.path.join(data_root, "sf0.001")
    root = str(tmp_path_factory.mktemp("arrivals"))
    for name in SCHEMAS:
        if name not in STREAMED:
            spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    chunked = {name: spark.read.parquet(f"{src}/{name}.parquet")
               .withColumn("_chunk", F.abs(F.hash("pk")) % CHUNKS) for name in STREAMED}
    state = {"next": 0}

    def arrive():
        i = state["next"]
        for name, df in chunked.items():
            (df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1)
             .write.mode("append").parquet(f"{root}/{name}.parquet"))
        state["next"] += 1

    return root, arrive


def _run_in_two_parts(arrive, run):
    arrive()
    arrive()
    run()
    arrive()
    return run()


def test_streams_match_batch_after_restart(spark, arrivals, tmp_path_factory):
    root, arrive = arrivals
    scratch = str(tmp_path_factory.mktemp("streams"))
    folders = {k: f"{scratch}/{k}" for k in ("psr", "sla", "open", "upsert")}

    def run_all():
        return {
            "psr": jobs.pick_success_streaming_job(spark, root, folder=folders["psr"]),
            "sla": jobs.pickup_sla_streaming_job(spark, root, folder=folders["sla"]),
            "open": jobs.open_consignments_live_job(spark, root, folder=folders["open"]),
            "upsert": jobs.consignment_versions_upsert_job(spark, root, folder=folders["upsert"]),
        }

    out = _run_in_two_parts(arrive, run_all)

    batch = {"psr": jobs.pick_success_job(spark, root),
             "sla": jobs.pickup_sla_job(spark, root),
             "open": jobs.open_order_ageing_job(spark, root)}
    for key, want in batch.items():
        got = out[key].select(*want.columns)
        problems = diff(rows_of_spark(got), rows_of_spark(want))
        assert not problems, key + ":\n" + "\n".join(problems)

    upserted = out["upsert"]
    live_rows = set(rows_of_spark(jobs.current_consignments_job(spark, root)
                                  .select(*upserted.columns)))
    got_rows = rows_of_spark(upserted)
    assert len({r[0] for r in got_rows}) == len(got_rows)
    assert {r[0] for r in got_rows} == {r[0] for r in live_rows}
    assert set(got_rows) <= live_rows
