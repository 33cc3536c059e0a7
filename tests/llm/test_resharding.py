"""Transfers against all possible ones, and rows kept through a move."""

from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from pickpack.llm.resharding import ROW_BYTES, equal_capacities, least_cost_transfers, reshard
from pickpack.sources.sinks import new_folder


def test_no_other_transfers_cost_less():
    random = np.random.default_rng(3)
    for _ in range(20):
        sizes, costs = random.integers(0, 4, 2), random.integers(0, 5, (2, 3))
        capacities = equal_capacities(int(sizes.sum()), 3)
        found = least_cost_transfers(sizes, capacities, costs)
        assert (found.sum(axis=1) == sizes).all() and (found.sum(axis=0) <= capacities).all() and (found >= 0).all()
        tables = (np.array(t).reshape(2, 3) for t in product(range(4), repeat=6))
        least = min((t * costs).sum() for t in tables if (t.sum(axis=1) == sizes).all() and (t.sum(axis=0) <= capacities).all())
        assert (found * costs).sum() == least


def test_all_rows_arrive_in_shards_of_equal_size(spark, table):
    texts = [None, "", "é"] + ["word " * (i % 50) for i in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5, "repeated"), (5, "repeated")]
    docs = table(rows).withColumn("shard", F.lit("old name")).repartition(3)
    moved, plan = reshard(docs, F.when(F.col("doc_id") < 400, 0).otherwise(1), 4, new_folder(spark, "shards"))
    found = moved.collect()
    def key(row):
        return row[0], row[1] or "", row[1] is None

    assert sorted([(r.doc_id, r.text) for r in found], key=key) == sorted(rows, key=key)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + ROW_BYTES
        slots[r.shard].append(r.slot)
    assert len(sizes) == 4 and max(sizes.values()) - min(sizes.values()) < 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_rows(spark, table):
    moved, _ = reshard(table([]), F.lit(0), 3, new_folder(spark, "shards"))
    assert moved.collect() == []


def test_one_large_old_shard_gives_equal_shards(spark):
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("x" * 84).alias("text"))
    moved, _ = reshard(docs, F.lit(0), 40, new_folder(spark, "shards"))
    rows = [r["count"] for r in moved.groupBy("shard").count().collect()]
    assert len(rows) == 40 and sum(rows) == 200_000 and max(rows) - min(rows) <= 5
