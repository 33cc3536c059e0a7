"""Moving a table to new shards with the fewest bytes moved.

Documents are grouped into blocks by hashed id within their old shard. From
the old shards' sizes and the new shards' capacities, a minimum-cost flow tells
how many bytes each old shard passes to each new one; a byte that stays costs
nothing. Whole blocks then follow the flow, and only shards that give or take
blocks are written again.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.sources.sinks import new_folder

#: Blocks of an old shard, and finer blocks of a block that is split, at most. The driver plans one row per block.
BLOCKS_PER_SHARD = 1024
#: Bytes that a document takes besides its text.
ROW_BYTES = 16

PLAN = "old_shard int, block int, shard int, slot_start long"


def least_cost_transfers(sizes: np.ndarray, capacities: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Amounts ``[old, new]`` that bring all ``sizes`` into ``capacities`` at the least total cost.

    Successive shortest paths: each step sends as much as fits along the
    cheapest path, which may take back part of an earlier transfer.
    ``capacities`` must hold all ``sizes``.
    """
    left, room = sizes.astype(np.int64).copy(), capacities.astype(np.int64).copy()
    flow = np.zeros(costs.shape, np.int64)
    while left.any():
        to_old = np.where(left > 0, 0.0, np.inf)
        to_new = np.full(len(room), np.inf)
        came_from, via_old = np.full(len(left), -1), np.full(len(room), -1)
        while True:  # a step is kept only if it shortens the way, so equal costs make no circles
            ways = to_old[:, None] + costs
            closer = ways.min(axis=0) < to_new - 1e-9
            via_old[closer] = ways.argmin(axis=0)[closer]
            to_new[closer] = ways.min(axis=0)[closer]
            back = np.where(flow > 0, to_new[None, :] - costs, np.inf)
            shorter = back.min(axis=1) < to_old - 1e-9
            if not shorter.any():
                break
            came_from[shorter] = back.argmin(axis=1)[shorter]
            to_old[shorter] = back.min(axis=1)[shorter]
        new = int(np.where(room > 0, to_new, np.inf).argmin())
        path, end = [], new
        while True:
            old = int(via_old[end])
            path.append((old, end))
            if came_from[old] < 0:
                break
            end = int(came_from[old])
            path.append((old, end))
        amount = min([left[old], room[new], *(flow[edge] for edge in path[1::2])])
        for k, edge in enumerate(path):
            flow[edge] += amount if k % 2 == 0 else -amount
        left[old] -= amount
        room[new] -= amount
    return flow


def equal_capacities(total: int, shards: int) -> np.ndarray:
    """``total`` split into ``shards`` parts that differ by one at most."""
    return total // shards + (np.arange(shards) < total % shards).astype(np.int64)


@dataclass
class Resharding:
    """Where blocks go, and the bytes that each old shard passes to each new one."""

    blocks: list[tuple[int, int, int, int]]
    transfers: np.ndarray

    @property
    def affected(self) -> list[int]:
        """Shards that give or take bytes; the others keep their files."""
        moved = self.transfers * ~np.eye(*self.transfers.shape, dtype=bool)
        gives, takes = set(np.flatnonzero(moved.any(axis=1))), set(np.flatnonzero(moved.any(axis=0)))
        return sorted(int(s) for s in gives | takes)


def blocks_to_split(blocks: list[tuple[int, int, int, int]], shards: int) -> list[tuple[int, int]]:
    """Blocks (old shard, block) to split so that whole blocks can follow the flow to ``shards`` shards of equal size.

    An old shard that feeds ``k`` new ones has its ``k - 1`` largest blocks
    split. While these wait, one of the ``k`` has room for any other block.
    """
    sizes = np.zeros(1 + max((b[0] for b in blocks), default=0), np.int64)
    for old, _, size, _ in blocks:
        sizes[old] += size
    flow = least_cost_transfers(sizes, equal_capacities(int(sizes.sum()), shards), 1.0 - np.eye(len(sizes), shards))
    left = np.maximum(np.count_nonzero(flow, axis=1) - 1, 0)
    out = []
    for old, block, _, _ in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        if left[old]:
            left[old] -= 1
            out.append((old, block))
    return out


def plan_blocks(blocks: list[tuple[int, int, int, int]], shards: int, capacities: np.ndarray | None = None,
                costs: np.ndarray | None = None) -> Resharding:
    """Assign blocks, given as (old shard, block, bytes, rows), to ``shards`` new shards.

    Large blocks go first, each to the new shard that is owed most from its
    old one, so the sizes reached differ from the flow by less than the last,
    smallest blocks wherever blocks allow it.
    """
    old_count = 1 + max((b[0] for b in blocks), default=0)
    sizes = np.zeros(old_count, np.int64)
    for old, _, size, _ in blocks:
        sizes[old] += size
    if capacities is None:
        capacities = equal_capacities(int(sizes.sum()), shards)
    if costs is None:
        costs = 1.0 - np.eye(old_count, shards)
    flow = least_cost_transfers(sizes, capacities, costs)
    owed, used = flow.copy(), flow > 0
    goes: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    moved = np.zeros_like(flow)
    for old, block, size, rows in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        new = int(np.where(used[old], owed[old], np.iinfo(np.int64).min).argmax())
        owed[old, new] -= size
        moved[old, new] += size
        goes[new].append((old, block, rows))
    out = []
    for new, members in goes.items():
        slot = 0
        for old, block, rows in sorted(members):
            out.append((old, block, new, slot))
            slot += rows
    return Resharding(out, moved)


def reshard(docs: DataFrame, old_shard: Column, shards: int, folder: str) -> tuple[DataFrame, Resharding]:
    """Move ``docs`` (doc_id, text and any other columns) to ``shards`` shards of equal size.

    ``old_shard`` gives each row's present shard, an integer from 0. Shards
    that change are written to ``folder``, one sub-folder each; rows of the
    others are read from where they are. A row's size is the UTF-8 length of
    its text (NULL: 0) plus ``ROW_BYTES``. Returns all rows with columns shard
    and slot (place in the shard, gapless from 0), and the plan.
    Columns of ``docs`` that bear the names of the added ones are replaced.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS_PER_SHARD)).cast("int")
    placed = docs.withColumns({"old_shard": old_shard.cast("int"), "block": block}).drop("shard", "slot", "slot_start")

    def sizes(rows: DataFrame) -> list[tuple[int, int, int, int]]:
        found = rows.select("old_shard", "block", size.alias("size")).groupBy("old_shard", "block") \
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        return [(r.old_shard, r.block, r.bytes, r.n) for r in found.collect()]

    blocks = sizes(placed)
    split = set(blocks_to_split(blocks, shards))
    is_split = (F.col("old_shard").cast("long") * BLOCKS_PER_SHARD + F.col("block")).isin([o * BLOCKS_PER_SHARD + b for o, b in split])
    finer = F.col("block") + BLOCKS_PER_SHARD * (1 + F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(BLOCKS_PER_SHARD)).cast("int"))
    finer_sizes = sizes(placed.where(is_split).withColumn("block", finer)) if split else []
    placed = placed.withColumn("block", F.when(is_split, finer).otherwise(F.col("block")))
    plan = plan_blocks([b for b in blocks if b[:2] not in split] + finer_sizes, shards)
    goes = F.broadcast(spark.createDataFrame(plan.blocks, PLAN))
    moving = placed.join(goes, ["old_shard", "block"])
    changes = F.col("shard").isin(plan.affected)
    # A task holds rows of few old shards, each of which feeds few new ones: few files, no shuffle.
    out = moving.where(changes)
    out.write.partitionBy("shard").parquet(folder)
    rows = spark.read.schema(out.schema).parquet(folder)
    if len(plan.affected) < len({b[2] for b in plan.blocks}):
        rows = rows.unionByName(moving.where(~changes))
    in_block = Window.partitionBy("old_shard", "block").orderBy("doc_id")
    return rows.withColumn("slot", F.col("slot_start") + F.row_number().over(in_block) - 1), plan


def document_resharding(spark: SparkSession, path: str, shards: int = 40) -> DataFrame:
    """Move all documents below ``path`` from their present files to ``shards`` shards of equal bytes.

    A file belongs to the old shard that its hashed name gives. Returns the
    place of each document, with size and text CRC-32 as read from the new files.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet")
    old = F.pmod(F.crc32(F.col("_metadata.file_name").cast("binary")), F.lit(shards))
    docs = docs.select("doc_id", "text", old.alias("old_shard"))
    rows, _ = reshard(docs, F.col("old_shard"), shards, new_folder(spark, "new-shards"))
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
