"""Exact top-k search by inner product with two cover trees.

All vectors are dealt to cells around the centres of a coarse cover; each
cell's blocks hold a cover tree of their vectors, and the queries are grouped
in the same way. No vector of a node can score more with any query of a group
than the bound that both centres and covering radii give. A group visits blocks from
the highest bound down, and a pair of nodes is pruned when its bound is below
the worst of the group's k-th scores so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written

#: Vectors that the centres of the cells are chosen from at most, and centres.
SAMPLE_VECTORS = 4096
CELLS = 16
#: Vectors of a block, and queries of a group, on average at most.
BLOCK_VECTORS = 4096
GROUP_QUERIES = 512
#: Vectors of a leaf.
LEAF = 128

#: Blocks that one task visits for a group, on average at most.
SLICE_BLOCKS = 64

BLOCK = "block string, center array<double>, radius double, tree binary"
FOUND = "group string, query_id long, vec_id long, score double"


@dataclass
class CoverTree:
    """Nodes of a cover tree over ``vectors[order]``: each covers the run ``low`` to ``high`` within
    ``radius`` of ``center``; its children split that run with at most half the radius."""

    order: np.ndarray
    low: list[int]
    high: list[int]
    center: np.ndarray
    radius: np.ndarray
    children: list[list[int]]


def build(vectors: np.ndarray, leaf: int = LEAF) -> CoverTree:
    """Cover tree of ``vectors`` (float64 rows). Repeated vectors share a leaf of radius 0."""
    order = np.arange(len(vectors))
    low, high, centers, radii, children = [], [], [], [], []

    def node(a: int, b: int, center: np.ndarray) -> int:
        number = len(low)
        low.append(a)
        high.append(b)
        centers.append(center)
        radii.append(float(np.sqrt(((vectors[order[a:b]] - center) ** 2).sum(axis=1)).max()))
        children.append([])
        return number

    open_nodes = [node(0, len(vectors), vectors.mean(axis=0))] if len(vectors) else []
    while open_nodes:
        n = open_nodes.pop()
        a, b, reach = low[n], high[n], radii[n] / 2
        if b - a <= leaf or not reach:
            continue
        # Greedy cover: every vector within reach of a new centre joins it.
        rest, runs = order[a:b], []
        while len(rest):
            center = vectors[rest[0]]
            near = ((vectors[rest] - center) ** 2).sum(axis=1) <= reach * reach
            runs.append((rest[near], center))
            rest = rest[~near]
            if len(runs) > (b - a) // (leaf // 4):
                break
        if len(rest) or len(runs) == 1:
            continue  # spread too thinly for smaller nodes to help
        at = a
        for members, center in runs:
            order[at:at + len(members)] = members
            child = node(at, at + len(members), center)
            children[n].append(child)
            open_nodes.append(child)
            at += len(members)
    return CoverTree(order, low, high, np.array(centers).reshape(len(low), -1), np.array(radii), children)


def to_bytes(tree: CoverTree, ids: np.ndarray, vectors: np.ndarray) -> bytes:
    """A tree with its ids and vectors, the latter in single precision where that is exact."""
    single = vectors.astype(np.float32)
    parent = np.full(len(tree.low), -1)
    for number, children in enumerate(tree.children):
        parent[children] = number
    out = BytesIO()
    np.savez(out, ids=ids, vectors=single if (single == vectors).all() else vectors, order=tree.order, low=tree.low,
             high=tree.high, center=tree.center, radius=tree.radius, parent=parent)
    return out.getvalue()


def from_bytes(data: bytes) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    """What ``to_bytes`` was given."""
    z = np.load(BytesIO(data))
    children: list[list[int]] = [[] for _ in z["low"]]
    for number, parent in enumerate(z["parent"].tolist()):
        if parent >= 0:
            children[parent].append(number)
    tree = CoverTree(z["order"], z["low"].tolist(), z["high"].tolist(), z["center"], z["radius"], children)
    return tree, z["ids"], z["vectors"].astype(np.float64)


def highest_score(center: np.ndarray, radius: float, centers: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Upper bound of the inner product between a ball and each of several balls."""
    sizes = np.sqrt((centers**2).sum(axis=1))
    bound = centers @ center + np.sqrt(center @ center) * radii + sizes * radius + radius * radii
    return bound + 1e-9 * (1 + np.abs(bound))


class Best:
    """The k highest scores of each query of a group so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def worst(self, members: np.ndarray) -> float:
        """The lowest k-th score among the queries ``members``."""
        return self.scores[members, -1].min()

    def offer(self, members: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries ``members`` with all ``vectors``."""
        scores = self.queries[members] @ vectors.T
        scores[self.ids[members][:, None] == ids[None, :]] = -np.inf
        useful = (scores >= self.scores[members, -1][:, None]).any(axis=1)
        members, scores = members[useful], scores[useful]
        if not len(members):
            return
        if scores.shape[1] > 4 * self.k:
            # Ties at the k-th place stay in, so that the smallest id can win.
            edge = np.partition(scores, -self.k, axis=1)[:, -self.k]
            keep = (scores >= edge[:, None]).any(axis=0)
            scores, ids = scores[:, keep], ids[keep]
        scores = np.concatenate([self.scores[members], scores], axis=1)
        found = np.concatenate([self.found[members], np.broadcast_to(ids, (len(members), len(ids)))], axis=1)
        order = np.lexsort((found, -scores), axis=1)[:, :self.k]
        self.scores[members] = np.take_along_axis(scores, order, axis=1)
        self.found[members] = np.take_along_axis(found, order, axis=1)


def search(best: Best, queries: CoverTree, ids: np.ndarray, vectors: np.ndarray, data: CoverTree) -> None:
    """Visit pairs of nodes of both trees, leaving out those whose bound is too low."""
    pairs = [(0, 0)]
    while pairs:
        q, d = pairs.pop()
        members = queries.order[queries.low[q]:queries.high[q]]
        bound = highest_score(queries.center[q], queries.radius[q], data.center[d:d + 1], data.radius[d:d + 1])[0]
        if bound < best.worst(members):
            continue
        if data.children[d] and (data.radius[d] >= queries.radius[q] or not queries.children[q]):
            under = np.array(data.children[d])
            bounds = highest_score(queries.center[q], queries.radius[q], data.center[under], data.radius[under])
            pairs += [(q, int(c)) for c in under[np.argsort(bounds)]]
        elif queries.children[q]:
            pairs += [(c, d) for c in queries.children[q]]
        else:
            inside = data.order[data.low[d]:data.high[d]]
            best.offer(members, ids[inside], vectors[inside])


def _cell_centers(vectors: DataFrame) -> np.ndarray:
    """Centres of a greedy farthest-first cover of a bounded sample."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").collect()
    sample = np.array([r.vector for r in rows], np.float64)
    if not len(sample):
        return sample
    chosen, distance = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < CELLS and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _blocks(vectors: DataFrame, centers: np.ndarray, size: int) -> DataFrame:
    """Vectors packed into blocks of about ``size``, none across cells, with centre and radius."""
    def cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch["vector"].to_pylist(), np.float64).reshape(batch.num_rows, -1)
            near = ((centers**2).sum(axis=1) - 2 * rows @ centers.T).argmin(axis=1) if len(rows) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(near, pa.int32()), batch["vec_id"], pa.array([r.tobytes() for r in rows], pa.binary())],
                ["cell", "vec_id", "vector"])

    def block(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(table.num_rows, -1)
        tree = build(rows)
        return pa.table({"block": [f"{key[0].as_py()}-{key[1].as_py()}"], "center": [tree.center[0].tolist()],
                         "radius": [float(tree.radius[0])],
                         "tree": pa.array([to_bytes(tree, table["vec_id"].to_numpy(), rows)], pa.binary())})

    cells = vectors.mapInArrow(cell, "cell int, vec_id long, vector binary")
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = cells.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))
    return written(dealt.select("cell", "part", "vec_id", "vector").groupBy("cell", "part").applyInArrow(block, BLOCK), "vector-blocks")


def _visit(pairs: DataFrame, groups: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each group's queries in the blocks that ``pairs`` (group, slice, block, bound) names."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, best, queries = None, None, None

        def found() -> pa.RecordBatch:
            here = np.isfinite(best.scores)
            return pa.RecordBatch.from_pydict({
                "group": pa.array([now[0]] * int(here.sum()), pa.string()), "query_id": np.repeat(best.ids, here.sum(axis=1)),
                "vec_id": best.found[here], "score": best.scores[here]})

        for batch in batches:
            for i in range(batch.num_rows):
                key = batch["group"][i].as_py(), batch["slice"][i].as_py()
                if key != now:
                    if best:
                        yield found()
                    now, (queries, ids, vectors) = key, from_bytes(batch["queries"][i].as_py())
                    best = Best(ids, vectors, k)
                if batch["bound"][i].as_py() >= best.worst(queries.order):
                    tree, ids, vectors = from_bytes(batch["tree"][i].as_py())
                    search(best, queries, ids, vectors, tree)
        if best:
            yield found()

    rows = pairs.join(data.select("block", "tree"), "block") \
        .join(groups.select(F.col("block").alias("group"), F.col("tree").alias("queries")), "group")
    return rows.select("group", "slice", "bound", "queries", "tree").repartition("group", "slice") \
        .sortWithinPartitions("group", "slice", F.desc("bound")).mapInArrow(run, FOUND)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both hold vec_id and vector (array<double>; shorter ones count as filled up
    with zeros); scores must stay below 2**53. A query's own id is never among
    its results; with fewer than ``k`` others, all are returned. Returns
    query_id, rank (from 1), vec_id and score. Ties go to the smaller vec_id.
    """
    length = vectors.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector"))).alias("vector")
    vectors, queries = vectors.select("vec_id", filled), queries.select("vec_id", filled)
    centers = _cell_centers(vectors)
    data, groups = _blocks(vectors, centers, BLOCK_VECTORS), _blocks(queries, centers, GROUP_QUERIES)

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    bound = (dot("q", "center") + F.sqrt(dot("q", "q")) * F.col("radius") + F.sqrt(dot("center", "center")) * F.col("r")
             + F.col("r") * F.col("radius"))
    slices = F.lit(1 + data.count() // SLICE_BLOCKS)
    # One row per group of queries and block of vectors; their contents follow only for pairs that the bound leaves.
    pairs = groups.select(F.col("block").alias("group"), F.col("center").alias("q"), F.col("radius").alias("r")) \
        .crossJoin(data.select("block", "center", "radius")) \
        .select("group", "block", F.pmod(F.xxhash64("block"), slices).alias("slice"), (bound * (1 + 1e-9) + 1e-9).alias("bound"))
    pairs = written(pairs, "node-pairs")
    first = pairs.groupBy("group").agg(F.max_by(F.struct("slice", "block", "bound"), "bound").alias("b")).select("group", "b.*")
    kth = _visit(first, groups, data, k).groupBy("group", "query_id").agg(F.min("score").alias("kth"), F.count("*").alias("n"))
    full = F.when(F.col("n") >= k, F.col("kth")).otherwise(F.lit(float("-inf")))
    worst = kth.groupBy("group").agg(F.min(full).alias("worst"))
    left = pairs.join(worst, "group", "left").where(F.col("bound") >= F.coalesce("worst", F.lit(float("-inf")))).drop("worst")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return _visit(left, groups, data, k).withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The 20 vectors below ``path`` closest to every twentieth one, by integer inner product.

    Components are scaled by 64 and rounded down. Vectors that are NULL or
    hold NULL or non-finite components take no part.
    """
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("v", lambda x: F.floor(x * 64).cast("double")).alias("vector")
    vectors = rows.where(F.col("v").isNotNull() & finite).select("vec_id", scaled)
    found = top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
