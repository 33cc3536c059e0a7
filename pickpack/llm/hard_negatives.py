"""Hard negatives: vectors of other labels that score almost as high as an anchor's own.

Scores are exact inner products of whole numbers, found without multiplying. For
every eight dimensions of an anchor, a table holds the sum of each of the 256
subsets of its eight components. A candidate's components are cut into bit
planes, and the eight bits of a plane and eight dimensions are one byte: the
place of its subset in that table. A score is the sum of the looked-up entries of
all planes, each plane shifted by its bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written

#: Candidates of a block and anchors of a group at most.
BLOCK_ROWS = 4096
GROUP_ANCHORS = 256

#: Pairs of a block and a group that a task scores, while there are few.
PAIRS_OF_TASK = 2
MOST_TASKS = 20_000

BLOCK = "first_id long, ids binary, labels binary, planes binary"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes of whole-number ``vectors``: one per bit plane, eight dimensions and vector.

    Planes go from the highest bit, which counts negative, to the lowest. The
    dimensions are filled up with zeros to a multiple of eight.
    """
    size = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 8)))
    bits = [np.packbits((filled >> p & 1).astype(bool), axis=1, bitorder="little").T for p in range(size - 1, -1, -1)]
    return np.ascontiguousarray(np.array(bits))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions, the sums of the 256 subsets of each anchor's components there: dimensions x 256 x anchors."""
    filled = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = filled.reshape(len(anchors), filled.shape[1] // 8, 8).transpose(1, 2, 0)
    sums = np.zeros((groups.shape[0], 1, len(anchors)), np.int64)
    for i in range(8):
        # The subsets with component i are those without it, plus the component.
        sums = np.concatenate([sums, sums + groups[:, i:i + 1]], axis=1)
    return sums


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors, from their bit planes and tables."""
    # No sum on the way exceeds this; half as wide numbers take half the time.
    most = int(np.abs(tables).max(axis=1).sum(axis=0).max(initial=0)) << len(planes)
    tables = tables.astype(np.int32 if most < 2**31 else np.int64)
    total = np.zeros((planes.shape[2], tables.shape[2]), tables.dtype)
    for place, plane in enumerate(planes):
        looked_up = sum((table[subset] for table, subset in zip(tables, plane, strict=True)), np.zeros_like(total))
        total = -looked_up if place == 0 else 2 * total + looked_up
    return total.astype(np.int64)


# Blocks of candidates meet groups of anchors ----------------------------------------


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = lists.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """All candidates, packed as bit planes in the order of their ids."""
    def packed(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("vec_id").combine_chunks()
        planes = bit_planes(_matrix(table["vector"].chunk(0), width))
        values = [table["vec_id"][0].as_py(), *(table[c].to_numpy().astype(np.int64).tobytes() for c in ("vec_id", "label")), planes.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (pa.int64(), *[pa.binary()] * 3), strict=True)],
                                          ["first_id", "ids", "labels", "planes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                if n + part.num_rows > BLOCK_ROWS:
                    yield packed(pa.Table.from_batches(held))
                    held, n = [], 0
                held.append(part)
                n += part.num_rows
        if n:
            yield packed(pa.Table.from_batches(held))

    return written(rows.select("vec_id", "label", "vector").mapInArrow(run, BLOCK), "candidate-blocks")


def _best(anchors: DataFrame, blocks: DataFrame, tasks: int, width: int, n: int, same_label: bool) -> DataFrame:
    """For each anchor and each entry (positive_id, positive_score, low, high) of its ``wanted``, the ``n`` rows with
    the highest scores from low to high, of its own label or of others. Ties go to the smaller vec_id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, tables = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                group = batch["anchors"][i].values
                if batch["grp"][i].as_py() != now:
                    now, tables = batch["grp"][i].as_py(), subset_sums(_matrix(group.field("vector"), width))
                ids, labels = (np.frombuffer(batch[c][i].as_py(), np.int64) for c in ("ids", "labels"))
                planes = np.frombuffer(batch["planes"][i].as_py(), np.uint8).reshape(-1, len(tables), len(ids))
                own, label = (group.field(c).to_numpy() for c in ("vec_id", "label"))
                # One number orders rows by score and then by id, as ids ascend in a block.
                place = np.arange(len(ids))[::-1, None]
                keys = scores(planes, tables) * len(ids) + place
                keys[((labels[:, None] == label) != same_label) | (ids[:, None] == own)] = np.iinfo(np.int64).min
                found = []
                for anchor, wanted, column in zip(own.tolist(), group.field("wanted").to_pylist(), np.sort(keys.T), strict=True):
                    for w in wanted:
                        low, high = np.searchsorted(column, (w["low"] * len(ids), (w["high"] + 1) * len(ids)))
                        found += [(anchor, w["positive_id"], w["positive_score"], int(ids[-1 - k % len(ids)]), k // len(ids))
                                  for k in column[max(low, high - n):high].tolist()]
                columns = zip(*found, strict=True) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    groups = anchors.groupBy("grp").agg(F.collect_list(F.struct("vec_id", "label", "vector", "wanted")).alias("anchors"))
    # Every block goes to every group of anchors, which are a stated part of all rows.
    last = anchors.agg(F.max("grp")).first()[0]
    pairs = blocks.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(last or 0)))).join(groups, "grp")
    found = pairs.repartition(tasks, "grp", "first_id").mapInArrow(run, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The rows of other labels that score ``low`` to ``high`` percent of what an anchor's positives do.

    ``vectors`` has vec_id, label and vector (array<long>; shorter ones count as
    filled up with zeros), all without NULLs; ``anchors`` holds vec_ids of some of them. A
    repeated vec_id counts once, with its smallest label and vector. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score
    of the ``negatives`` highest scores for each of them, fewer if there are no more. Ties
    go to the smaller vec_id. Products of scores and ``BLOCK_ROWS`` must stay below 2**63.
    """
    unique = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")) \
        .select("vec_id", F.col("v.label").cast("long").alias("label"), "v.vector")
    unique = written(unique, "labelled-vectors")
    width = unique.agg(F.max(F.size("vector"))).first()[0] or 0
    chosen = written(unique.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    groups = -(-chosen.count() // GROUP_ANCHORS) or 1
    chosen = chosen.withColumn("grp", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    blocks = _blocks(unique, width)
    tasks = min(MOST_TASKS, 1 + blocks.count() * groups // PAIRS_OF_TASK)

    any_score = F.array(F.struct(F.lit(None).cast("long").alias("positive_id"), F.lit(None).cast("long").alias("positive_score"),
                                 F.lit(-(2**50)).alias("low"), F.lit(2**50).alias("high")))
    own = _best(chosen.withColumn("wanted", any_score), blocks, tasks, width, positives, same_label=True)
    percent = F.col("score")
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id").alias("positive_id"), percent.alias("positive_score"), F.ceil(percent * low / 100).alias("low"),
        F.floor(percent * high / 100).alias("high"))).alias("wanted"))
    found = _best(written(chosen.join(own, "vec_id"), "anchors-with-positives"), blocks, tasks, width, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, path: str) -> DataFrame:
    """Hard negatives for every hundredth embedding below ``path``.

    Components are scaled by 256 and rounded down. Every seventh row first gets
    the next label, so that labels and neighbourhoods don't match everywhere. Rows
    without a label, and vectors that are NULL or hold NULL or non-finite
    components, take no part.
    """
    rows = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(F.col("label").isNotNull() & F.col("v").isNotNull() & finite) \
        .select("vec_id", label.cast("long").alias("label"), F.transform("v", lambda x: F.floor(x * 256).cast("long")).alias("vector"))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
