"""Groups of near-duplicate documents, by min-max hashing.

A document is the set of its runs of five words. Each hash function orders
those runs; its first and its last run both go into the signature, so a
signature needs half as many hash functions as values. Documents that agree
in all values of a band are candidates, and candidates are confirmed on their
full sets.

Groups of copies can be very large, so pairs are not listed within a bucket.
Equal sets count as one document from the start, and in each bucket all
members are first compared with one of them. Where this leaves members of one
bucket in different groups, a join on each document's rarest runs finds the
links that are still missing: two sets as similar as required must share one
of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.components import components
from pickpack.llm.shared_tables import written
from pickpack.llm.word_arrays import BASE, SPACED, find_words, mix, rolling, slices, whole_runs

#: Words of a run.
RUN_WORDS = 5
#: Documents are linked from this similarity (intersection by union) on, in percent.
SIMILARITY = 75
#: Bands of a signature and values of a band. A pair at the least similarity shares 12 bands on average, and fewer than
#: two with a chance of 2 in 100,000.
BANDS = 50
BAND_VALUES = 5
#: Members of a bucket that those in other groups are compared with before all others.
MORE_CENTERS = 5
#: Runs are counted in this many cells (as a power of two) to tell frequent ones from rare ones.
CELL_BITS = 19

_HASHES = BANDS * BAND_VALUES // 2
_RANDOM = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64) * np.uint64(BASE))
_FLIPS = (_RANDOM[:_HASHES] >> np.uint64(32)).astype(np.uint32)
_FACTORS = (_RANDOM[_HASHES:] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def run_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct runs of each text as sorted hashes; a shorter text is one run, one without words none."""
    words = find_words(data, offsets, SPACED)
    hashes, at = rolling(words.hash, RUN_WORDS), whole_runs(words, RUN_WORDS)
    count = np.diff(words.first)
    sets = [np.unique(s) for s in np.split(hashes[at], np.cumsum(np.maximum(count - RUN_WORDS + 1, 0))[:-1])]
    for t in np.flatnonzero((count > 0) & (count < RUN_WORDS)):
        sets[t] = rolling(words.hash[words.first[t]:words.first[t + 1]], int(count[t]))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per set and band; equal keys mean equal values in the same band. Sets must not be empty."""
    runs = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * _HASHES), np.uint32)
    for i in range(_HASHES):
        order = (runs ^ _FLIPS[i]) * _FACTORS[i]
        values[:, 2 * i] = np.minimum.reduceat(order, starts)
        values[:, 2 * i + 1] = np.maximum.reduceat(order, starts)
    bands = values.reshape(len(sets), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for v in range(BAND_VALUES):
        keys = mix(keys * np.uint64(BASE) + bands[:, :, v])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Size, identity (two hashes of the whole set) and band keys of each document's set of runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for _, _, data, offsets in slices(batch["text"]):
                sets = run_sets(data, offsets)
                sizes += map(len, sets)
                first += [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
                second += [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                keys = iter(band_keys(full)) if (full := [s for s in sets if len(s)]) else iter(())
                bands += [next(keys) if len(s) else [] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_1", "set_2", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Each document's set of runs, as an array of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, to, data, offsets in slices(batch["text"]):
                sets = [s.view(np.int64) for s in run_sets(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, to - begin), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "runs"])

    return docs.mapInArrow(run, "doc_id long, runs array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    def runs_of(side: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(side), F.col("runs").alias(f"runs_{side}"))

    both = pairs.join(runs_of("a"), "a").join(runs_of("b"), "b")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - shared
    return both.where(100 * shared >= SIMILARITY * union).select("a", "b")


def _sizes_fit(a: str, b: str) -> Column:
    """Whether two sets of these sizes can be similar enough."""
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _cells(runs: np.ndarray) -> np.ndarray:
    return (runs.view(np.uint64) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How many runs of all ``sets`` fall in each of a fixed number of cells; a frequent run's cell stands out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            total += np.bincount(_cells(batch["runs"].flatten().to_numpy()), minlength=len(total))
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"cell": filled, "n": total[filled]})

    counted = sets.select("runs").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << CELL_BITS, np.int64)
    total[counted["cell"].to_numpy()] = counted["n"].to_numpy()
    return total


def _early_runs(sets: DataFrame) -> DataFrame:
    """The first runs of each set, from the rarest on, while enough are left for an overlap with a set of its size."""
    frequency = _frequencies(sets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            early, left = [], []
            for runs in batch["runs"]:
                runs = runs.values.to_numpy()
                # Documents agree on this order, as it depends on the run alone.
                order = np.lexsort((runs, frequency[_cells(runs)]))
                early.append(runs[order[:len(runs) - -(-SIMILARITY * len(runs) // 100) + 1]])
                left.append(len(runs) - np.arange(len(early[-1])))
            row = np.repeat(np.arange(batch.num_rows), [len(e) for e in early])
            sizes = pa.array([len(runs) for runs in batch["runs"]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *early])), batch["doc_id"].take(pa.array(row)),
                 batch["component"].take(pa.array(row)), sizes.take(pa.array(row)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *left]))], ["run", "doc_id", "component", "n", "left"])

    return sets.select("doc_id", "component", "runs").mapInArrow(run, "run long, doc_id long, component long, n long, left long")


def _across(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``sets`` (doc_id, runs, component) from different components that may be similar enough.

    All sets list their runs from the rarest to the most frequent. Where the
    first run that two sets share stands, both must have enough runs left for
    the whole overlap. Most documents that share only a frequent text fail
    this, as their own runs come first.
    """
    early = written(_early_runs(written(sets, "apart")), "early-runs")
    shared = early.groupBy("run").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    early = written(early.join(shared.select("run"), "run"), "rarest-runs")
    one, other = (early.select("run", *(F.col(c).alias(f"{c}_{s}") for c in early.columns[1:])) for s in "ab")
    one = one.where((100 + SIMILARITY) * F.col("left_a") >= 2 * SIMILARITY * F.col("n_a"))  # the smaller set of a pair
    overlap = SIMILARITY * (F.col("n_a") + F.col("n_b"))
    return one.join(other, "run").where(
        (F.col("component_a") != F.col("component_b")) & (F.col("n_a") <= F.col("n_b"))
        & ((100 + SIMILARITY) * F.col("left_a") >= overlap) & ((100 + SIMILARITY) * F.col("left_b") >= overlap)
    ).select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def _centers(members: DataFrame, count: int) -> DataFrame:
    """The ``count`` documents of each bucket that meet the most others over all of their buckets: key, center, center_n.

    Of many copies with edits of their own, these are ones with few edits, so nearly all others are linked with them.
    """
    met = members.withColumn("met", F.sum("members").over(Window.partitionBy("doc_id")))
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("met"), "doc_id"))
    return met.withColumn("place", place).where(F.col("place") <= count) \
        .select("key", F.col("doc_id").alias("center"), F.col("n").alias("center_n"))


def _apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of ``members``, with their component, whose bucket has members in different ``groups``."""
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    return written(grouped.where("members > 2").join(mixed, "key"), "apart")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group of each row of ``docs`` (doc_id, text; other columns ignored).

    Returns doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id that links lead to, its own included) and kept (whether that is
    its own). A text without words, also NULL, is linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(signatures(docs), "signatures")
    identity = ["n_shingles", "set_1", "set_2"]
    different = signed.where("n_shingles > 0").groupBy(*identity).agg(F.min("doc_id").alias("first_id"))
    different = written(different, "different-sets")
    firsts = signed.join(different.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", F.col("n_shingles").alias("n"), "bands")
    keyed = firsts.select("doc_id", "n", F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = written(keyed.join(buckets, "key"), "bucket-members")
    sets = written(_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")), "run-sets")

    def links_with(rays: DataFrame) -> DataFrame:
        pairs = rays.where((F.col("doc_id") != F.col("center")) & _sizes_fit("n", "center_n"))
        return written(_confirmed(pairs.select(F.col("doc_id").alias("a"), F.col("center").alias("b")).distinct(), sets), "links")

    links = links_with(members.join(_centers(members, 1), "key"))
    apart = _apart(members, components(links))
    # Most that are too far from the first center are linked with one of the next.
    centers = _centers(apart, MORE_CENTERS).join(apart.select("key", F.col("doc_id").alias("center"), F.col("component").alias("other")), ["key", "center"])
    links = links.unionByName(links_with(apart.join(centers, "key").where("component != other")))
    # The rest may still be linked with any member of another group.
    apart = _apart(members, components(links)).select("doc_id", "component").distinct()
    groups = components(links.unionByName(_confirmed(_across(sets.join(apart, "doc_id")), sets)))

    found = signed.select("doc_id", *identity).join(different, identity, "left") \
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    component = F.coalesce("component", "first_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def document_near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate group of each document below ``path``."""
    return near_duplicate_groups(spark.read.parquet(f"{path}/documents.parquet"))
