"""Packing documents into fixed-length sequences with a steady mixture of sources.

Each source is a queue of its documents' tokens. The output is a stream of
windows; in every window each source is served in turn with its share of the
tokens. A share is rarely a whole number of tokens: the unserved fraction is
the source's deficit, which it carries to the next window. After ``w`` windows
a source has therefore been served ``floor(w * share)`` tokens, so any task can
tell where a document lands without waiting for the tasks before it, and
deficits carry across partitions as they do across windows. The stream is cut
every ``sequence_length`` tokens; only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written
from pickpack.llm.token_files import END_ID
from pickpack.llm.token_ids import default_tokenizer, encoder

SEQUENCE_LENGTH = 2048
#: Tokens of a window in which the mixture holds.
WINDOW_TOKENS = 64 * SEQUENCE_LENGTH

QUEUED = "part int, queue string, part_start long, doc_id long, doc_tokens long, ids binary"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "source string, window long, ids binary")
PIECE_SCHEMA = pa.schema([
    *((c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")),
    ("source", pa.string()), ("window", pa.int64()), ("ids", pa.binary())])


def queue_tokens(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document and its place among its source's documents in its partition."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode, filled = TaskContext.get().partitionId(), encoder(tokenizer).encode, {}
        for batch in batches:
            starts, counts, ids = [], [], []
            for queue, text in zip(batch["queue"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(encode(text or "") + end)
                counts.append(len(ids[-1]) // 4)
                starts.append(filled.get(queue, 0))
                filled[queue] = starts[-1] + counts[-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(ids), pa.int32()), batch["queue"], pa.array(starts, pa.int64()),
                 batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["part", "queue", "part_start", "doc_id", "doc_tokens", "ids"])

    queue = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("queue")
    return docs.select(F.col("doc_id").cast("long"), queue, "text").mapInArrow(run, QUEUED)


class Mixture:
    """Where each token of each source's queue lands in the stream.

    ``totals`` gives the tokens of each queue. ``shares`` gives the target
    proportion of some or all queues; queues without one keep their natural
    proportion. When a queue runs dry, the others go on in proportion.
    """

    def __init__(self, totals: Mapping[str, int], shares: Mapping[str, float] | None = None,
                 window_tokens: int = WINDOW_TOKENS) -> None:
        self.queues = {name: i for i, name in enumerate(sorted(totals))}
        sizes = [totals[name] for name in sorted(totals)]
        windows = max(1, -(-sum(sizes) // window_tokens))
        # Tokens a window as a fraction: served[i] / per[i].
        self.served, self.per = list(sizes), [windows] * len(sizes)
        for name, share in (shares or {}).items():
            if name in self.queues and share > 0:
                self.served[self.queues[name]] = max(1, round(share * window_tokens * 2**20))
                self.per[self.queues[name]] = 2**20
        self.sizes = np.array(sizes, np.int64)
        self.whole = np.array([s // p for s, p in zip(self.served, self.per, strict=True)], np.int64)
        self.rest = np.array([s % p for s, p in zip(self.served, self.per, strict=True)], np.int64)
        self.divisor = np.array(self.per, np.int64)
        self.layout = lru_cache(4096)(self._layout)

    def _served_before(self, window: int) -> np.ndarray:
        return np.minimum(self.sizes, self.whole * window + self.rest * window // self.divisor)

    def _layout(self, window: int) -> tuple[list[int], list[int], list[int]]:
        """For each queue: its first token in ``window``, its first after it, and its place in the stream."""
        first, after = self._served_before(window), self._served_before(window + 1)
        place = first.sum() + np.cumsum(after - first) - (after - first)
        return first.tolist(), after.tolist(), place.tolist()

    def pieces(self, queue: str, begin: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """Cut tokens ``begin`` to ``begin + length`` of a queue by window: (window, start, length, place)."""
        q, at = self.queues[queue], begin
        window = -(-(at + 1) * self.per[q] // self.served[q]) - 1
        while at < begin + length:
            first, after, place = self.layout(window)
            to = min(after[q], begin + length)
            if to > at:
                yield window, at - begin, to - at, place[q] + at - first[q]
                at = to
            window += 1


def pack(docs: DataFrame, tokenizer: str, shares: Mapping[str, float] | None = None,
         sequence_length: int = SEQUENCE_LENGTH, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pack ``docs`` (doc_id, source, text; other columns ignored) into sequences.

    Returns one row per piece of a document: its place in the document
    (start, length, doc_tokens), in the output (sequence_id, offset), its
    source, window, ids and their CRC-32. A NULL or empty text is a document
    of the end id alone; NULL and empty sources share a queue. An empty table
    gives no pieces. The driver holds one total per source.
    """
    queued = written(queue_tokens(docs, tokenizer), "packing-tokens")
    parts = queued.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("n"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("queue_start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = {r.queue: r.n for r in queued.groupBy("queue").agg(F.sum("doc_tokens").alias("n")).collect()}
    sizes = (totals, dict(shares or {}), window_tokens)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(*sizes)
        for batch in batches:
            rows = []
            begins = np.add(batch["queue_start"].to_numpy(), batch["part_start"].to_numpy()).tolist()
            for doc, source, begin, n, ids in zip(batch["doc_id"].to_pylist(), batch["queue"].to_pylist(), begins,
                                                  batch["doc_tokens"].to_pylist(), batch["ids"].to_pylist(),
                                                  strict=True):
                for window, start, length, place in mixture.pieces(source, begin, n):
                    while length:
                        sequence, offset = divmod(place, sequence_length)
                        size = min(length, sequence_length - offset)
                        own = ids[4 * start:4 * (start + size)]
                        rows.append((doc, start, size, crc32(own), n, sequence, offset, source, window, own))
                        start, place, length = start + size, place + size, length - size
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECE_SCHEMA)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, PIECE_SCHEMA, strict=True)], schema=PIECE_SCHEMA)

    placed = queued.join(parts.select("queue", "part", "queue_start"), ["queue", "part"])
    return placed.select("queue", "queue_start", "part_start", "doc_id", "doc_tokens", "ids").mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Join the pieces of each sequence: sequence_id, n_tokens, ids (unpadded)."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, p: F.concat(whole, p.ids))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def document_packing(spark: SparkSession, path: str) -> DataFrame:
    """Pack all documents below ``path`` by their natural mixture; one row per piece, without its ids."""
    return pack(spark.read.parquet(f"{path}/documents.parquet"), default_tokenizer()).drop("ids")
