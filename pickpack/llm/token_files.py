"""Token ids in compressed files with access to single documents.

Short documents compress badly on their own, and well with a dictionary that
all of them share. Each document is one zstandard frame, so a reader can take
a single document out of a block without decompressing its neighbours.

A folder holds three Parquet tables:

``dictionary``  one row: the dictionary's hash and bytes
``blocks``      frames of consecutive documents end to end, with the ids of
                the documents, the offset of each frame, token counts and the
                hash of the dictionary that the frames need
``shards``      for each file of blocks, the tokens in all files before it
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written
from pickpack.llm.token_ids import default_tokenizer, encoder
from pickpack.sources.sinks import new_folder

#: Id that ends each document.
END_ID = 1
#: Documents that the dictionary is trained on at most, and bytes taken from each.
SAMPLE_DOCUMENTS = 2000
SAMPLE_BYTES = 16_384
DICTIONARY_BYTES = 65_536
#: Compressed bytes after which a block ends.
BLOCK_BYTES = 1 << 20

FRAMES = "doc_id long, n_tokens long, frame binary"
BLOCKS = ("shard int, block_start long, n_tokens long, dictionary_hash string, doc_ids array<long>, "
          "token_counts array<long>, frame_offsets array<long>, frames binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> bytes:
    """Dictionary for the id arrays of ``docs`` (doc_id, text), from a bounded sample.

    The sample is the ``SAMPLE_DOCUMENTS`` documents with the smallest hashed
    id. Few or uniform samples serve as the dictionary themselves; without
    any text it is empty.
    """
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    end = end_id.to_bytes(4, "little")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            ids = [(encode(t or "") + end)[:SAMPLE_BYTES] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.binary())})

    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(sample, "ids binary")
    samples = [bytes(r.ids) for r in rows.limit(SAMPLE_DOCUMENTS).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of ``docs`` (doc_id, text, other columns ignored) to ``folder``.

    Documents lie in ascending order of doc_id, NULL first; rows that repeat
    a doc_id are all kept. A NULL or empty text holds the end id only.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    end = end_id.to_bytes(4, "little")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        for batch in batches:
            counts, frames = [], []
            for text in batch["text"].to_pylist():
                ids = encode(text or "") + end
                counts.append(len(ids) // 4)
                frames.append(pack(ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(frames, pa.binary())],
                ["doc_id", "n_tokens", "frame"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        ids, counts, offsets, frames = [], [], [0], []

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block_start": start, "n_tokens": sum(counts), "dictionary_hash": name, "doc_ids": ids,
                "token_counts": counts, "frame_offsets": offsets, "frames": b"".join(frames)}], schema=BLOCK_SCHEMA)

        for batch in batches:
            for row in batch.to_pylist():
                ids.append(row["doc_id"])
                counts.append(row["n_tokens"])
                frames.append(row["frame"])
                offsets.append(offsets[-1] + len(row["frame"]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    ids, counts, offsets, frames = [], [], [0], []
        if ids:
            yield block()

    # Written before sorting: finding the ranges reads the rows once more.
    frames = written(docs.mapInArrow(compress, FRAMES), "token-frames")
    in_order = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "frame")
    in_order.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")
    totals = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    totals.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start")).write.parquet(f"{folder}/shards")
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary") \
        .write.parquet(f"{folder}/dictionary")


BLOCK_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block_start", pa.int64()), ("n_tokens", pa.int64()), ("dictionary_hash", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("token_counts", pa.list_(pa.int64())),
    ("frame_offsets", pa.list_(pa.int64())), ("frames", pa.binary())])


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents of ``folder``: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids``, only
    the frames of those documents are decompressed.
    """
    row = spark.read.parquet(f"{folder}/dictionary").first()
    name, dictionary = row.dictionary_hash, bytes(row.dictionary)
    wanted = None if doc_ids is None else frozenset(doc_ids)
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))
    shards = spark.read.schema("shard int, shard_start long").parquet(f"{folder}/shards")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        for batch in batches:
            for k in range(batch.num_rows):
                block = {c: batch[c][k].as_py() for c in batch.schema.names if c != "frames"}
                if block["dictionary_hash"] != name:
                    raise ValueError(f"block needs dictionary {block['dictionary_hash']}, folder has {name}")
                frames, at = batch["frames"][k].as_buffer(), block["shard_start"] + block["block_start"]
                out: dict[str, list] = {"doc_id": [], "start": [], "n_tokens": [], "ids": []}
                offsets = block["frame_offsets"]
                for i, (doc, n) in enumerate(zip(block["doc_ids"], block["token_counts"], strict=True)):
                    if wanted is None or doc in wanted:
                        ids = take(frames[offsets[i]:offsets[i + 1]])
                        for column, value in zip(out.values(), (doc, at, n, ids), strict=True):
                            column.append(value)
                    at += n
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                    ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]))

    return blocks.join(shards, "shard").mapInArrow(unpack, DOCUMENTS)


def document_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Tokenize all documents below ``path`` into files and describe what they hold.

    Returns doc_id, start, n_tokens (with the end id) and ids_crc32 of each
    document, as read back from the files.
    """
    docs = spark.read.parquet(f"{path}/documents.parquet")
    folder = new_folder(spark, "token-files")
    write_token_files(docs, folder, default_tokenizer())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
