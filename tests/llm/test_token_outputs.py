"""Token files and packed sequences give back every id of every document."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from pickpack.llm.packing import pack, sequences
from pickpack.llm.token_files import read_token_files, write_token_files
from pickpack.llm.token_ids import TextEncoder, default_tokenizer
from pickpack.sources.sinks import new_folder

TEXTS = [None, "", "Hello, world!", "  two  blanks\n\n", "naïve café 東京 🙂", "x" * 3000, "the cat sat " * 2000, "Hello, world!"]


def encoded(text):
    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, 1]


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_files_return_all_ids_in_order(spark, table):
    rows = list(enumerate(TEXTS, 10))[::-1]
    folder = new_folder(spark, "files")
    write_token_files(table(rows), folder, default_tokenizer())
    start = 0
    found = {r.doc_id: r for r in read_token_files(spark, folder).collect()}
    assert len(found) == len(rows)
    for doc_id, text in sorted(rows):
        ids = encoded(text)
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (start, len(ids), as_bytes(ids))
        start += len(ids)
    some = read_token_files(spark, folder, [12, 16, 99]).collect()
    assert {r.doc_id: r.start for r in some} == {d: found[d].start for d in (12, 16)}


def test_repeated_ids_and_empty_table(spark, table):
    folder = new_folder(spark, "files")
    write_token_files(table([(1, "a"), (1, "a"), (None, "b")]), folder, default_tokenizer())
    assert Counter(r.doc_id for r in read_token_files(spark, folder).collect()) == {1: 2, None: 1}
    empty = new_folder(spark, "files")
    write_token_files(table([]), empty, default_tokenizer())
    assert read_token_files(spark, empty).collect() == []


def test_pieces_cover_documents_and_sequences(spark):
    rows = [(i, ("web", "books", None, "")[i % 4], t) for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS part", "2 AS window")
    pieces = pack(docs, default_tokenizer())
    documents, packed = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        assert p.length * 4 == len(p.ids) and zlib.crc32(p.ids) == p.ids_crc32
        documents[p.doc_id].append((p.start, bytes(p.ids), p.doc_tokens))
        packed[p.sequence_id].append((p.offset, p.length))
    for doc_id, _, text in rows:
        parts = sorted(documents[doc_id])
        assert b"".join(ids for _, ids, _ in parts) == as_bytes(encoded(text))
        assert {n for *_, n in parts} == {len(encoded(text))}
    for parts in packed.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    assert sum(sum(n for _, n in parts) < 2048 for parts in packed.values()) <= 1
    assert {r.sequence_id: r.n_tokens for r in sequences(pieces).collect()} == {
        s: sum(n for _, n in parts) for s, parts in packed.items()}


def test_every_window_has_the_target_proportions(spark):
    rows = [(i, "web" if i % 4 else "books", "the cat sat on the mat " * 40) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    pieces = pack(docs, default_tokenizer(), shares={"books": 0.5, "web": 0.5}, sequence_length=256, window_tokens=4096).collect()
    books = sum(p.length for p in pieces if p.source == "books")
    tokens = defaultdict(Counter)
    for p in pieces:
        tokens[(p.sequence_id * 256 + p.offset) // 4096][p.source] += p.length
    for window in range(2 * books // 4096 - 1):
        assert tokens[window]["books"] / tokens[window].total() == pytest.approx(0.5, abs=0.1)


def test_ids_of_control_characters_and_accents():
    encoder, tokenizer = TextEncoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for c in map(chr, range(0x250)):
        for text in (c, f"ab{c}cd", f"ab {c}{c} cd.{c}"):
            assert encoder.encode(text) == struct.pack(f"<{len(ids := tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids), repr(text)
