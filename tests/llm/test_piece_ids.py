"""Piece ids against the model's own encoder."""

import random
from array import array

import pytest
from pyspark.sql import functions as F

from pickpack.llm.piece_ids import PieceEncoder, default_model, piece_ids, piece_text


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(default_model())


def same(encoder, text):
    want = encoder.model.encode(text, add_bos=True, add_eos=True)
    got = encoder.encode(text)
    assert array("I", got).tolist() == want, repr(text[:200])
    assert encoder.decode(got) == encoder.model.decode(want)


def test_random_texts(encoder):
    rng = random.Random(8)
    letters = ["abcdefghijklmnopqrstuvwxyz", "etaoin ", "éüßñçœ", "\n\t\r\x00\x7f", "0123456789.,;:!?-_()", "語言日本。ひらが", "▁ ▁", "🙂​﻿ﬁ"]
    weights = [8, 6, 2, 1, 2, 1, 1, 1]
    for _ in range(4000):
        text = "".join(rng.choice(rng.choices(letters, weights)[0]) for _ in range(rng.randrange(60)))
        same(encoder, text)
    pieces = list(encoder.ids)
    for _ in range(4000):
        same(encoder, "".join(rng.choices(pieces, k=rng.randrange(9))).replace("▁", " "))


def test_blanks_and_markers(encoder):
    for n in range(70):
        same(encoder, " " * n)
        same(encoder, "a" + " " * n + "b" + " " * n + "\x01" + " " * n)
    for text in ("", "<s>hello</s>", "<unk> <0x41>", "\n\n a \n b"):
        same(encoder, text)


def test_long_texts_without_blanks(encoder):
    rng = random.Random(9)
    same(encoder, "".join(rng.choices("abcdefghij", k=50_000)))
    same(encoder, "a" * 50_000)
    same(encoder, " " * 20_000)


def test_columns(spark, table):
    docs = table([(1, "Hello  wörld"), (2, None), (2, ""), (3, "x" * 30_000)])
    model = default_model()
    ids = docs.select("doc_id", "text", piece_ids(F.col("text"), model).alias("ids"))
    for r in ids.select("*", piece_text(F.col("ids"), model).alias("back")).collect():
        assert r.back == (r.text or "") and len(r.ids) >= 8
    assert ids.limit(0).collect() == []
