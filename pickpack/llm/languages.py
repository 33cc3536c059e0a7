"""Languages of documents, and of the spans inside mixed-language documents.

The script of a word leaves only the languages written in it as candidates.
Each word is scored for these by its letter triples, and the Viterbi algorithm
finds the best labels for all words in order, where a change of language costs
a penalty. A document's language is the one with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Language of documents without letters.
UNKNOWN = "und"
#: Hashed letter triples.
BUCKETS = 1 << 16
#: Cost of changing the language between two words, in nats.
SWITCH_PENALTY = 12.0
#: Share of a language's letters in a script from which on it is a candidate there.
LEAST_SCRIPT_SHARE = 0.01
#: Characters handled at a time; one longer text makes a slice of its own.
SLICE_CHARACTERS = 1 << 21

#: First code point of each range of one script: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts one by
#: one, Thai and other scripts of South-East Asia, Georgian, Hangul, Latin again, Greek again, Kana, Han, Hangul.
SCRIPT_STARTS = (0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x980, 0xA00, 0xA80, 0xB00, 0xB80, 0xC00, 0xC80, 0xD00,
                 0xD80, 0xE00, 0xE80, 0xF00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x3040, 0x3100, 0xAC00, 0xD7B0)
SCRIPTS = (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 0, 1, 21, 22, 20, 23)
SCRIPT_COUNT = 24


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case code point of each letter, 0 for all other characters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class LetterWords:
    """Words of letters in consecutive texts. Text ``t`` has words ``first[t]`` to ``first[t + 1]``;
    each letter has a hashed triple; each word a first letter, a length, and a place in its text."""

    triples: np.ndarray
    first_letter: np.ndarray
    length: np.ndarray
    start: np.ndarray
    first: np.ndarray
    script: np.ndarray


def letter_words(texts: list[str]) -> LetterWords:
    """Words of ``texts``, which may hold any characters."""
    codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[codes]
    triples = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    triples = ((triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    inside = letters > 0
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    length = ends - begins
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(begins, text_starts)
    start = begins - np.repeat(text_starts[:-1], np.diff(first))
    script = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, letters[begins], "right") - 1]
    return LetterWords(triples[inside[1:-1]], np.cumsum(length) - length, length, start, first, script)


@dataclass
class LanguageModel:
    """Scores of letter triples per language, which languages each script may hold, and whether any uses it."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    used: np.ndarray

    def word_scores(self, words: LetterWords) -> np.ndarray:
        """Log-likelihood of each word in each language; very low outside its script's candidates."""
        if not len(words.length):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[words.triples], words.first_letter, axis=0)
        return np.where(self.candidates[words.script], scores, np.float32(-1e6))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of all words; texts run side by side, longest first."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, longest = first[:-1][order], int(count.max(initial=0))
    active = len(count) - np.searchsorted(np.sort(count), np.arange(longest), "right")
    labels = np.zeros(len(scores), np.int64)
    source = np.zeros(len(scores), np.int64)
    stays = np.zeros(scores.shape, bool)
    total = np.zeros((len(count), scores.shape[1]))
    for t in range(longest):
        k = active[t]
        at = begin[:k] + t
        now = total[:k]
        best = now.argmax(axis=1)
        changed = now.max(axis=1)[:, None] - (penalty if t else 0.0)
        source[at] = best
        stays[at] = now >= changed
        total[:k] = np.maximum(now, changed) + scores[at]
    label = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        labels[at] = label[:k]
        label[:k] = np.where(stays[at, label[:k]], label[:k], source[at])
    return labels


def fit(labelled: DataFrame) -> LanguageModel:
    """Model from ``labelled`` (text, lang; other columns ignored).

    Rows with a NULL text or lang don't count; all others do, each as a whole.
    Without any, no language is known.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names, label = np.unique(np.array(batch["lang"].to_pylist(), object), return_inverse=True)
            done = 0
            for texts in _slices(batch["text"].to_pylist()):
                words = letter_words(texts)
                word_label = np.repeat(label[done:done + len(texts)], np.diff(words.first))
                done += len(texts)
                triples = np.bincount(np.repeat(word_label * BUCKETS, words.length) + words.triples, minlength=len(names) * BUCKETS)
                scripts = np.bincount(word_label * SCRIPT_COUNT + words.script, words.length, len(names) * SCRIPT_COUNT)
                both = np.hstack([triples.reshape(-1, BUCKETS), scripts.reshape(-1, SCRIPT_COUNT).astype(np.int64)])
                for name, row in zip(names, both, strict=True):
                    total[name] = total.get(name, 0) + row
        for lang, row in total.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "feature": used, "n": row[used]})

    rows = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull()) \
        .mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + SCRIPT_COUNT, len(languages)))
    counts[rows["feature"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    smooth = counts[:BUCKETS] + 0.1
    weights = np.log(smooth / smooth.sum(axis=0))
    shares = counts[BUCKETS:] / np.maximum(counts[BUCKETS:].sum(axis=0), 1)
    candidates = shares >= LEAST_SCRIPT_SHARE
    used = candidates.any(axis=1)
    candidates[~used] = True
    return LanguageModel(languages, (weights - weights.mean(axis=1, keepdims=True)).astype(np.float32), candidates, used)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SLICE_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part


def spans_of(words: LetterWords, labels: np.ndarray, text: int) -> list[tuple[int, int, int]]:
    """Runs of words with one label in a text: (start, end, label), in code points."""
    a, b = words.first[text], words.first[text + 1]
    if a == b:
        return []
    cut = np.flatnonzero(np.diff(labels[a:b])) + 1
    begins, ends = np.concatenate([[0], cut]) + a, np.concatenate([cut, [b - a]]) + a - 1
    return list(zip(words.start[begins].tolist(), (words.start[ends] + words.length[ends]).tolist(),
                    labels[begins].tolist(), strict=True))


def identify(docs: DataFrame, model: LanguageModel, spans: bool = False, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of each row of ``docs`` (doc_id, text; other columns ignored).

    Returns doc_id, lang_pred and score, the share of letters in that
    language. Ties go to the name that sorts first. A NULL text, or one
    without letters, gives ``und`` with score 0. With ``spans``, a column of
    that name lists the text's parts as (start, end, lang) in code points.
    """
    names = np.array([*model.languages, UNKNOWN])
    kinds = [("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())]
    columns = "doc_id long, lang_pred string, score double"
    if spans:
        kinds.append(("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))))
        columns += ", spans array<struct<start:long,end:long,lang:string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, parts = [], [], []
            for texts in _slices([t or "" for t in batch["text"].to_pylist()]):
                words = letter_words(texts)
                share = np.zeros((len(texts), len(names)))
                if model.languages:
                    labels = best_labels(model.word_scores(words), words.first, penalty)
                    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
                    share += np.bincount(text * len(names) + labels, words.length, share.size).reshape(share.shape)
                    if spans:
                        parts += [[{"start": a, "end": b, "lang": names[k]} for a, b, k in spans_of(words, labels, t)]
                                  for t in range(len(texts))]
                elif spans:
                    parts += [[] for _ in texts]
                letters = share.sum(axis=1)
                best.append(np.where(letters > 0, share.argmax(axis=1), len(names) - 1))
                score.append(share.max(axis=1) / np.maximum(letters, 1))
            values = [batch["doc_id"], names[np.concatenate(best)].tolist() if best else [],
                      np.concatenate(score) if score else [], *([parts] if spans else [])]
            yield pa.RecordBatch.from_arrays(
                [v if isinstance(v, pa.Array) else pa.array(v, k[1]) for v, k in zip(values, kinds, strict=True)],
                schema=pa.schema(kinds))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def language(text: Column, model: LanguageModel) -> Column:
    """Language of ``text`` as by ``identify``, but letters of scripts that no learned language uses count as ``und``."""
    names = np.array([*model.languages, UNKNOWN])

    def run(texts: pd.Series) -> pd.Series:
        best = []
        for part in _slices([t or "" for t in texts.astype(object).where(texts.notna(), None)]):
            words = letter_words(part)
            labels = np.full(len(words.length), len(names) - 1)
            if model.languages:
                labels = best_labels(model.word_scores(words), words.first, SWITCH_PENALTY)
                labels[~model.used[words.script]] = len(names) - 1
            row = np.repeat(np.arange(len(part)), np.diff(words.first))
            letters = np.bincount(row * len(names) + labels, words.length, len(part) * len(names)).reshape(-1, len(names))
            best.append(np.where(letters.any(axis=1), letters.argmax(axis=1), len(names) - 1))
        return pd.Series(names[np.concatenate(best)] if best else [], dtype=object)

    # Otherwise the optimiser may copy the call into each place that uses its result.
    return F.pandas_udf(run, "string").asNondeterministic()(text)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all, by the CRC-32 of its id as text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted language of each document below ``path``, with whether it was kept from training."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
