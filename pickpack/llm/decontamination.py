"""Benchmark passages in documents, by latent similarity and common word order.

Documents are cut into overlapping passages. A randomised singular value
decomposition of passages and benchmark items, weighted by TF-IDF over the
benchmark's words, gives a latent space, in which each passage is compared with
all items. A close one is a leak if half of the item's words follow in order
there, by the longest common subsequence, which allows for words changed, added or
left out.

Where most of an item's words follow in order, or half of them and its answer, the
item is found however far the passage is from it. Such a place must hold some of
the item's rarest words, so all places that do are compared as well; this loses
none, however many documents hold the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickpack.llm.word_arrays import ALPHANUMERIC, Words, find_words, slices

#: Words of a passage, and words from one to the next.
PASSAGE_WORDS = 48
STEP_WORDS = 12
#: Dimensions of the latent space besides one for each benchmark item, the most there are, and the most numbers that hold it.
EXTRA_DIMENSIONS = 32
MOST_DIMENSIONS = 128
MOST_NUMBERS = 16_000_000
#: Passages that are added up or compared with all items at once, and items that are compared at once.
PASSAGES_AT_ONCE = 2048
ITEMS_AT_ONCE = 4096
#: Share of an item's words that must follow in order: alone, and when its answer stands there too.
LEAST_COMMON = 0.7
LEAST_COMMON_WITH_ANSWER = 0.5
#: Cosine from which a passage is close to an item, and the share that must follow in order there.
LEAST_COSINE = 0.75
LEAST_COMMON_WHEN_CLOSE = 0.5
#: Items with fewer words must stand as they are; with fewer than the second number, they are ordinary phrases.
EXACT_BELOW = 5
LEAST_WORDS = 3
#: Share of the words that must follow in order which are looked for among the item's rarest; any share finds the same.
RARE_SHARE = 0.3


def _words(texts: list[str | None]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for _, _, data, offsets in slices(pa.array(texts, pa.string())):
        words = find_words(data, offsets, ALPHANUMERIC)
        out += np.split(words.hash, words.first[1:-1])
    return out


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash in the sorted vocabulary, or -1."""
    if not len(vocabulary):
        return np.full(len(hashes), -1)
    prefix = np.zeros(1 << 16, bool)
    prefix[vocabulary >> np.uint64(48)] = True
    out = np.full(len(hashes), -1)
    maybe = np.flatnonzero(prefix[hashes >> np.uint64(48)])
    place = np.minimum(np.searchsorted(vocabulary, hashes[maybe]), len(vocabulary) - 1)
    same = vocabulary[place] == hashes[maybe]
    out[maybe[same]] = place[same]
    return out


def longest_common(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence of words, a row of the table at a time as bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        if here := places.get(word):
            both = row & here
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _stands_in(item: np.ndarray, part: np.ndarray) -> bool:
    """Whether the words of ``item`` stand one after the other in ``part``."""
    places = max(0, len(part) - len(item) + 1)
    return bool(np.logical_and.reduce([part[k:k + places] == word for k, word in enumerate(item)]).any())


def passage_starts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each passage, and the word after its last; passages stay inside their text."""
    count = np.diff(words.first)
    passages = np.where(count > 0, 1 + np.maximum(count - PASSAGE_WORDS + STEP_WORDS - 1, 0) // STEP_WORDS, 0)
    number = np.arange(passages.sum()) - np.repeat(np.cumsum(passages) - passages, passages)
    start = np.repeat(words.first[:-1], passages) + number * STEP_WORDS
    return start, np.minimum(start + PASSAGE_WORDS, np.repeat(words.first[1:], passages))


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from ``first`` on, for each pair, one after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def part_sums(rows: np.ndarray, taken: np.ndarray, first: np.ndarray, most: int = 16) -> np.ndarray:
    """Sum of the rows ``taken`` of each part; parts begin at ``first`` and hold at least one.

    Gives what ``np.add.reduceat(rows[taken], first)`` does, several times as fast:
    the first rows of all pieces of up to ``most`` rows are added at once, then the second ones, and so on.
    """
    count = np.diff(first, append=len(taken))
    while True:
        pieces = -(-count // most)
        start = _ranges(np.zeros_like(pieces), pieces) * most + np.repeat(first, pieces)
        length = np.minimum(np.repeat(first + count, pieces) - start, most)
        order = np.argsort(-length, kind="stable")
        start = start[order]
        longer = len(length) - np.cumsum(np.bincount(length, minlength=most + 1))
        out = rows[taken[start]]
        for k in range(1, most):
            out[:longer[k]] += rows[taken[start[:longer[k]] + k]]
        sums = np.empty_like(out)
        sums[order] = out
        if len(sums) == len(first):
            return sums
        rows, taken, first, count = sums, np.arange(len(sums)), np.cumsum(pieces) - pieces, pieces


def _range_sums(rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Sum of the rows from ``low`` to ``high`` (exclusive), for each pair; quick where these are few."""
    out = np.zeros((len(low), rows.shape[1]), rows.dtype)
    for k in range(int((high - low).max(initial=0))):
        longer = np.flatnonzero(low + k < high)
        if len(longer) == len(low):
            out += rows[low + k]
        else:
            out[longer] += rows[low[longer] + k]
    return out


def passage_sums(rows: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the rows of each passage's words, and where passages begin or end.

    Passages overlap, so the words between two cuts are added up once and then taken by several.
    """
    cuts = np.unique(np.concatenate([low, high]))
    parts = part_sums(rows, place[cuts[0]:cuts[-1]], cuts[:-1] - cuts[0])
    return _range_sums(parts, np.searchsorted(cuts, low), np.searchsorted(cuts, high)), cuts


def rare_words(places: np.ndarray, held: np.ndarray, least: float) -> tuple[np.ndarray, int]:
    """Rarest words of an item, and how many of them stand wherever a share ``least`` of its words does.

    A part that lacks at most ``m`` of the item's words holds at least ``k``
    of any ``m + k`` of them. ``held`` tells how common each word is.
    """
    needed = max(1, int(np.ceil(least * len(places) - 1e-9)))
    k = max(1, int(RARE_SHARE * needed))
    return np.unique(places[np.argsort(held[places], kind="stable")][:len(places) - needed + k]), k


@dataclass
class LatentIndex:
    """The benchmark in the latent space. ``basis`` has the place of each word there, times its weight."""

    item_ids: list[int]
    items: list[np.ndarray]
    #: Places of the items' words in the vocabulary.
    places: list[np.ndarray]
    answers: list[np.ndarray]
    vocabulary: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    #: Items that have word ``w`` among their rarest: ``rare_items[rare_first[w]:rare_first[w + 1]]``.
    rare_first: np.ndarray
    rare_items: np.ndarray
    #: How many rare words of each item a part must hold.
    least_rare: np.ndarray

    def _candidates(self, words: Words, known: np.ndarray, place: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item and first word of each passage that, with an item's length on both sides, holds enough of its rare words."""
        count = np.diff(self.rare_first)[place]
        item = self.rare_items[_ranges(self.rare_first[place], count)].astype(np.int64)
        item, at = np.divmod(np.sort(item * len(words.hash) + np.repeat(known, count)), max(len(words.hash), 1))
        text = np.searchsorted(words.first, at, "right") - 1
        last = np.arange(len(at)) + self.least_rare[item] - 1
        inside = np.flatnonzero(last < len(at))
        last = last[inside]
        together = (item[last] == item[inside]) & (text[last] == text[inside]) \
            & (at[last] - at[inside] < PASSAGE_WORDS + 2 * length[item[inside]])
        inside, last = inside[together], last[together]
        text, item, begin = text[inside], item[inside], words.first[text[inside]]
        passages = 1 + np.maximum(words.first[text + 1] - begin - PASSAGE_WORDS + STEP_WORDS - 1, 0) // STEP_WORDS
        low = np.maximum(-((begin + PASSAGE_WORDS + length[item] - 1 - at[last]) // STEP_WORDS), 0)
        high = np.minimum((at[inside] + length[item] - begin) // STEP_WORDS, passages - 1)
        count = np.maximum(high - low + 1, 0)
        start = np.repeat(begin, count) + _ranges(low, count) * STEP_WORDS
        item, start = np.divmod(np.unique(np.repeat(item, count) * len(words.hash) + start), max(len(words.hash), 1))
        return np.searchsorted(words.first, start, "right") - 1, item, start

    def _close(self, words: Words, known: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item and first word of each passage that is close to an item in the latent space."""
        starts, ends = passage_starts(words)
        low, high = np.searchsorted(known, starts), np.searchsorted(known, ends)
        found = []
        for at in range(0, len(starts), PASSAGES_AT_ONCE):
            passages, _ = passage_sums(self.basis, place, low[at:at + PASSAGES_AT_ONCE], high[at:at + PASSAGES_AT_ONCE])
            size = np.sqrt((passages**2).sum(axis=1, keepdims=True))
            for first in range(0, len(self.items), ITEMS_AT_ONCE):
                passage, item = np.nonzero(passages @ self.vectors[first:first + ITEMS_AT_ONCE].T > LEAST_COSINE * size)
                found.append((starts[at + passage], item + first))
        start, item = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.zeros((2, 0), np.int64)
        return np.searchsorted(words.first, start, "right") - 1, item, start

    def leaks(self, words: Words) -> list[tuple[int, int, float, float, int, int]]:
        """(text, item, cosine, common share, first and last word) of each item found in each text."""
        place = _places(self.vocabulary, words.hash)
        known = np.flatnonzero(place >= 0)
        place = place[known]
        best: dict[tuple[int, int], tuple] = {}
        length = np.array([len(i) for i in self.items], np.int64)
        held = np.zeros(len(self.vocabulary), bool)
        by_words, by_cosine = self._candidates(words, known, place, length), self._close(words, known, place)
        text, item, start = (np.concatenate(x) for x in zip(by_words, by_cosine, strict=True))
        close = np.arange(len(text)) >= len(by_words[0])
        # The passage may hold only a part of a longer item.
        begin = np.maximum(start - length[item], words.first[text])
        end = np.minimum(start + PASSAGE_WORDS + length[item], words.first[text + 1])
        low, high = np.searchsorted(known, start), np.searchsorted(known, np.minimum(start + PASSAGE_WORDS, end))
        low_known, high_known = np.searchsorted(known, begin), np.searchsorted(known, end)
        columns = (text, item, begin, end, low, high, low_known, high_known, close)
        for t, i, a, b, c, d, x, y, near in zip(*(c.tolist() for c in columns), strict=True):
            n, enough = len(self.items[i]), LEAST_COMMON_WHEN_CLOSE if near else LEAST_COMMON
            least = min(enough, LEAST_COMMON_WITH_ANSWER) if len(self.answers[i]) else enough
            if n < EXACT_BELOW:
                share = float(_stands_in(self.items[i], words.hash[a:b]))
            else:
                there = place[x:y]
                held[there] = True
                most = np.count_nonzero(held[self.places[i]])  # no common subsequence is longer
                held[there] = False
                if most < least * n:
                    continue
                share = longest_common(self.places[i], there) / n
            if share >= enough or share >= least and \
                    longest_common(self.answers[i], words.hash[a:b]) == len(self.answers[i]):
                first = int(words.first[t])
                best[t, i] = max(best.get((t, i), (-2.0, 0.0)), (self._cosine(place[c:d], i), share, a - first, b - first),
                                 key=lambda x: (x[1], x[0]))
        return [(text, item, *found) for (text, item), found in sorted(best.items())]

    def _cosine(self, passage: np.ndarray, item: int) -> float:
        vector = self.basis[passage].sum(axis=0)
        return float(vector @ self.vectors[item] / max(np.sqrt(vector @ vector), 1e-12))


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary stands, over all of them, and how many there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(len(vocabulary) + 1, np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for _, _, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets, ALPHANUMERIC)
                place = _places(vocabulary, words.hash)
                known = np.flatnonzero(place >= 0)
                text = np.searchsorted(words.first, known, "right") - 1
                once = np.unique(text * len(vocabulary) + place[known]) % max(len(vocabulary), 1)
                held += np.bincount(once, minlength=len(held))
        held[-1] = total
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"word": used, "n": held[used]})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(len(vocabulary) + 1, np.int64)
    held[rows["word"]] = rows["n"]
    return held[:-1], int(held[-1])


def _item_sums(items: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """For each item (places of its words), the sum of its words' rows."""
    return np.array([rows[i].sum(axis=0) for i in items])


def gram_product(docs: DataFrame, vocabulary: np.ndarray, weight: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Gram matrix of the weighted passages of all documents, times ``factor`` (a row for each word).

    Each task multiplies its own passages, and the products are added up by word.
    """
    weighted = weight[:, None] * factor

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(factor.shape, np.float32)
        for batch in batches:
            for _, _, data, offsets in slices(batch["text"]):
                words = find_words(data, offsets, ALPHANUMERIC)
                place = _places(vocabulary, words.hash)
                known = np.flatnonzero(place >= 0)
                place = place[known]
                starts, ends = passage_starts(words)
                low, high = np.searchsorted(known, starts), np.searchsorted(known, ends)
                for at in range(0, len(starts), PASSAGES_AT_ONCE):
                    a, b = low[at:at + PASSAGES_AT_ONCE], high[at:at + PASSAGES_AT_ONCE]
                    passages, cuts = passage_sums(weighted, place, a, b)
                    # The passages around the words between two cuts have begun there and not yet ended.
                    around = _range_sums(passages, np.searchsorted(b, cuts[:-1], "right"), np.searchsorted(a, cuts[:-1], "right"))
                    here = place[cuts[0]:cuts[-1]]
                    order = np.argsort(here, kind="stable")
                    word, first = np.unique(here[order], return_index=True)
                    part = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
                    total[word] += part_sums(around, part[order], first)
        total *= weight[:, None]
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_pydict({"word": used, "row": pa.array([total[u].tobytes() for u in used], pa.binary())})

    def add(key: tuple, table: pa.Table) -> pa.Table:
        rows = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(table.num_rows, -1)
        return pa.table({"word": [key[0].as_py()], "row": pa.array([rows.sum(axis=0).tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(multiply, "word long, row binary") \
        .groupBy("word").applyInArrow(add, "word long, row binary").collect()
    product = np.zeros(factor.shape)
    for r in rows:
        product[r.word] = np.frombuffer(r.row, np.float32)
    return product


def _latent_basis(docs: DataFrame, items: list[np.ndarray], vocabulary: np.ndarray, weight: np.ndarray, dimensions: int) -> np.ndarray:
    """Leading right singular vectors of the weighted passages and items, by one randomised pass.

    The product of their Gram matrix with a random matrix holds the leading
    directions (Nyström method).
    """
    random = np.random.default_rng(7).standard_normal((len(vocabulary), dimensions)).astype(np.float32)
    product = gram_product(docs, vocabulary, weight, random)
    # Items weigh as much as all documents, so that the space keeps them apart.
    scale = max(1.0, np.abs(product).max() / max(float(weight.max()) ** 2, 1e-12))
    for item, row in zip(items, _item_sums(items, weight[:, None] * random), strict=True):
        np.add.at(product, item, scale * weight[item, None] * row)
    core = random.T @ product
    values, turn = np.linalg.eigh((core + core.T) / 2)
    keep = values > 1e-6 * max(values.max(initial=0), 1e-12)
    basis, _, _ = np.linalg.svd(product @ (turn[:, keep] / np.sqrt(values[keep])), full_matrices=False)
    return basis.astype(np.float32)


def build_index(docs: DataFrame, benchmark: DataFrame) -> LatentIndex:
    """Index of ``benchmark`` (item_id, text and, if there is one, answer) for searching ``docs``.

    The benchmark is held by the driver and each task. Items of one or two words
    are ordinary phrases and can't be found, nor can NULL texts; those of three or four
    words must stand in a document as they are.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    rows = benchmark.select("item_id", "text", answer.cast("string").alias("answer")).distinct().orderBy("item_id", "text").collect()
    found = [(r.item_id, w, a) for r, w, a in zip(rows, _words([r.text for r in rows]), _words([r.answer for r in rows]), strict=True)
             if len(w) >= LEAST_WORDS]
    items = [w for _, w, _ in found]
    vocabulary = np.unique(np.concatenate(items)) if items else np.zeros(0, np.uint64)
    if not items:
        none = np.zeros((0, 1), np.float32)
        return LatentIndex([], [], [], [], vocabulary, none, none, *np.zeros((3, 1), np.int64))
    held, total = _document_counts(docs, vocabulary)
    weight = np.log((total + 1) / (held + 0.5)).clip(0.01).astype(np.float32)
    places = [_places(vocabulary, w) for w in items]
    dimensions = max(1, min(len(vocabulary), len(items) + EXTRA_DIMENSIONS, MOST_DIMENSIONS, MOST_NUMBERS // len(vocabulary)))
    basis = weight[:, None] * _latent_basis(docs, places, vocabulary, weight, dimensions)
    vectors = _item_sums(places, basis)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(axis=1, keepdims=True)), 1e-12)
    rare = [rare_words(w, held, 1.0 if len(w) < EXACT_BELOW else LEAST_COMMON_WITH_ANSWER if len(a) else LEAST_COMMON)
            for w, (_, _, a) in zip(places, found, strict=True)]
    word = np.concatenate([r for r, _ in rare])
    rare_items = np.repeat(np.arange(len(rare)), [len(r) for r, _ in rare])[np.argsort(word, kind="stable")]
    return LatentIndex([i for i, _, _ in found], items, places, [a for _, _, a in found], vocabulary, basis, vectors,
                       np.searchsorted(np.sort(word), np.arange(len(vocabulary) + 1)), rare_items, np.array([k for _, k in rare]))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` that stand in ``docs`` (doc_id, text; other columns ignored).

    Returns one row per document and item: doc_id, item_id, cosine of the
    closest passage, common (share of the item's words found in order), and first_word and
    end_word of the part compared (words from 0). NULL and empty texts hold none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    index = build_index(docs, benchmark)
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("cosine", pa.float64()), ("common", pa.float64()),
                        ("first_word", pa.int64()), ("end_word", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            rows = [(ids[begin + text], index.item_ids[item], *found)
                    for begin, _, data, offsets in slices(batch["text"])
                    for text, item, *found in index.leaks(find_words(data, offsets, ALPHANUMERIC))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return docs.mapInArrow(run, "doc_id long, item_id long, cosine double, common double, first_word long, end_word long")


def holds_benchmark(text: Column, index: LatentIndex) -> Column:
    """Whether an item of ``index`` stands in ``text``; NULL holds none."""
    @F.pandas_udf("boolean")
    def run(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts), bool)
        for begin, _, data, offsets in slices(pa.array(texts, pa.string(), from_pandas=True)):
            found[[begin + leak[0] for leak in index.leaks(find_words(data, offsets, ALPHANUMERIC))]] = True
        return pd.Series(found)

    return run(text)


def document_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items that stand in the documents below ``path``."""
    return find_leaks(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
