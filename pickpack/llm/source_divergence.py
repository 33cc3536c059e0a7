"""How the word use of a language's sources diverges, from one pass over the texts.

Each task indexes its documents in memory, block by block: when a block's
postings fill their share of memory, they leave as a run in term order. The
runs are dealt to shards by the hash of their terms and merged there in term
order, and one pass over a shard adds up the frequencies of each term. A second
pass over the much smaller index compares the sources. It starts from what every
pair would have if no term were in both sources, and corrects that for each term
that is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickpack.llm.shared_tables import written

#: Characters of text in a block, after which its postings leave as a run.
BLOCK_CHARS = 16_000_000
#: Pairs of sources that a task compares at once.
PAIRS_AT_ONCE = 1_000_000
#: Rows that a task hands on at once.
BATCH_ROWS = 100_000
#: Probabilities are whole billionths.
BILLION = 1_000_000_000

POSTING = "lang string, term string, source string, count long, docs long"
FREQUENCY = POSTING + ", in_lang long"
CORRECTION = "lang string, source string, item string, value long"

#: What each byte counts as: A-Z as a-z, and all that is in no term as a blank. Bytes from 128 on belong to other letters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _run(docs: list[tuple[str, str, str]]) -> pa.Table:
    """Postings of a block of (text, lang, source) in the order of language, term and source.

    The empty term tells that a language has a source.
    """
    texts, langs, sources = zip(*docs, strict=True)
    # A term can't be empty, so the blank before each text gives the empty one.
    blanked = pa.array([b" " + t.encode().translate(_TERM_BYTES).rstrip() for t in texts], pa.binary())
    words = pc.ascii_split_whitespace(blanked.cast(pa.string()))
    doc = np.repeat(np.arange(len(docs)), np.diff(words.offsets.to_numpy()))
    encoded = words.flatten().dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    term = place[encoded.indices.to_numpy()]
    lang_names, lang = np.unique(np.array(langs, object), return_inverse=True)
    source_names, source = np.unique(np.array(sources, object), return_inverse=True)

    def posting(doc: np.ndarray, term: np.ndarray) -> np.ndarray:
        return (lang[doc] * len(order) + term) * len(source_names) + source[doc]

    found, counts = np.unique(posting(doc, term), return_counts=True)
    once = np.sort(doc * len(order) + term)
    once = once[np.diff(once, prepend=-1) > 0]
    holding = np.unique(posting(once // len(order), once % len(order)), return_counts=True)[1]
    rest, which = np.divmod(found, len(source_names))
    return pa.table({"lang": pa.array(lang_names[rest // len(order)], pa.string()),
                     "term": encoded.dictionary.take(pa.array(order[rest % len(order)])),
                     "source": pa.array(source_names[which], pa.string()), "count": counts, "docs": holding})


def _index(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Runs of the documents' postings, from blocks of about ``most`` characters."""
    block: list[tuple[str, str, str]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("text", "lang", "source")), strict=True):
            block.append(row)
            size += len(row[0]) + 1
            if size > most:
                yield from _run(block).to_batches(BATCH_ROWS)
                block, size = [], 0
    if block:
        yield from _run(block).to_batches(BATCH_ROWS)


def _starts(rows: pa.Table, *columns: str) -> np.ndarray:
    """Where one of ``columns`` differs from the row before."""
    changes = np.zeros(rows.num_rows, bool)
    changes[:1] = True
    for column in columns:
        values = rows[column].combine_chunks()
        changes[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(changes)


def _whole_terms(batches: Iterator[pa.RecordBatch], fewer: Callable[[pa.Table], pa.Table]) -> Iterator[pa.Table]:
    """Rows in term order, cut between terms. ``fewer`` joins rows of a term that goes on in the next batch."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows]).combine_chunks()
        if rows.num_rows:
            last = int(_starts(rows, "lang", "term")[-1])
            if last:
                yield rows.slice(0, last)
            rest = fewer(rows.slice(last))
    if rest is not None:
        yield rest


def _summed(rows: pa.Table) -> pa.Table:
    """One row per language, term and source."""
    starts = _starts(rows, "lang", "term", "source")
    out = rows.take(pa.array(starts))
    for i, column in ((3, "count"), (4, "docs")):
        out = out.set_column(i, column, pa.array(np.add.reduceat(rows[column].to_numpy(), starts)))
    return out


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequencies of each term from the postings of all runs, with those of the whole language."""
    for rows in _whole_terms(batches, _summed):
        rows = _summed(rows)
        starts = _starts(rows, "lang", "term")
        sizes = np.diff(np.append(starts, rows.num_rows))
        docs, in_lang = (np.repeat(np.add.reduceat(rows[c].to_numpy(), starts), sizes) for c in ("docs", "count"))
        yield from rows.set_column(4, "docs", pa.array(docs)).append_column("in_lang", pa.array(in_lang)).to_batches()


def term_frequencies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Occurrences of each term per language and source, documents of the language with it, and occurrences in the language.

    Each source of a language also has a row with the empty term.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    runs = texts.mapInArrow(lambda batches: _index(batches, block_chars), POSTING)
    return runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source").mapInArrow(_merged, FREQUENCY)


# Comparison ---------------------------------------------------------------------


def _share(count: str | Column, total: str, terms: str) -> Column:
    """Smoothed share of a term, in billionths. Exact, as decimals hold the product."""
    part = (F.col(count) if isinstance(count, str) else count).cast("decimal(18,0)") + 1
    product = (part * F.lit(BILLION).cast("decimal(10,0)")).cast("decimal(38,0)")
    return (F.call_function("div", product, (F.col(total) + F.col(terms)).cast("decimal(19,0)")) + 1).cast("long")


def _apart(p: Column, q: Column) -> Column:
    """Contribution of one term with shares ``p`` and ``q`` to the divergence."""
    return F.call_function("div", (p - q) * (p - q), q)


def _corrections(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """What terms in both of two sources change, from rows in term order; a pair can have several rows.

    About ``most`` pairs are compared at once, also where one term is in very many sources.
    """
    def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    for rows in _whole_terms(batches, lambda same: same):
        starts = _starts(rows, "lang", "term")
        sizes = np.diff(np.append(starts, rows.num_rows))
        first, others = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        p, absent = rows["p"].to_numpy(), rows["absent"].to_numpy()
        # One number per language and source.
        group = rows.group_by(["lang", "source"], use_threads=False).aggregate([])
        names = {key: i for i, key in enumerate(zip(group["lang"].to_pylist(), group["source"].to_pylist(), strict=True))}
        number = np.array([names[key] for key in zip(rows["lang"].to_pylist(), rows["source"].to_pylist(), strict=True)])
        cuts = np.flatnonzero(np.diff(np.cumsum(others) // most)) + 1
        for chosen in np.split(np.arange(rows.num_rows), cuts):
            n = others[chosen]
            a = np.repeat(chosen, n)
            b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[chosen], n)
            changes = apart(p[a], p[b]) - apart(p[a], absent[b]) - apart(absent[a], p[b]) + apart(absent[a], absent[b])
            pairs, at = np.unique(number[a] * len(names) + number[b], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, at, changes)
            mine, theirs = (group.take(pa.array(x)) for x in np.divmod(pairs, len(names)))
            yield pa.RecordBatch.from_pydict({"lang": mine["lang"].combine_chunks(), "source": mine["source"].combine_chunks(),
                                              "item": theirs["source"].combine_chunks(), "value": sums})


def _pairs(kept: DataFrame, groups: DataFrame, pairs_at_once: int) -> DataFrame:
    """The divergence of each source from each other source of its language."""
    # Terms of a source that the other one lacks count by how often they occur, so equal counts are one row.
    alike = kept.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    own = groups.select("lang", "source", "absent", "terms")
    differ = F.col("source") != F.col("item")
    p, mine, theirs = F.col("p"), F.col("absent"), F.col("other_absent")
    none = _apart(mine, theirs)
    base = own.join(other, "lang").where(differ).select("lang", "source", "item", (F.col("terms") * none).alias("value"))
    only = alike.join(own, ["lang", "source"]).join(other, "lang").where(differ)
    here = only.select("lang", "source", "item", (F.col("n") * (_apart(p, theirs) - none)).alias("value"))
    there = only.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                        (F.col("n") * (_apart(theirs, p) - _apart(theirs, mine))).alias("value"))
    both = kept.select("lang", "term", "source", "p", "absent").repartition("lang", "term") \
        .sortWithinPartitions("lang", "term").mapInArrow(lambda batches: _corrections(batches, pairs_at_once), CORRECTION).where(differ)
    parts = base.unionByName(here).unionByName(there).unionByName(both)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, block_chars: int = BLOCK_CHARS,
                      pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How each source's word use differs from the other sources of its language, and which words it overuses.

    ``docs`` has text, lang and source; NULLs count as empty, other columns are
    ignored. A language keeps the terms in at least ``min_docs`` of its documents.
    Returns lang, source, part, item, value and rank, from the highest value
    down and by item where values are equal: part ``pair`` has all other sources of the
    language; part ``term`` the ``top_terms`` terms used more than in the
    language as a whole. ``block_chars`` and ``pairs_at_once`` bound a task's memory
    and don't change the result. A language with one source has no pairs, and repeated
    rows count each time.
    """
    index = written(term_frequencies(docs, block_chars), "term-frequencies")
    used = index.where((F.col("docs") >= min_docs) & (F.length("term") > 0))
    languages = used.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    # One row per source of a language; one without any kept terms has a total of 0.
    groups = index.where(F.length("term") == 0).select("lang", "source").join(totals, ["lang", "source"], "left") \
        .join(languages, "lang").withColumn("total", F.coalesce("total", F.lit(0)))
    groups = written(groups.withColumn("absent", _share(F.lit(0), "total", "terms")), "source-totals")
    kept = used.join(groups, ["lang", "source"]).withColumns(
        {"p": _share("count", "total", "terms"), "q": _share("in_lang", "lang_total", "terms")})
    terms = kept.where(F.col("p") > F.col("q")) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
    pairs = _pairs(kept, groups, pairs_at_once)
    # Sources of a language without kept terms don't differ.
    everyone = index.where(F.length("term") == 0).select("lang", "source").distinct()
    silent = everyone.join(languages, "lang", "left_anti")
    alike = silent.join(silent.select("lang", F.col("source").alias("item")), "lang").where(F.col("source") != F.col("item"))
    pairs = pairs.unionByName(alike.withColumn("value", F.lit(0).cast("long")))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    top = ranked(terms).where(F.col("rank") <= top_terms)
    return ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")).unionByName(top)


def document_source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """The divergence of all sources of the documents below ``path``."""
    return source_divergence(spark.read.parquet(f"{path}/documents.parquet"))
