"""Personal data in texts, also when it is written in disguise.

A first search takes texts as they are. A second one takes a normalised copy
in which look-alike characters, spelled-out digits and "at"/"dot" in place of
their signs are rewritten. The rewriting keeps, for each part of the copy, the
characters it came from, so spans found there are given in the source text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of identifiers in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Matches can't begin inside a run of digits, so these look at each run once.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

#: Letters that look like basic Latin ones, and the letters they look like.
LOOK_ALIKES = ("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅοΟΑΒΕΗΙΚΜΝΡΤΥΧıİſ",
               "aeopcyxijsdhABEKMHOPCTXIJSoOABEHIKMNPTYXiIs")
#: Digits of other scripts: full-width, Arabic-Indic, Persian and Devanagari zero.
OTHER_ZEROS = (0xFF10, 0x0660, 0x06F0, 0x0966)
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}

_PLAIN = {**str.maketrans(*LOOK_ALIKES), **{c: c - 0xFEE0 for c in range(0xFF01, 0xFF5F)},
          **{zero + d: 48 + d for zero in OTHER_ZEROS for d in range(10)}}
_FOREIGN = re.compile("[" + "".join(map(chr, _PLAIN)).replace("\\", r"\\").replace("]", r"\]") + "]")
_WORD = "|".join(SPELLED)
_RUN = rf"(?:plus[ ,-]+)?(?:{_WORD})(?:[ ,-]{{1,2}}(?:{_WORD}|dot|point)){{3,}}"
# An address with its own sign, as in "me at john.smith@mail.com": the "at" before it is a word.
_ADDRESS = (r"[\w%+-]+(?:(?:\.| dot | ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?)[\w%+-]+){0,9}"
            r"(?:@| ?[(\[{<] ?(?:at|@) ?[)\]}>])")
_REWRITE = re.compile(
    rf"\b(?P<digits>{_RUN})\b"
    rf"|(?P<at> ?[(\[{{<] ?(?:at|@) ?[)\]}}>] ?| at (?!{_ADDRESS})(?=[\w-]+(?: dot |\.| ?[(\[{{<] ?dot)))"
    r"|(?P<dot> ?[(\[{<] ?(?:dot|\.) ?[)\]}>] ?|(?<=\w) dot (?=\w))", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"{_WORD}|plus|dot|point", re.IGNORECASE)
# Quick signs in lower-case text; wherever _REWRITE matches, one of them does.
_SIGNS = (re.compile(r" at [\w-]+(?: dot |\.| ?[(\[{<] ?dot)"), re.compile(r"[(\[{<] ?(?:at|@|dot|\.)"), re.compile(" dot "),
          re.compile(rf"(?:{_WORD})[ ,-]{{1,2}}(?:{_WORD}|dot|point)"))

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers written plainly: (start, kind as an index of ``KINDS``, end), in order.

    Takes time in proportion to the text, whatever it holds.
    """
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        if "." in text:
            found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                      if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = _NOT_DIGITS.sub("", m[0])
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return sorted(found)


def _spelled(run: str) -> str:
    signs = {**SPELLED, "plus": "+", "dot": ".", "point": "."}
    return "".join(signs[p.lower()] for p in _SPELLED_PART.findall(run))


def normalise(text: str) -> tuple[str, list[int], list[int]]:
    """The normalised text, and where its parts begin there and in ``text``.

    Part ``i`` is a copy if it is as long in both; a rewritten part stands for
    all of its source characters.
    """
    text = text.translate(_PLAIN)
    parts, here, there, length, last = [], [], [], 0, 0
    for m in _REWRITE.finditer(text):
        sign = "@" if m["at"] else "." if m["dot"] else _spelled(m["digits"])
        for part, source in ((text[last:m.start()], last), (sign, m.start())):
            parts.append(part)
            here.append(length)
            there.append(source)
            length += len(part)
        last = m.end()
    parts.append(text[last:])
    here.append(length)
    there.append(last)
    return "".join(parts), here, there


def _may_hide(text: str) -> bool:
    """Whether ``normalise`` may change ``text``; it is much slower than this test."""
    if not text.isascii() and _FOREIGN.search(text):
        return True
    lower = text.lower()
    return any(sign.search(lower) for sign in _SIGNS)


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers of the normalised text that none of ``plain`` covers; one of those may be a part of them."""
    if not _may_hide(text):
        return []
    copy, here, there = normalise(text)
    ends = [*there[1:], len(text)]
    out = []
    for start, kind, end in find_plain(copy):
        i, j = bisect_right(here, start) - 1, bisect_right(here, end - 1) - 1
        span = (there[i] + (start - here[i] if i % 2 == 0 else 0), kind, there[j] + end - here[j] if j % 2 == 0 else ends[j])
        if not any(p[0] <= span[0] and span[2] <= p[2] for p in plain):
            out.append(span)
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``; overlapping spans by the first one's."""
    parts, last = [], 0
    for start, kind, end in sorted(spans):
        if start >= last:
            parts += [text[last:start], f"<{KINDS[kind].upper()}>"]
        elif end > last:
            parts.append("")
        last = max(last, end)
    return "".join([*parts, text[last:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text; other columns ignored), one row per document.

    Returns doc_id, redacted text, a count of plainly written identifiers per
    kind, plain_spans and spans (with disguised ones) as ``kind:start:end``,
    comma-joined, in code points. A NULL text has none and stays NULL.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), *((f"n_{k}", pa.int64()) for k in KINDS),
                        ("plain_spans", pa.string()), ("spans", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                plain = find_plain(text or "")
                spans = plain + find_disguised(text or "", plain)
                kinds = [s[1] for s in plain]
                rows.append((redact(text, spans) if spans else text, *map(kinds.count, range(len(KINDS))),
                             _listed(plain), _listed(spans)))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(schema) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:], strict=True))],
                schema=schema)

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, text string, {counts}, plain_spans string, spans string")


def without_personal_data(text: Column) -> Column:
    """``text`` with plain and disguised personal data replaced by its kind; NULL stays NULL."""
    def clean(text: str | None) -> str | None:
        plain = find_plain(text or "")
        spans = plain + find_disguised(text or "", plain)
        return redact(text, spans) if spans else text

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return run(text)


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in each document below ``path``: counts, a digest of the plain spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{path}/documents.parquet"))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("plain_spans", 256).alias("base_sha256"), "spans")
