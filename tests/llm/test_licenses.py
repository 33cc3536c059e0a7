"""License phrases against a search word by word, and notices with changed words."""

import re

from pyspark.sql import functions as F

from pickpack.llm.licenses import NOTICES, PHRASES, scan_licenses


def test_phrases_stand_where_their_words_do(table):
    texts = [None, "", "CC-BY and cc by; cc, by", "GNU General Public License", "the mit license mit license.", "ccby",
             "gnu general public", "apache\nlicense " * 3, "é cc by é"]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        expected[i] = (len(words), sorted(
            (start, p.label) for p in PHRASES for start in range(len(words))
            if words[start:start + len(p.text.split())] == p.text.split()))
    found = scan_licenses(table(list(enumerate(texts)))).groupBy("doc_id", "n_words").agg(
        F.sort_array(F.collect_list(F.when(F.col("exact"), F.struct(F.col("start"), F.col("label"))))).alias("spans")).collect()
    assert {r.doc_id: (r.n_words, [tuple(s) for s in r.spans]) for r in found} == expected


def test_notice_with_added_and_missing_words(table):
    words = NOTICES[0].text.split()
    changed = " ".join([*words[:9], "really", *words[9:20], *words[21:]])
    rows = scan_licenses(table([(1, f"Some code. {changed} End."), (2, " ".join(words[:6]))])).collect()
    found = {r.doc_id: r for r in rows if r.label}
    assert set(found) == {1}
    assert found[1].label == "mit" and not found[1].exact and 0.5 < found[1]["cover"] < 1
    assert found[1]["start"] in range(1, 4)


def test_no_rows(table):
    assert scan_licenses(table([])).collect() == []
