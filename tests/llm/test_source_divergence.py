"""Divergence of sources against a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

from pickpack.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, min_docs, top_terms):
    """All groups and terms, one by one."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang = lang or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        counts[lang, source or ""].update(words)
        holding[lang].update(set(words))
    out = set()
    for lang in holding:
        kept = [t for t, n in holding[lang].items() if n >= min_docs]
        here = {s: c for (g, s), c in counts.items() if g == lang}
        here[None] = sum(here.values(), Counter())

        def shares(source):
            total = sum(here[source][t] for t in kept)
            return {t: 1 + 10**9 * (here[source][t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(s) for s in here}
        for s in set(here) - {None}:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in set(here) - {s, None}]
            terms = [(t, (p[s][t] - p[None][t]) ** 2 // p[None][t]) for t in kept if here[s][t] and p[s][t] > p[None][t]]
            for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, top_terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, *item, rank) for rank, item in enumerate(items[:limit], 1)}
    return out


def check(spark, docs, min_docs=3, top_terms=200, **memory):
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], "text string, lang string, source string, term string, count int")
    got = [tuple(r) for r in source_divergence(table.repartition(5), min_docs, top_terms, **memory).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, min_docs, top_terms)


def test_all_terms_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["the", "The", "sea", "été", "ÉTÉ", "ÿ", "語", "x1y", "a_b", "o'clock", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = [(" ".join(rng.choices(words, [60 // (i + 1) + 1 for i in range(len(words))], k=rng.randrange(40))), rng.choice(["en", "fr"]),
             rng.choice(["hot", "hot", "hot", "b", "c", "d"])) for _ in range(300)]
    docs += [("", "en", "empty"), (None, None, None), ("lonely words here", None, "a"), ("word " * 20_000, "fr", "long"), *[("same row", "de", "one")] * 3]
    check(spark, docs)
    # Small blocks, so that tasks write several runs and hand on pairs in between.
    check(spark, docs, min_docs=1, top_terms=4, block_chars=100, pairs_at_once=3)


def test_no_documents(spark):
    check(spark, [])
