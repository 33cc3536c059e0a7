"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

from pickpack.llm import near_duplicates
from pickpack.llm.near_duplicates import _across, near_duplicate_groups


def brute_force(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def check(table, rows):
    found = near_duplicate_groups(table(rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows)


def edited(words, edits, chooser):
    words = list(words)
    for at in chooser.sample(range(len(words)), edits):
        words[at] = f"new{chooser.random()}"
    return " ".join(words)


def test_copies_and_odd_rows(table):
    chooser = random.Random(1)
    texts = [[f"w{chooser.randrange(500)}" for _ in range(chooser.randrange(40, 200))] for _ in range(12)]
    rows = [None, "", "  \n", "One two", "one  TWO", "one two three four five", "É é", "é é", "a\x0bb\x1cc", "a b\x1cc"]
    rows += [edited(t, k, chooser) for t in texts for k in (0, 0, 1, 3)]
    check(table, list(enumerate(rows, 5)))


def test_large_group_with_members_too_far_apart(table):
    """Copies with many edits of their own are linked with some members of the group and not with others."""
    chooser = random.Random(2)
    text = [f"w{i}" for i in range(150)]
    check(table, [(i, edited(text, chooser.randrange(1, 9), chooser)) for i in range(150)])


def test_compared_pairs_grow_with_the_group(table, monkeypatch):
    """Not with its square, although half of the copies are linked with few others or none."""
    confirmed, compared = near_duplicates._confirmed, []

    def counted(pairs, sets):
        compared[-1] += pairs.count()
        return confirmed(pairs, sets)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    text = [f"w{i}" for i in range(150)]
    for size in (200, 1000):
        chooser = random.Random(2)
        compared.append(0)
        near_duplicate_groups(table([(i, edited(text, chooser.randrange(1, 9), chooser)) for i in range(size)])).count()
    assert compared[1] < 6 * compared[0]


def test_no_rows(table):
    assert near_duplicate_groups(table([])).collect() == []


def test_links_between_groups_are_found_by_early_runs(spark):
    """Every similar pair from different groups is proposed, also where most sets share a frequent text."""
    chooser = random.Random(3)
    common = [chooser.getrandbits(63) for _ in range(60)]
    sets = [common + [chooser.getrandbits(63) for _ in range(40)] for _ in range(40)]
    sets += [s[:k] + [chooser.getrandbits(63) for _ in range(100 - k)] for s in sets for k in (80, 86, 95)]
    rows = [(i, i, [r - 2**62 for r in s]) for i, s in enumerate(sets)]
    found = {(r.a, r.b) for r in _across(spark.createDataFrame(rows, "doc_id long, component long, runs array<long>")).collect()}
    similar = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
               if 100 * len(set(sets[a]) & set(sets[b])) >= 75 * len(set(sets[a]) | set(sets[b]))}
    assert similar and similar <= found
    assert len(found) < 5 * len(similar)
