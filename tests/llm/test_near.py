"""Near duplicates against a comparison of all pairs, and components against a union-find."""

import random
import re

import numpy as np
import pytest

from lineops.llm import near
from lineops.llm.components import components
from tests.llm.rows import documents, odd_rows, words

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def shingles(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = WORD.findall(lower)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def expected(rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(seed, groups=12):
    """Groups of copies with more and more words changed, so that many pairs lie near the threshold, and shared passages."""
    rng, texts = random.Random(seed), []
    passage = " ".join(words(rng, 60, 10**6))
    for g in range(groups):
        base = words(rng, rng.choice([4, 5, 6, 9, 20, 60, 200]), 10**6)
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(int(rng.random() * len(copy) * 0.08 + rng.random())):
                copy[rng.randrange(len(copy))] = rng.choice(["x", "Y", "z", "q"])
            texts.append(" ".join(copy) + (" " + passage if g % 3 == 0 else ""))
    rng.shuffle(texts)
    return [(1000 + i, t, "", "", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("seed", "block"), [(1, 2000), (2, 3), (3, 2000)])
def test_components_equal_all_pairs(spark, seed, block):
    rows = edited(seed) + odd_rows() + [(5000, "THE same Text", "", "", 0), (4000, "the  same\ntext", "", "", 0)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents(spark, rows, clashing=True), block).collect()}
    assert got == expected(rows)


def test_no_and_repeated_documents(spark):
    assert near.near_duplicates(documents(spark, [])).count() == 0
    rows = [(1, "a b c d e f", "", "", 0)] * 2 + [(None, "a b c d e f", "", "", 0), (3, None, "", "", 0)]
    assert sorted((r.doc_id or 0, r.component_id) for r in near.near_duplicates(documents(spark, rows)).collect()) == [(0, 1), (1, 1), (1, 1), (3, 3)]


def test_bitmaps_bound_the_overlap_from_above():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
    for n in (1, 5, 64, 65, 700):
        sets = [np.unique(rng.choice(pool[:2 * n], n, replace=False)) for _ in range(20)]
        sets += [np.unique(np.append(s[int(n * 0.2):], pool[2 * n:2 * n + n // 20])) for s in sets]
        sets.sort(key=len)
        size = np.array([len(s) for s in sets])
        maps = near.Bitmaps(size, [np.frombuffer(near.bitmap(s), np.uint64) for s in sets])
        for i in range(len(sets) - 1):
            fitting = set(maps.fitting(i).tolist())
            for j in range(i + 1, len(sets)):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= 75 * (size[i] + size[j] - both):
                    assert j in fitting


def test_chains_stars_and_rings(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 40)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    root = {i: i for pair in links for i in pair}
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all((got[a] == got[b]) == (root[a] == root[b]) for a in got for b in got)
    assert {*got} == {i for a, b in links if a != b for i in (a, b)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
