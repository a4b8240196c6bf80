"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from lineops.llm.simhash import fingerprint_links, linked_pairs, simhash_groups
from tests.llm.rows import documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values):
    """The smallest id reachable over links of at most two differing bits."""
    root = {i: i for i in values}
    for _ in range(len(values)):
        before = dict(root)
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= 2:
                    root[i] = root[j] = min(root[i], root[j])
        if before == root:
            return root


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    rows = prose(7, 80) + odd_rows()
    rows += [(2000 + i, t.replace("w1", "W1", 1), "", "", 0) for i, (_, t, *_) in enumerate(rows) if t and rng.random() < 0.3]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(documents(spark, rows, clashing=True)).collect()}
    values = {r[0]: fingerprint(r[1]) for r in rows}
    component = groups(values)
    assert got == {i: (f"{v:016x}", component[i]) for i, v in values.items()}


def near_values(rng, n, bits):
    """Random fingerprints and others that differ from them in one to three of the lowest ``bits`` bits."""
    values = [rng.getrandbits(64) for _ in range(n)]
    for _ in range(3 * n):
        values.append(rng.choice(values) ^ sum(1 << b for b in {rng.randrange(bits) for _ in range(3)}))
    return sorted({*values})


def test_links_lose_no_near_fingerprint(spark):
    rng = random.Random(6)
    values = near_values(rng, 60, 64) + near_values(rng, 1, 64)
    # Many fingerprints of one tile, which is split further.
    base = rng.getrandbits(64) >> 24 << 24
    values = sorted({*values, *(base | rng.getrandbits(24) for _ in range(250))})
    signed = [v - (v >> 63 << 64) for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    root = {v: v for v in signed}
    for _ in range(30):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    own = np.array(values, np.uint64)
    for i, v in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(own ^ np.uint64(v)) <= 2):
            assert root[signed[i]] == root[signed[j]]



def test_large_tiles_are_split_without_loss():
    rng = np.random.default_rng(8)
    # One tile: the upper 40 bits are equal, the next 16 may differ in one bit, the last 8 in two.
    ring = np.unique(np.concatenate([rng.integers(0, 1 << 24, 3000), np.arange(200) << 8]).astype(np.uint64))
    tile, window = np.zeros(len(ring), np.int64), np.full(len(ring), 0xFFFF << 8, np.uint64)
    got = {tuple(sorted(p)) for a, b in linked_pairs(tile, ring, window, 16) for p in zip(a.tolist(), b.tolist())}
    differ = ring[:, None] ^ ring[None, :]
    chain = (np.bitwise_count(differ >> np.uint64(8)) <= 1) & (np.bitwise_count(differ) <= 2)
    assert got == {(i, j) for i, j in zip(*np.nonzero(chain)) if i < j}


def test_no_and_nameless_documents(spark):
    assert simhash_groups(documents(spark, [])).count() == 0
    rows = [(None, "a b c d", "", "", 0), (None, "a b c d", "", "", 0), (7, "A  b c d", "", "", 0), (None, "other words here", "", "", 0)]
    assert sorted(str(r.component_id) for r in simhash_groups(documents(spark, rows)).collect()) == ["7", "7", "7", "None"]
