"""Exact duplicates, shards, source mixes and licences against brute-force versions."""

import hashlib
import re
import zlib

import pytest

from lineops.llm.exact import duplicate_groups
from lineops.llm.licences import NAMES, canonical, flat, known_licences, licence_matches
from lineops.llm.mixing import plan_mix, sized, source_targets, take
from lineops.llm.sharding import shuffled_shards
from tests.llm.rows import documents, odd_rows, prose


def bare(text):
    return re.sub(r"[\x20\x09-\x0d]", "", text or "")


@pytest.mark.parametrize("slots", [1, 1 << 18])
@pytest.mark.parametrize("digest_all", [True, False])
def test_duplicate_groups_equal_brute_force(spark, slots, digest_all):
    rows = odd_rows() + prose()
    got = {r.doc_id: r for r in duplicate_groups(documents(spark, rows, clashing=True), digest_all, slots).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(bare(r[1]), []).append(r)
    assert len(got) == len(rows)
    for key, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        for m in members:
            r = got[m[0]]
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(members), m[0] == keep)
            if digest_all or len(members) > 1:
                assert r.text_sha256 == hashlib.sha256(key.encode()).hexdigest()


def test_empty_and_repeated_documents(spark):
    assert duplicate_groups(documents(spark, [])).count() == 0
    twice = duplicate_groups(documents(spark, [(1, "a", None, None, 1)] * 2 + [(None, "a", None, None, 1)])).collect()
    assert {r.group_size for r in twice} == {3} and sum(r.kept for r in twice) == 1


@pytest.mark.parametrize("n", [0, 1, 2, 39, 1000])
def test_shards_are_even_gapless_and_reproducible(spark, n):
    ids = spark.range(n).selectExpr("id * 3 AS doc_id", "'x' AS shard_name")
    got = [(r.doc_id, r.shard, r.slot) for r in shuffled_shards(ids, ["doc_id"], 7).collect()]
    again = [(r.doc_id, r.shard, r.slot) for r in shuffled_shards(ids.repartition(5), ["doc_id"], 7).collect()]
    assert sorted(got) == sorted(again) and len(got) == n
    slots = [sorted(s for _, k, s in got if k == shard) for shard in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_shuffle_leaves_no_order(spark):
    got = shuffled_shards(spark.range(2000).withColumnRenamed("id", "doc_id"), ["doc_id"], 10).collect()
    neighbours = sum(a.shard == b.shard for a, b in zip(*(lambda s: (s, s[1:]))(sorted(got, key=lambda r: r.doc_id))))
    assert 120 < neighbours < 280


def water_filled(sizes, weights, share, most):
    """Targets by repeated sharing of what exceeds a cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    for _ in range(200):
        open_ = [s for s in names if target[s] < most * sizes[s] - 1e-9]
        total = sum(weight[s] for s in open_)
        if not open_ or left < 1e-9:
            break
        give, left = left, 0.0
        for s in open_:
            target[s] += give * weight[s] / total
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
    return target


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 100, "b": 5000, "B": 10, "é": 777, None: 1234, "": 0, "z": 40_000}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, [5, 2, 1], 1.5, 2).collect()}
    assert got == pytest.approx(water_filled(sizes, [5, 2, 1], 1.5, 2))


def test_mix_comes_near_its_targets(spark):
    rows = odd_rows() + prose(3, 400)
    docs = documents(spark, rows, clashing=True)

    def mixed(docs):
        docs = sized(docs)
        return take(docs, plan_mix(docs, [5, 2, 1])).select("doc_id", "source", "size", "mix.times", "mix.target").collect()

    got, again = mixed(docs), mixed(docs.repartition(3))
    assert sorted((r.doc_id, r.times) for r in got) == sorted((r.doc_id, r.times) for r in again)
    assert len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0d]+", r[1] or "")) for r in rows}
    assert all(r.size == size[r.doc_id] and 0 <= r.times <= 2 for r in got)
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        taken = sum(r.times * r.size for r in mine)
        assert abs(taken - mine[0].target) <= max(r.size for r in mine) / 2 + 1e-6, source


def test_licences_are_found_whole_and_by_line(spark):
    known = known_licences(spark)
    assert {r.licence for r in known.collect()} >= {*NAMES}
    from importlib import resources
    mit = resources.files("lineops.llm").joinpath("licences/MIT.txt").read_text()
    rewrapped = "/* " + " ".join(mit.replace("<year> <copyright holders>", "2019 A. Person\n").split(" ")).upper() + " */"
    texts = [mit, rewrapped, "Some code.\n# SPDX-License-Identifier: ISC\n", "Prose.\nThis work is licenced under the GNU General Public Licence, version 3.",
             "the mit license is short", mit[:-20], None, "", "Released under the MIT License.\n" * 2]
    got = licence_matches(documents(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)], clashing=True), known).collect()
    found = {(r.doc_id, r.licence, r.whole_text, r.n_lines) for r in got}
    assert {f for f in found if f[0] != 0} == {
        (1, "MIT", True, 1), (2, "ISC", False, 1), (3, "GPL-3.0", False, 1), (5, "MIT", False, 1), (8, "MIT", False, 2)}
    assert {f[:3] for f in found if f[0] == 0} == {(0, "MIT", True)}
    assert licence_matches(documents(spark, []), known).count() == 0


def test_common_licences_and_current_tags_are_known(spark):
    from importlib import resources
    whole = {n: resources.files("lineops.llm").joinpath(f"licences/{n}.txt").read_text(encoding="utf-8")
             for n in ("CC-BY-SA-4.0", "EPL-2.0", "OFL-1.1", "Unlicense", "Zlib")}
    lines = {"GPL-3.0": "// SPDX-License-Identifier: GPL-3.0-or-later", "GPL-2.0": "# SPDX-License-Identifier: GPL-2.0-only",
             "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1.", "AGPL-3.0": "SPDX-License-Identifier: AGPL-3.0-only"}
    texts = [*whole.items(), *((n, f"Some code.\n{line}\n") for n, line in lines.items())]
    got = licence_matches(documents(spark, [(i, t, None, None, 0) for i, (_, t) in enumerate(texts)]), known_licences(spark)).collect()
    assert {(i, n, n in whole) for i, (n, _) in enumerate(texts)} <= {(r.doc_id, r.licence, r.whole_text) for r in got}


def test_canonical_text(spark):
    one = spark.createDataFrame([("Copyright (c) 2020 X\nAll rights reserved.\nThe  Licence, per cent!",)], "t string")
    assert one.select(flat(canonical(one.t)).alias("c")).first().c == "the license percent"


def test_checksums_are_unsigned_utf8(spark, tmp_path):
    from lineops.llm.sharding import document_shards
    documents(spark, odd_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    text = {r[0]: (r[1] or "").encode() for r in odd_rows()}
    for r in document_shards(spark, str(tmp_path)).collect():
        assert (r.size, r.text_crc32) == (len(text[r.doc_id]) + 16, zlib.crc32(text[r.doc_id]))
