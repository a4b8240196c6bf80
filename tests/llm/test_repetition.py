"""Word hashing and repetition figures against plain loops over strings."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lineops.llm import hashing
from lineops.llm.repetition import measure, repetition
from tests.llm.rows import ODD_TEXTS, documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside))


TEXTS = [*ODD_TEXTS, "a b c\na b c\n a b c\na b c", "x|y <z> ## é*\r\n\r\n", "a a a a a", "a b c a b", "line\n" * 30 + "end", "\nq\n\nq"]


def test_figures_equal_plain_loops(spark):
    rows = [(i, t, None, None, None) for i, t in enumerate(TEXTS)] + [(1000 + r[0], *r[1:]) for r in prose(5)]
    got = {r.doc_id: r for r in repetition(documents(spark, rows, clashing=True)).collect()}
    assert len(got) == len(rows)
    for i, t, *_ in rows:
        r = got[i]
        want = expected(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)
    assert repetition(documents(spark, [])).count() == 0


def test_repeated_passages_fail_and_prose_passes(spark):
    clean = " ".join(f"w{i * 7919 % 1009}" for i in range(300))
    passage = " ".join(f"p{i}" for i in range(30))
    looped = clean + " " + " ".join([passage, "and"] * 4)
    rows = [(1, clean, "", "", 0), (2, looped, "", "", 0), (3, "\n".join([clean, passage, passage, passage, passage]), "", "", 0)]
    assert {r.doc_id: r.kept for r in repetition(documents(spark, rows)).collect()} == {1: True, 2: False, 3: False}


def test_figures_do_not_depend_on_slices():
    texts = pa.array(TEXTS)
    whole = [measure(o, d) for _, o, d in hashing.slices(texts)]
    parts = [measure(o, d) for _, o, d in hashing.slices(texts, 10)]
    assert len(parts) > len(whole)
    for name in whole[0]:
        assert np.array_equal(np.concatenate([m[name] for m in whole]), np.concatenate([m[name] for m in parts])), name


def test_long_words_hash_like_short_ones(monkeypatch):
    texts = pa.array(["abc " * 50 + "x" * 400, "x" * 400 + " abc", "X" * 400])

    def word_hashes(lower=False):
        (_, offsets, data), = hashing.slices(texts)
        start, end, _ = hashing.words(offsets, data)
        return hashing.hashes(data, start, end, lower)

    normal = word_hashes(True)
    assert len(set(normal.tolist())) == 2 and len(set(word_hashes().tolist())) == 3
    monkeypatch.setattr(hashing, "SPAN", 64)
    monkeypatch.setattr(hashing, "_powers", {})
    assert np.array_equal(word_hashes(True), normal)
