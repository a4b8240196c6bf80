"""The encoder against the tokenizers library, and the lexicon against a dictionary."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lineops.llm.bpe import Encoder, WordBpe, encode, vocabulary_file
from lineops.llm.lexicon import Lexicon, build
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def both():
    library = Tokenizer.from_file(vocabulary_file())
    library.no_truncation()
    library.no_padding()
    return Encoder(WordBpe(vocabulary_file())), library


def same(both, text):
    encoder, library = both
    want = library.encode(text, add_special_tokens=False).ids
    got = encoder.encode(text)
    assert np.frombuffer(got, "<u4").tolist() == want, text
    assert encoder.decode(got) == library.decode(want, skip_special_tokens=False)


TEXTS = [t for t in ODD_TEXTS if t] + [
    "Hello, World's  café's 123 I'LL they'Re", "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|>", "x\x1cy\x1f z\x85w v​u",
    "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ẞ ﬁ K Å", "é ́x ä", "한국어 日本語です ไทย हिन्दी", "👩‍👩‍👧 ***!!!###$$$" * 9, "don't'''s 's", "ab" * 3000,
    "naïve ½ ² Ⅷ ١٢٣ 1,000.50"]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_odd_texts_equal_the_library(both, text):
    same(both, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(min_codepoint=1, max_codepoint=0x17F), max_size=60) | st.text("aeinstr' Σ\n<|>", max_size=60))
def test_random_texts_equal_the_library(both, text):
    same(both, text)


def test_lexicon_equals_a_dictionary(tmp_path):
    rng = random.Random(4)
    words = {bytes(rng.choice(b"abc\xc3\xff\0") for _ in range(rng.randrange(0, 7))) for _ in range(1500)}
    table = {w: [rng.randrange(50_000) for _ in range(rng.randrange(0, 4))] for w in words}
    (tmp_path / "l").write_bytes(build(sorted(table.items())))
    lexicon = Lexicon(str(tmp_path / "l"))
    assert len(lexicon) == len(table)
    assert all(lexicon.get(w) == ids for w, ids in table.items())
    others = {bytes(rng.choice(b"abcd\xc3") for _ in range(rng.randrange(0, 9))) for _ in range(1500)} - words
    assert all(lexicon.get(w) is None for w in others)
    (tmp_path / "none").write_bytes(build([]))
    assert Lexicon(str(tmp_path / "none")).get(b"a") is None


def test_ends_are_shared():
    words = sorted(f"{a}{b}ingness".encode() for a in "abcdefgh" for b in "abcdefgh")
    assert np.frombuffer(build((w, []) for w in words), "<i4", 2)[1] < 15


def test_documents(spark, both):
    rows = [(i, t, "", "", 0) for i, t in enumerate([None, *ODD_TEXTS, *TEXTS])] + [(1000 + r[0], *r[1:]) for r in prose(8)]
    got = {r.doc_id: r for r in encode(documents(spark, rows, clashing=True), vocabulary_file(), decode=True).collect()}
    for i, t, *_ in rows:
        want = both[1].encode(t or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist(), got[i].decoded) == (
            len(want), want, both[1].decode(want, skip_special_tokens=False))
    assert encode(documents(spark, []), vocabulary_file()).count() == 0


def test_lexicon_is_the_vocabulary_whatever_the_documents_say(spark, both):
    words = both[0].bpe.whole_words()
    assert len(words) > 30_000 and {b"the", b"hello", "é".encode()} <= set(words)
    spark.sparkContext.setJobGroup("plan", "planning reads no documents")
    try:
        encode(documents(spark, [(1, "the the the", "", "", 0)]), vocabulary_file())
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("plan")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
