"""Small tables of documents that the tests of the corpus operators build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: The same columns and others whose names operators use for themselves.
CLASHING = SCHEMA + ", n long, size long, hash long, slot int, digest string, score double"

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a", "A b", "ab", "a\tb\r\n", "é", "é", " ", "x" * 70_000, "\x1c", "  x", "😀 😀 😀",
             "one two three four five", "one two three four five ", "word " * 9000]


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_rows():
    return [(i, t, [None, "en", "de"][i % 3], [None, "s1", "s0", ""][i % 4], None) for i, t in enumerate(ODD_TEXTS)]


def documents(spark, rows, clashing=False):
    if clashing:
        return spark.createDataFrame([(*r, 1, 2, 3, 4, "x", 0.5) for r in rows], CLASHING)
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed=1, n=60):
    """Random documents with exact and near copies among them."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        texts.append(" ".join(words(rng, rng.randrange(3, 120), 3000)))
        if rng.random() < 0.5:
            base = rng.choice(texts).split(" ")
            for _ in range(rng.randrange(0, 4)):
                base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    return [(i + 100, t, "en", f"s{i % 7}", len(t)) for i, t in enumerate(texts)]
