"""Quality rules on how much of a text repeats itself, from rolling hashes of n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm import hashing

#: The largest share of a text's word characters that may lie in n-grams found before in the text, by n-gram length in words.
MOST_REPEATED = {5: 0.30, 8: 0.20, 13: 0.15}
#: The same for lines found before.
MOST_IN_LINES = 0.20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(first: np.ndarray, flagged: np.ndarray, n: int, words: int) -> np.ndarray:
    """The words that lie in a flagged run of ``n`` words."""
    start = first[flagged]
    edge = np.bincount(start, minlength=words + 1) - np.bincount(np.minimum(start + n, words), minlength=words + 1)
    return np.cumsum(edge[:-1]) > 0


def measure(offsets: np.ndarray, data: np.ndarray) -> dict[str, np.ndarray]:
    """All figures of a run of texts, one entry per text."""
    texts = len(offsets) - 1
    per_text = lambda text, weight=None: np.bincount(text, weight, texts)
    start, end, text = hashing.words(offsets, data)
    word = hashing.hashes(data, start, end)

    inked = np.flatnonzero(~hashing.BLANK[data] & ((data & 0xC0) != 0x80))
    chars_upto = np.searchsorted(inked, np.append(start, len(data)))
    chars = np.diff(chars_upto)
    out = {"n_words": per_text(text), "word_chars": per_text(text, chars),
           "n_symbols": np.diff(np.searchsorted(np.flatnonzero(_SYMBOL[data]), offsets))}

    feed = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < len(data)], feed + 1]))
    line_start = line_start[line_start < len(data)]
    line_end = np.minimum(np.append(line_start[1:], len(data)), np.append(feed, len(data))[np.searchsorted(feed, line_start)])
    upto = np.searchsorted(start, np.append(line_start, len(data)))
    filled = upto[1:] > upto[:-1]
    line_start, line_end = line_start[filled], line_end[filled]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    _, again = hashing.repeated(hashing.hashes(data, line_start, line_end), line_text)
    line_chars = np.add.reduceat(chars, upto[:-1][filled]) if len(chars) else np.zeros(0, np.int64)
    out["n_dup_lines"] = per_text(line_text[again])
    out["line_chars"] = per_text(line_text[again], line_chars[again])

    gram, first = hashing.ngrams(word, text, 3)
    many, _ = hashing.repeated(gram, text[first])
    out["n_repeat_words"] = per_text(text[_covered(first, many, 3, len(word))])
    for n in MOST_REPEATED:
        gram, first = hashing.ngrams(word, text, n)
        _, again = hashing.repeated(gram, text[first])
        inside = _covered(first, again, n, len(word))
        out[f"chars_{n}"] = per_text(text[inside], chars[inside])
    return out


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, offsets, data in hashing.slices(batch.column(1)):
            m = measure(offsets, data)
            chars = np.maximum(m["word_chars"], 1)
            shares = [m["line_chars"] / chars, *(m[f"chars_{n}"] / chars for n in MOST_REPEATED)]
            ids = batch.column(0).slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(m[k].astype(np.int64)) for k in _COUNTS), *map(pa.array, shares)],
                ["doc_id", *_COUNTS, "line_share", *(f"share_{n}" for n in MOST_REPEATED)])


def repetition(docs: DataFrame) -> DataFrame:
    """Word counts and repetition of every document, and whether it passes.

    ``base_failed``: fewer than 50 words, or more than half of them in three-word runs that occur twice or
    more. ``kept``: not that, and the shares of word characters in lines and n-grams that repeat earlier
    ones stay within ``MOST_IN_LINES`` and ``MOST_REPEATED``. The first occurrence counts as repeated only
    in ``n_repeat_words``. Null and empty texts have no words and fail.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shares = ["line_share", *(f"share_{n}" for n in MOST_REPEATED)]
    schema = ", ".join([f"doc_id {id_type}", *(f"{c} long" for c in _COUNTS), *(f"{c} double" for c in shares)])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    kept = ~failed & (F.col("line_share") <= MOST_IN_LINES)
    for n, most in MOST_REPEATED.items():
        kept = kept & (F.col(f"share_{n}") <= most)
    return (docs.select("doc_id", "text").mapInArrow(_measured, schema)
            .select("doc_id", *_COUNTS, failed.alias("base_failed"), kept.alias("kept"), *shares))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """The repetition rules on all documents."""
    return repetition(spark.read.parquet(f"{root}/documents.parquet"))
