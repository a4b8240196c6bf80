"""A quality score from compression: which labelled texts does a document look like to Zstandard?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm.columns import is_held_out

#: Texts are compressed in blocks of this many bytes, so that a long text can't serve as its own dictionary.
BLOCK = 512
DICTIONARY_BYTES = 110 << 10
LEVEL = 3


class CompressionClassifier:
    """Dictionaries of good and bad text and the logistic curve that turns the size difference into a probability."""

    def __init__(self, good: bytes, bad: bytes, slope: float = 1.0, offset: float = 0.0):
        self.good, self.bad, self.slope, self.offset = good, bad, slope, offset
        self._packers = None

    def __getstate__(self):
        return self.__dict__ | {"_packers": None}

    def difference(self, text: str | None) -> float:
        """By how much smaller the text gets with the good dictionary, as a share of both sizes; 0 for no text."""
        if self._packers is None:
            self._packers = []
            for content in (self.good, self.bad):
                words = zstandard.ZstdCompressionDict(content)
                words.precompute_compress(level=LEVEL)
                self._packers.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        data = (text or "").encode("utf-8", "surrogatepass")
        good, bad = (sum(len(p.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for p in self._packers)
        return (bad - good) / (bad + good) if data else 0.0

    def score(self, text: str | None) -> float:
        """The probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def dictionary(texts: list[str]) -> bytes:
    """A trained Zstandard dictionary of whole texts, or their plain content where they are too few to train one."""
    data = [t.encode("utf-8", "surrogatepass") for t in texts]
    pieces = [d[i:i + 2 * BLOCK] for d in data for i in range(0, len(d), 2 * BLOCK)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=50, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-DICTIONARY_BYTES:]


def fit(examples: list[tuple[str, int]]) -> CompressionClassifier:
    """A classifier from ``(text, label)`` pairs, labels 1 (good) and 0 (bad).

    Every other example of a class goes into its dictionary; the rest, which the dictionaries have not
    seen, calibrate the curve by logistic regression (Newton steps with a slight pull to zero). Without
    examples of both classes every text scores one half.
    """
    by_label = {k: [t for t, label in examples if label == k] for k in (0, 1)}
    if not all(by_label.values()):
        return CompressionClassifier(b"no examples", b"no examples")
    model = CompressionClassifier(dictionary(by_label[1][0::2]), dictionary(by_label[0][0::2]))
    x, y = np.array([(model.difference(t), k) for k in (0, 1) for t in by_label[k][1::2] or by_label[k]]).T
    design = np.column_stack([x * 10, np.ones_like(x)])
    w, pull = np.zeros(2), np.eye(2) / 100
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        w += np.linalg.solve(design.T * (p * (1 - p)) @ design + pull, design.T @ (y - p) - pull @ w)
    model.slope, model.offset = float(w[0] * 10), float(w[1])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = 1500, longest: int = 20_000) -> list[tuple[str, int]]:
    """Up to ``per_label`` labelled texts of each quality, chosen by a hash of their id.

    The bound keeps what the driver collects below ``2 * per_label`` texts; texts of more than ``longest``
    characters are passed over when learning (never when scoring).
    """
    order = F.xxhash64(F.lit("quality sample"), "doc_id")
    chosen = None
    for quality in (0, 1):
        part = labels.where(F.col("quality") == quality).select("doc_id", "quality").orderBy(order, "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, longest))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "quality", order.alias("o"), "doc_id").collect()
    return [(r.text, r.quality) for r in sorted(rows, key=lambda r: (r.o, r.doc_id, r.text))]


def quality_scores(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id, score`` for every document, from the whole of its text; null and empty texts get the neutral score."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def document_quality(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every document, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(labelled_sample(docs, labels.where(~is_held_out())))
    return quality_scores(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
