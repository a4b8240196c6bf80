"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lineops.llm.columns import is_held_out

UNKNOWN = "und"
#: N-grams that a profile ranks, for languages and documents alike.
RANKS = 400
_SPACE = 32
_BITS = np.uint64(21)
#: Classes of text length: a text of n n-grams is in class ``n.bit_length()``.
LENGTHS = 40
# For each character its lower-case form if it is a letter, else a space.
_LETTER = np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, range(sys.maxunicode + 1))], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters of a text, packed into integers, and how often each occurs.

    Anything between letters counts as one blank, so n-grams also tell how words begin and end.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTER[points].astype(np.uint64)
    blank = letter == _SPACE
    letter = letter[~blank | np.append(True, ~blank[:-1])]
    one = letter[letter != _SPACE]
    two = letter[:-1] << _BITS | letter[1:]
    three = two[:-1] << _BITS | letter[2:]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def ranked(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ``RANKS`` most frequent n-grams, most frequent first; equally frequent ones in the order of their letters."""
    if len(gram) > RANKS:
        least = np.partition(count, len(count) - RANKS)[len(count) - RANKS]
        gram, count = gram[count >= least], count[count >= least]
    return gram[np.argsort(-count, kind="stable")][:RANKS]


class Profiles:
    """Ranked n-grams of each language, and the distance of a text to them."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.known = np.unique(np.concatenate([*grams.values(), np.zeros(0, np.uint64)]).astype(np.uint64))
        self.rank = np.full((len(self.known) + 1, len(self.languages)), -1, np.int32)
        for k, name in enumerate(self.languages):
            self.rank[np.searchsorted(self.known, grams[name]), k] = np.arange(len(grams[name]))

    def scores(self, text: str | None) -> tuple[np.ndarray, int] | None:
        """How near each language is, 1 for the same ranks and 0 if no n-gram is shared, and the text's class of length.

        None for a text without letters, or if no language is known.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return None
        gram, count = gram_counts(text)
        mine = ranked(gram, count)
        at = np.searchsorted(self.known, mine)
        at[self.known[np.minimum(at, len(self.known) - 1)] != mine] = len(self.known)
        theirs = self.rank[at]
        out_of_place = np.where(theirs < 0, RANKS, np.abs(theirs - np.arange(len(mine))[:, None])).sum(axis=0)
        return 1.0 - out_of_place / (RANKS * len(mine)), int(count.sum()).bit_length()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is."""
        found = self.scores(text)
        if found is None:
            return UNKNOWN, 0.0
        best = int(np.argmax(found[0]))
        return self.languages[best], float(found[0][best])


def labelled_sample(examples: DataFrame, per_language: int = 2000) -> DataFrame:
    """``doc_id, text, lang`` of about ``per_language`` documents of each language, chosen by a hash of their id.

    A language with fewer gives all; rows without text or language are left out. A sample of a sample is the same.
    """
    examples = examples.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = examples.groupBy("lang").agg(F.count("*").alias("of"))
    draw = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return examples.join(F.broadcast(sizes), "lang").where(draw * F.col("of") < per_language).select("doc_id", "text", "lang")


def learn_profiles(examples: DataFrame, per_language: int = 2000) -> Profiles:
    """Profiles from a sample of ``examples(doc_id, text, lang)``.

    N-grams are summed on the executors, and the driver gets the ranked ones.
    """
    sample = labelled_sample(examples, per_language).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(gram_counts(text))
            for lang, parts in found.items():
                gram, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in parts]), len(gram)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                                                 ["lang", "gram", "n"])

    sums = sample.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = sums.withColumn("place", place).where(F.col("place") <= RANKS).orderBy("lang", "place").collect()
    grams: dict[str, list[int]] = {}
    for r in rows:
        grams.setdefault(r.lang, []).append(r.gram)
    return Profiles({lang: np.array(g, np.uint64) for lang, g in grams.items()})


def learn_limits(examples: DataFrame, per_language: int = 2000) -> dict[str, np.ndarray]:
    """For each language the score that a text of each class of length must reach to pass as written in it.

    Scores depend on the script and on the length: a language of many letters shares few n-grams with its own
    profile, above all in short texts. So half of the labelled texts are scored by what the other half teaches,
    whole and cut in half again and again, and the limit is half of what 99 in 100 of them reach. Texts longer
    than all labelled ones need what the longest need. A language with too few texts to score has the lowest
    limits of the others.
    """
    sample = labelled_sample(examples, per_language)
    part = F.pmod(F.xxhash64("text"), F.lit(2))
    profiles = learn_profiles(sample.where(part == 0), per_language)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                while lang in profiles.languages and (found := profiles.scores(text)):
                    rows.append((lang, found[1], float(found[0][profiles.languages.index(lang)])))
                    text = text[:len(text) // 2]
            yield pa.RecordBatch.from_pylist([dict(zip(["lang", "length", "score"], row)) for row in rows], pa.schema(
                [("lang", pa.string()), ("length", pa.int32()), ("score", pa.float64())]))

    found = (sample.where(part == 1).select("lang", "text").mapInArrow(scored, "lang string, length int, score double")
             .groupBy("lang", "length").agg(F.percentile_approx("score", 0.01).alias("low")).orderBy("lang", "length").collect())
    limits: dict[str, np.ndarray] = {}
    for r in found:
        limits.setdefault(r.lang, np.zeros(LENGTHS))[r.length:] = r.low / 2
    lowest = np.min([*limits.values()], axis=0) if limits else np.zeros(LENGTHS)
    return {r.lang: limits.get(r.lang, lowest) for r in sample.select("lang").distinct().collect()}


def _predictions(profiles: Profiles) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            found = [profiles.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from the whole of its text.

    The prediction is ``und`` with score 0 for a text that is null or has no letter.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_predictions(profiles), f"doc_id {id_type}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: Profiles, limits: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` without texts that have no letters or reach the limit of no learned language."""
    text = docs.columns.index("text")
    least = np.array([limits[lang] for lang in profiles.languages])

    def passes(text: str | None) -> bool:
        found = profiles.scores(text)
        return found is not None and bool((found[0] >= least[:, found[1]]).any())

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([passes(t.as_py()) for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, learn_profiles(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
