"""From raw documents to token ids: language, exact and near duplicates, source mix, encoding.

Every stage takes ``(spark, docs, root)`` and works on all that the stage before kept. ``run`` writes each
result as Parquet to the session's shared folder and reads it back, so a lost executor costs one stage at
most. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.functions.keys import may_occur
from lineops.llm import bpe, exact, language, mixing, near
from lineops.llm.columns import is_held_out, settled, written
from lineops.session import work_dir


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc, key, text``: each row as a whole, with a key of its own that sorts by ``doc_id``, rows without one last.

    Ids can repeat or be null, so they do not tell rows apart, but a row's place in its Parquet file does.
    Documents that do not come from files are written first.
    """
    try:
        place = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs = written(docs)
        place = docs.metadataColumn("_metadata")
    row = F.xxhash64(place["file_path"], place["row_index"])
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["text"].alias("text"),
                       F.struct(docs["doc_id"].isNull().alias("unnamed"), docs["doc_id"].alias("doc_id"), row.alias("row")).alias("key"))


def _texts(keyed: DataFrame) -> DataFrame:
    """The texts of ``keyed`` with the key of their row as ``doc_id``."""
    return keyed.select(F.col("key").alias("doc_id"), "text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``keyed`` whose key is no ``doc_id`` of ``dropped``.

    Most documents stay where they lie: only those that may have a dropped key are joined with them, and shuffled.
    """
    gone = written(dropped.select("doc_id.doc_id", "doc_id.row"))
    close = may_occur([keyed["key"]["doc_id"], keyed["key"]["row"]], gone)
    some = keyed.where(close)
    same = (some["key"]["row"] == gone["row"]) & some["key"]["doc_id"].eqNullSafe(gone["doc_id"])
    return keyed.where(~close).unionByName(some.join(gone, same, "left_anti")).select("doc.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language that the labelled documents have; texts without letters go."""
    labelled = settled(language.labelled_sample(docs.where(~is_held_out())))
    return language.keep_identified(docs, language.learn_profiles(labelled), language.learn_limits(labelled))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of texts that are equal but for blanks."""
    keyed = _keyed(docs)
    return _without(keyed, exact.duplicate_groups(_texts(keyed)).where("NOT kept"))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id."""
    keyed = _keyed(docs)
    return _without(keyed, near.near_duplicates(_texts(keyed)).where("component_id != doc_id"))


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: never, once or twice."""
    plan = mixing.plan_mix(mixing.sized(docs), [5, 2, 1])
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", mixing.stand_in().alias("stand_in"), "source")
    times = F.col("mix.times").cast("int")
    return mixing.take(whole, plan).select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of each document, ids as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.vocabulary_file()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on ``<root>/documents.parquet``."""
    docs, folder = spark.read.parquet(f"{root}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
