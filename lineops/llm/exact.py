"""Exact duplicates by progressive refinement: length, then a hash of the first characters, then the full digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.llm.columns import BLANKS, settled, text_or_empty

HEAD_CHARS = 64


def duplicate_groups(docs: DataFrame, digest_all: bool = False, slots: int = 1 << 18) -> DataFrame:
    """One row per document with the copy that stays of its group.

    Texts are equal when they are identical after every ASCII blank is deleted; a null text counts as
    empty. Of equal texts the longest original stays, then the smallest ``doc_id``. Rows that repeat a
    ``doc_id`` with the same text get the same verdict, since the id names the document.

    The refinement: documents are counted by length, those that share one by length and head hash, and
    only those that still have company get a digest of the whole text. What the second reading needs to
    know of the first is which of ``slots`` hash slots are shared, a table of at most ``slots`` rows that
    is therefore safe to broadcast; the texts themselves are never shuffled. A slot shared by chance costs
    one digest and changes nothing. ``digest_all`` also returns the digest of documents without company.

    Columns: ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    text = text_or_empty()
    bare = F.regexp_replace(text, BLANKS, "")
    slot = F.pmod(F.xxhash64("bare_length", "head"), F.lit(slots))
    keyed = docs.select(
        "doc_id", F.length(text).alias("chars"), bare.alias("bare"), F.length(bare).alias("bare_length"),
        F.xxhash64(F.substring(bare, 1, HEAD_CHARS)).alias("head"))

    by_head = keyed.groupBy("bare_length", "head").agg(F.count("*").alias("n"))
    by_length = by_head.groupBy("bare_length").agg(F.sum("n").alias("same_length"))
    shared = (by_head.join(by_length.where("same_length > 1"), "bare_length", "left_semi").where("n > 1")
              .select(slot.alias("slot")).distinct().withColumn("shared", F.lit(True)))

    wanted = F.lit(True) if digest_all else F.col("shared").isNotNull()
    digests = settled(
        keyed.withColumn("slot", slot).join(F.broadcast(shared), "slot", "left")
        .select("doc_id", "chars", "shared", F.when(wanted, F.sha2("bare", 256)).alias("text_sha256")))

    # Texts without company have their answer already; only the others are brought together by digest.
    alone, others = digests.where("shared IS NULL"), digests.where("shared")
    best = (others.groupBy("text_sha256").agg(F.count("*").alias("group_size"), F.min(F.struct(-F.col("chars"), "doc_id")).alias("best"))
            .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id")))
    return (alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
            .unionByName(others.join(best, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and the digest of its text."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), digest_all=True)
