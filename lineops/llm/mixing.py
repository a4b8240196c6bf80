"""Mixing sources to target weights with hash thresholds instead of sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lineops.llm.columns import WORDS, settled, text_or_empty

DIGIT_BITS = 12
LEVELS = 4


def source_targets(totals: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """Each source's target, from ``totals(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights``, repeating, and share ``share`` times all
    sizes. A target stops at ``most`` times its source's size; what is above is shared again by weight
    until none is above. That ends where every open source gets the same amount per unit of weight, so the
    capped sources are those with the least room per weight, found with running sums.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    room = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int")))
    room = room.withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_room = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    room = room.withColumn("per_weight", left / open_weight)
    # The first source that its share leaves room in fixes the amount per weight of all after it.
    fits = F.col("per_weight") * F.col("weight") <= F.col("most")
    level = F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), "per_weight"))).over(everything)["per_weight"]
    return room.select("source", "source_size",
                       F.least("most", F.coalesce(level * F.col("weight"), F.col("most"))).alias("target"))


def stand_in() -> Column:
    """What tells documents without a ``doc_id`` apart: a hash of the text; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def ticket(seed: int) -> Column:
    """A document's place between 0 and 2**48 - 1, from its id alone, or from its ``stand_in`` if it has none."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "stand_in"), 64 - DIGIT_BITS * LEVELS)


def plan_mix(docs: DataFrame, weights: list[int], share: float = 1.5, most: int = 2, seed: int = 11) -> DataFrame:
    """What the mix takes of each source of ``docs(doc_id, stand_in, source, size)``: all ``whole`` times, and those below ``cut`` once more.

    A target of 1.3 times its source takes every document once and three tenths of them twice. Which ones
    is set by a threshold on a hash of ``doc_id``. To find it, sizes are summed by source and hash bucket;
    the bucket in which the running sum passes the budget is split into finer buckets, level by level,
    until it holds one hash value. That one is taken if this brings the sum nearer to the target. Only
    sums are shuffled, and nothing is sorted but at most 4096 of them per source. Sources without words
    get target 0 and their documents are taken as often as whole copies fit: never.

    Give a ``docs`` that is cheap to read again (see ``settled``). One row per source:
    ``source, source_size, target, whole, cut``.
    """
    docs = docs.select("source", "size", ticket(seed).alias("ticket"))
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = settled(source_targets(totals, weights, share, most).withColumn("whole", whole))

    cells = targets.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("cell"),
                           (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    for level in range(1, LEVELS + 1):
        rest = DIGIT_BITS * (LEVELS - level)
        inside = F.shiftright("ticket", rest + DIGIT_BITS) == F.col("cell")
        sums = (docs.join(cells, F.col("source").eqNullSafe(F.col("of")) & inside)
                .groupBy("of", "budget", F.shiftright("ticket", rest).alias("next")).agg(F.sum("size").alias("n")))
        upto = F.sum("n").over(W.partitionBy("of").orderBy("next"))
        cells = settled(
            sums.withColumn("upto", upto).where(F.col("upto") > F.col("budget"))
            .groupBy("of").agg(F.min(F.struct("next", "n", (F.col("budget") - F.col("upto") + F.col("n")).alias("budget"))).alias("b"))
            .select("of", F.col("b.next").alias("cell"), F.col("b.budget").alias("budget"), F.col("b.n").alias("n")))
    cuts = cells.select("of", (F.col("cell") + (F.col("n") < 2 * F.col("budget")).cast("long")).alias("cut"))

    return settled(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                   .select("source", "source_size", "target", "whole", "cut"))


def take(docs: DataFrame, plan: DataFrame, seed: int = 11) -> DataFrame:
    """``docs`` with a struct ``mix`` of its source's ``source_size`` and ``target`` and how many ``times`` the row is taken.

    ``docs`` has ``doc_id``, ``stand_in`` and ``source``. The plan has one row per source, so documents are not shuffled.
    """
    times = F.col("mix.whole") + F.coalesce((ticket(seed) < F.col("mix.cut")).cast("long"), F.lit(0))
    plan = plan.select(F.struct("source", "source_size", "target", "whole", "cut").alias("mix"))
    return (docs.join(plan, docs["source"].eqNullSafe(F.col("mix.source")))
            .withColumn("mix", F.struct("mix.source_size", "mix.target", times.cast("long").alias("times"))))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, stand_in, source, size`` of documents, the size being the number of words; a null text has none."""
    return settled(docs.select("doc_id", stand_in().alias("stand_in"), "source", F.regexp_count(text_or_empty(), F.lit(WORDS)).cast("long").alias("size")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The words that a mix of weights 5, 2, 1 takes from each document."""
    docs = sized(spark.read.parquet(f"{root}/documents.parquet"))
    return take(docs, plan_mix(docs, [5, 2, 1])).select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.times") * F.col("size")).alias("taken"))
