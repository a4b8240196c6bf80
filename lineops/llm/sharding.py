"""A reproducible shuffle into equal shards: a Feistel permutation of global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from lineops.llm.columns import settled, text_or_empty

ROUNDS = 6
#: Each walk step lands inside the table with a chance above one half, so 128 steps leave no row outside.
WALK_STEPS = 128


def row_numbers(df: DataFrame, keys: list[str], rows_per_cell: int = 5000) -> tuple[DataFrame, int]:
    """``df`` with a global ``row_number`` from 0 that depends on the rows alone, and the number of rows.

    Rows are dealt to cells by a hash of ``keys`` and numbered inside a cell; a cell starts where the
    counts of the cells before it end. Rows equal in all keys are interchangeable.
    """
    total = df.count()
    cells = max(1, total // rows_per_cell)
    dealt = df.withColumn("cell", F.pmod(F.xxhash64(*keys), F.lit(cells)))
    starts = dealt.groupBy("cell").agg(F.count("*").alias("n")).select(
        "cell", (F.sum("n").over(W.orderBy("cell")) - F.col("n")).alias("start"))
    inside = F.row_number().over(W.partitionBy("cell").orderBy(*keys)) - 1
    return (dealt.withColumn("inside", inside).join(starts, "cell")
            .withColumn("row_number", F.col("start") + F.col("inside")).drop("cell", "inside", "start")), total


def permuted(row: Column, total: int, seed: int) -> Column:
    """The place of ``row`` in a seeded permutation of 0 .. total - 1.

    A Feistel network permutes the smallest power of two that holds ``total``: each round adds a hash of
    one half of the bits to the other half. A number that lands at ``total`` or beyond is permuted again
    until it falls inside (cycle walking), which keeps the mapping one to one.
    """
    bits = max(2, (total - 1).bit_length())
    low = bits // 2
    low_mask, high_mask = (1 << low) - 1, (1 << (bits - low)) - 1

    def one_round(x: Column, r: Column) -> Column:
        from_low = F.shiftleft(F.xxhash64(F.lit(seed), r, x.bitwiseAND(low_mask)).bitwiseAND(high_mask), low)
        from_high = F.xxhash64(F.lit(seed), r, F.shiftright(x, low)).bitwiseAND(low_mask)
        return x.bitwiseXOR(F.when(r % 2 == 0, from_low).otherwise(from_high))

    def step(x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x, one_round)

    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), step(row.cast("long")),
                       lambda x, _: F.when(x < total, x).otherwise(step(x)))


def shuffled_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 7) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: sizes differ by one row at most and slots count from 0 without gaps.

    Any row's place follows from its row number, the row count and the seed, so a reader can find row r
    of the shuffle without reading the others. Give slim rows: they are shuffled once by hash.
    """
    numbered, total = row_numbers(df, keys)
    place = permuted(F.col("row_number"), total, seed)
    return (numbered.withColumn("place", place)
            .withColumn("shard", (F.col("place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("place") / F.lit(shards)).cast("long")).drop("place", "row_number"))


def document_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """All documents dealt into ``shards`` shards of equal row counts. A null text weighs and hashes as empty.

    ``size`` is the UTF-8 length plus 16 bytes for the record's frame. ``grown_shard`` is null: with
    another shard count this shuffle moves most rows.
    """
    text = text_or_empty()
    slim = settled(spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32")))
    return shuffled_shards(slim, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
