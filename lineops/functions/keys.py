"""Tells rows whose key occurs in another table from the rest without moving the rest.

A join with more keys than Spark sends to every task shuffles all rows, also the many that match nothing. A table
of bits, one set for each key's hash, is small enough for every task; only rows that meet a set bit need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits for each key, by which about one row in so many that match nothing is joined all the same.
BITS = 32
#: Bits at most, 8 MB; with very many keys more rows are joined, and the result stays the same.
MOST = 1 << 26


def may_occur(key: list[Column], keys: DataFrame, most: int = MOST) -> Column:
    """True for every row whose ``key`` is a row of ``keys``, and for few others; both have the same types in the same order.

    ``keys`` is read twice, so it should be a stored or persisted table.
    """
    words = max(1, min(most, BITS * keys.count()) // 64)
    place = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(64 * words))
    slots = keys.select(place([keys[c] for c in keys.columns]).alias("slot"))
    marks = slots.groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))).alias("bits"))
    none = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    every = marks.unionByName(none).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = every.agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]).scalar()
    slot = place(key)
    return F.getbit(F.get(table, F.floor(slot / 64).cast("int")), (slot % 64).cast("int")) == 1


def close_rows(rows: DataFrame, keys: DataFrame, most: int = MOST) -> DataFrame:
    """The ``rows`` whose key is in ``keys``, which has the key's columns only, and few others.

    Rows must also match by the key's first column alone. It has fewer values than whole keys, so its
    table still leaves most rows out when there are too many keys for theirs.
    """
    first = keys.columns[0]
    return rows.where(may_occur([rows[c] for c in keys.columns], keys, most) & may_occur([rows[first]], keys.select(first), most))


def rows_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key is in ``keys``, which has the key's columns only."""
    return close_rows(rows, keys).join(keys, keys.columns, "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` whose key is not in ``keys``, which has the key's columns only; most of them stay where they lie."""
    close = may_occur([rows[c] for c in keys.columns], keys)
    return rows.where(~close).unionByName(rows.where(close).join(keys, keys.columns, "left_anti").select(*rows.columns))
