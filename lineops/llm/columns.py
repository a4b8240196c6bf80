"""Column expressions and table steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineops.session import checkpoint_root, work_dir

#: The six ASCII blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from: CRC-32 of the id leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder, so later steps and retries reread it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: settled, and of a size that Spark knows when it plans joins."""
    folder = work_dir(df.sparkSession, "tables")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
