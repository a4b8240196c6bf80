"""Reading and writing the warehouse tables as CSV files.

CSV drops are comma-delimited with one header row; ``NULL``, ``null`` and the
empty field mean NULL, fields may be double-quoted (a doubled quote inside is
one quote) and times of day are ``HH:MM:SS``. Files are read with Spark's CSV
reader as strings, so nothing is inferred, and then mapped and validated with
the same column rules as staged lines: a malformed value makes the row a
reject with a reason instead of a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.sources.stage import NULL_TOKENS, parse_date, time_seconds
from lineops.sources.tables import SCHEMAS

CORRUPT = "_corrupt_record"


def _null_tokens(c):
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Typed rows of a table from CSV files at ``path``, with ``ok`` and ``error`` per row.

    Date columns must be ``yyyy-MM-dd``; integer columns of the task log are
    times of day and become seconds since midnight. Rows with the wrong
    number of fields are rejected.
    """
    schema = SCHEMAS[table]
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                           + [T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(strings)
        .option("header", "true").option("quote", '"').option("escape", '"')
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", "\u0000").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    typed, checks = {}, [(F.col(CORRUPT).isNotNull(), "wrong number of fields")]
    for f in schema.fields:
        s = _null_tokens(F.col(f.name))
        if isinstance(f.dataType, T.DateType):
            v = parse_date(s)
            checks.append((s.isNotNull() & v.isNull(), f"bad {f.name}"))
        elif isinstance(f.dataType, T.IntegerType) and table == "task_log":
            v = time_seconds(s)
            checks.append((s.isNotNull() & v.isNull(), f"bad {f.name}"))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType)):
            v = s.try_cast(f.dataType)
            checks.append((s.isNotNull() & v.isNull(), f"bad {f.name}"))
        else:
            v = s
        typed[f.name] = v
    error = F.concat_ws("; ", F.array(*[F.when(bad, F.lit(msg)) for bad, msg in checks]))
    out = raw.select("file_name", *[typed[n].alias(n) for n in typed], F.when(error != "", error).alias("error"))
    ok = F.col("error").isNull()
    return out.select("file_name", ok.alias("ok"), "error", *[F.when(ok, F.col(n)).alias(n) for n in typed])


def hms(seconds) -> F.Column:
    """``HH:MM:SS`` text of a time of day in seconds."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def write_csv(df: DataFrame, path: str, table: str) -> None:
    """Write a table as CSV with a header, times as ``HH:MM:SS`` and NULL as ``NULL``."""
    schema = SCHEMAS[table]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType) and table == "task_log":
            c = F.when(c.isNotNull(), hms(c))
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(F.coalesce(c.cast("string"), F.lit("NULL")).alias(f.name))
    (df.select(*cols).write.mode("errorifexists").option("header", "true")
     .option("quote", '"').option("escape", '"').option("quoteAll", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
