"""Parsing of raw CSV lines dropped on the stage.

The stage holds one row per text line: ``file_name, staged_at, line_no, line``.
A *copy* is one ``(file_name, staged_at)``: the same file can land twice. All
parsing is column expressions (regular-expression split, unquoting, typed
casts with explicit validity checks), so it runs inside whole-stage codegen on
the executors and a malformed value is reported with a reason instead of
silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.sources.tables import EMPLOYEE, TASK_LOG

TASK_LOG_PREFIX = "task_log/"
EMPLOYEE_PREFIX = "employee/"

# Stands for a comma between fields while a line is split; no valid field holds it.
_BETWEEN = "\0"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

# Field tokens that mean NULL.
NULL_TOKENS = ("NULL", "null", "")

COPY_KEY = ["file_name", "staged_at"]


def _unquote(f: Column) -> Column:
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(f)
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def raw_fields(line: Column) -> Column:
    """Array of the still-quoted fields of a CSV line (trailing CR removed), split on commas outside
    double quotes. A line whose last quote is not closed has no fields.

    Cut at every quote, the pieces lie outside and inside quotes by turns, wherever in a field a quote
    stands; a doubled quote leaves an empty piece between. The cost is linear for fields of any length.
    """
    pieces = F.split(F.regexp_replace(line, "\r$", ""), '"', -1)
    outside = F.transform(pieces, lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(_BETWEEN))).otherwise(piece))
    closed = F.size(pieces) % 2 == 1
    return F.when(closed, F.split(F.array_join(outside, '"'), _BETWEEN, -1)).otherwise(F.array().cast("array<string>"))


def field(raw: Column, i: int) -> Column:
    """Field ``i`` of a raw field array, unquoted, with NULL tokens mapped; NULL past the end."""
    return _unquote(F.get(raw, i))


def time_seconds(s: Column) -> Column:
    """Seconds since midnight of a valid ``HH:MM:SS``, else NULL."""
    ok = s.rlike(_TIME)
    h = F.substring(s, 1, 2).cast("int")
    m = F.substring(s, 4, 2).cast("int")
    sec = F.substring(s, 7, 2).cast("int")
    return F.when(ok, h * 3600 + m * 60 + sec)


def parse_date(s: Column) -> Column:
    """A valid ``yyyy-MM-dd`` as a date, else NULL."""
    return F.when(s.rlike(_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    msgs = F.array(*[F.when(bad, msg if isinstance(msg, Column) else F.lit(msg)) for bad, msg in checks])
    return F.concat_ws("; ", msgs)


TASK_LOG_FIELDS = [f.name for f in TASK_LOG.fields]
EMPLOYEE_FIELDS = [f.name for f in EMPLOYEE.fields]


def parse_task_log_lines(stage_lines: DataFrame) -> DataFrame:
    """Every data line of every task-log file copy as a typed row or a reject with its reason.

    Output: ``file_name, staged_at, line_no, ok, error`` and the seven typed
    task-log columns (all NULL on a reject). Fields, typed values and the
    error are computed in successive projections, so each is evaluated once
    per line although the checks refer to them several times.
    """
    rows = stage_lines.where(F.col("file_name").startswith(TASK_LOG_PREFIX) & (F.col("line_no") > 1))
    f = rows.select(*COPY_KEY, "line_no", raw_fields(F.col("line")).alias("_f"))
    f = f.select(*COPY_KEY, "line_no", F.size("_f").alias("_n"),
                 *[field(F.col("_f"), i).alias(f"_{name}") for i, name in enumerate(TASK_LOG_FIELDS)])
    times = ("start_time", "scheduled_end_time", "actual_end_time")
    typed = f.select(
        "*", parse_date(F.col("_task_date")).alias("task_date"),
        *[time_seconds(F.col(f"_{c}")).alias(c) for c in times],
        *[F.col(f"_{c}").alias(c) for c in ("task_id", "employee_id", "bike_unit_id")],
    )
    width_ok = F.col("_n") == 7
    checks = [(~width_ok, F.concat(F.lit("expected 7 fields, got "), F.col("_n").cast("string")))]
    checks += [(width_ok & F.col(f"_{c}").isNull(), F.lit(f"missing {c}"))
               for c in TASK_LOG_FIELDS if c != "actual_end_time"]
    checks.append((width_ok & F.col("_task_date").isNotNull() & F.col("task_date").isNull(), F.lit("bad task_date")))
    checks += [(width_ok & F.col(f"_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"bad {c}")) for c in times]
    error = _reasons(checks)
    parsed = typed.select(*COPY_KEY, "line_no", *TASK_LOG_FIELDS, F.when(error != "", error).alias("error"))
    ok = F.col("error").isNull()
    return parsed.select(
        *COPY_KEY, "line_no", ok.alias("ok"), "error",
        *[F.when(ok, F.col(c)).alias(c) for c in TASK_LOG_FIELDS],
    )


def parse_employee_lines(stage_lines: DataFrame) -> DataFrame:
    """Every data line of every employee file copy as a typed employee row or a reject with its reason."""
    rows = stage_lines.where(F.col("file_name").startswith(EMPLOYEE_PREFIX) & (F.col("line_no") > 1))
    f = rows.select(*COPY_KEY, "line_no", raw_fields(F.col("line")).alias("_f"))
    f = f.select(*COPY_KEY, "line_no", F.size("_f").alias("_n"),
                 *[field(F.col("_f"), i).alias(f"_{name}") for i, name in enumerate(EMPLOYEE_FIELDS)])
    typed = f.select("*", *[(parse_date(F.col("_birthday")) if c == "birthday" else F.col(f"_{c}")).alias(c)
                            for c in EMPLOYEE_FIELDS])
    width_ok = F.col("_n") == 7
    checks = [(~width_ok, F.concat(F.lit("expected 7 fields, got "), F.col("_n").cast("string")))]
    checks += [(width_ok & F.col(f"_{c}").isNull(), F.lit(f"missing {c}"))
               for c in ("employee_id", "first_name", "last_name", "email")]
    checks.append((width_ok & F.col("_birthday").isNotNull() & F.col("birthday").isNull(), F.lit("bad birthday")))
    error = _reasons(checks)
    parsed = typed.select(*COPY_KEY, "line_no", *EMPLOYEE_FIELDS, F.when(error != "", error).alias("error"))
    ok = F.col("error").isNull()
    return parsed.select(
        *COPY_KEY, "line_no", ok.alias("ok"), "error",
        *[F.when(ok, F.col(c)).alias(c) for c in EMPLOYEE_FIELDS],
    )


def file_copies(stage_lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """One row per file copy with a content fingerprint, load order and whether it repeats an earlier copy.

    The fingerprint is the line count plus order-independent sums of two
    64-bit hashes of ``(line_no, line)``, split into 32-bit halves so the sums
    cannot overflow. It is a map-side combinable aggregate, so a large file is
    never gathered into one task. ``skipped`` is true when an earlier copy (by
    ``staged_at``, then ``file_name``) has the same name and content.
    """
    rows = stage_lines if prefix is None else stage_lines.where(F.col("file_name").startswith(prefix))
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64("line", "line_no", F.lit("lineops"))
    lo = F.lit(0xFFFFFFFF)
    copies = rows.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.bitwiseAND(lo)).alias("_a"),
        F.sum(F.shiftrightunsigned(h1, 32)).alias("_b"),
        F.sum(h2.bitwiseAND(lo)).alias("_c"),
        F.sum(F.shiftrightunsigned(h2, 32)).alias("_d"),
    )
    fp = F.concat_ws(":", *[F.col(c).cast("string") for c in ("lines", "_a", "_b", "_c", "_d")])
    copies = copies.select(*COPY_KEY, "lines", fp.alias("fingerprint"))
    first = Window.partitionBy("file_name", "fingerprint").orderBy("staged_at")
    return copies.withColumn("skipped", F.row_number().over(first) > 1)


def stage_file_report(stage_lines: DataFrame) -> DataFrame:
    """Per file copy: data lines, parsed and rejected lines, late lines and whether the load skips it.

    A late line is an ok task-log line dated before the drop date in its
    folder name (``task_log/yyyy-MM-dd/...``).
    """
    copies = file_copies(stage_lines)
    data_lines = stage_lines.where(F.col("line_no") > 1).groupBy(*COPY_KEY).agg(F.count(F.lit(1)).alias("data_lines"))
    drop_date = F.try_to_date(F.regexp_extract("file_name", r"^task_log/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    tl = parse_task_log_lines(stage_lines).groupBy(*COPY_KEY).agg(
        F.count(F.when(F.col("ok"), 1)).alias("ok_lines"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected_lines"),
        F.count(F.when(F.col("ok") & (F.col("task_date") < drop_date), 1)).alias("late_lines"),
    )
    em = parse_employee_lines(stage_lines).groupBy(*COPY_KEY).agg(
        F.count(F.when(F.col("ok"), 1)).alias("ok_lines"),
        F.count(F.when(~F.col("ok"), 1)).alias("rejected_lines"),
        F.lit(0).cast("long").alias("late_lines"),
    )
    counts = tl.unionByName(em)
    return copies.join(data_lines, COPY_KEY, "left").join(counts, COPY_KEY, "left").select(
        *COPY_KEY,
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("ok_lines", F.lit(0)).cast("long").alias("ok_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        "skipped",
    )
