"""Data-quality audits of the four warehouse tables.

The declared rules (NOT NULL, maximum length, primary and unique keys, foreign
keys) are not enforced by the storage, so these jobs measure how the data
breaks them. Comparisons are exact: case and white space matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.functions import facts
from lineops.sources.tables import TASK_LOG, TASK_LOG_KEY

# Declared NOT NULL columns, per table.
NOT_NULL_RULES = {
    "department": ["dept_id", "description"],
    "employee": ["employee_id", "first_name", "last_name", "email"],
    "task_type": ["task_id", "description"],
    "task_log": ["task_date", "start_time", "scheduled_end_time", "task_id", "employee_id", "bike_unit_id"],
}

# Declared maximum lengths in characters, per table and column.
MAX_LENGTH_RULES = {
    "department": {"dept_id": 10, "description": 100},
    "employee": {
        "employee_id": 20, "first_name": 50, "last_name": 50, "email": 100, "gender": 10, "department_id": 10,
    },
    "task_type": {"task_id": 10, "description": 500, "precedence": 500},
    "task_log": {"task_id": 10, "employee_id": 20, "bike_unit_id": 20},
}

CHECK_COLUMNS_SCHEMA = "table_name string, column_name string, rule string, max_len int, violations bigint, table_rows bigint"


def _column_rules(table: str) -> list[tuple[str, str, int | None, Column]]:
    rules = [(c, "not_null", None, F.col(c).isNull()) for c in NOT_NULL_RULES.get(table, [])]
    rules += [(c, "max_length", n, F.char_length(F.col(c)) > n) for c, n in MAX_LENGTH_RULES.get(table, {}).items()]
    if table == "task_log":
        rules.append(("actual_end_time", "end_before_start", None,
                      F.col("actual_end_time").isNotNull() & (F.col("actual_end_time") < F.col("start_time"))))
    return rules


def check_table_columns(df: DataFrame, table: str) -> DataFrame:
    """Violation counts of one table's declared column rules, from a single scan of it."""
    rules = _column_rules(table)
    counts = df.agg(
        F.count(F.lit(1)).alias("table_rows"),
        *[facts.count_if(cond).alias(f"r{i}") for i, (_, _, _, cond) in enumerate(rules)],
    )
    per_rule = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.lit(n).cast("int").alias("max_len"), F.col(f"r{i}").alias("violations"))
        for i, (c, rule, n, _) in enumerate(rules)
    ])
    return counts.select(F.lit(table).alias("table_name"), F.inline(per_rule), "table_rows").select(
        "table_name", "column_name", "rule", "max_len", "violations", "table_rows"
    )


def check_columns(department: DataFrame, employee: DataFrame, task_type: DataFrame, task_log: DataFrame) -> DataFrame:
    """One row per declared rule of the four tables with its violation count, zero included."""
    parts = [
        check_table_columns(department, "department"),
        check_table_columns(employee, "employee"),
        check_table_columns(task_type, "task_type"),
        check_table_columns(task_log, "task_log"),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values held by two or more rows, with their row count.

    Only the key columns and a count cross the shuffle (after a map-side
    partial count), so finding the few repeated keys of a large table is cheap.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (
        df.where(not_null).groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def duplicate_keys(df: DataFrame, table: str, key: list[str], count_first: bool = False) -> DataFrame:
    """Key values held by two or more rows, with the number of distinct whole rows among them.

    ``distinct_rows`` of 1 means exact repeats only. NULL key values are skipped.
    With ``count_first`` (for the large log, where repeats are rare) whole rows
    are compared only for the repeated keys, found first from key counts and
    semi-joined back, so the table is not shuffled whole by key.
    """
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    value = F.col(key[0]) if len(key) == 1 else F.concat_ws("|", *[F.col(c) for c in key])
    if count_first:
        reps = repeated_keys(df, key)
        distinct_rows = (
            df.join(reps.select(*key), key, "left_semi")
            .groupBy(*key).agg(F.count_distinct(whole_row).alias("distinct_rows"))
        )
        counted = reps.join(distinct_rows, key, "inner")
    else:
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        counted = df.where(not_null).groupBy(*key).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole_row).alias("distinct_rows")
        ).where(F.col("row_count") > 1)
    return counted.select(
        F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
        value.alias("key_value"), "row_count", "distinct_rows",
    )


def check_keys(department: DataFrame, employee: DataFrame, task_type: DataFrame, task_log: DataFrame) -> DataFrame:
    """Primary and unique key values that occur in more than one row, for all declared keys."""
    parts = [
        duplicate_keys(department, "department", ["dept_id"]),
        duplicate_keys(employee, "employee", ["employee_id"]),
        duplicate_keys(employee, "employee", ["email"]),
        duplicate_keys(task_type, "task_type", ["task_id"]),
        duplicate_keys(task_log, "task_log", list(TASK_LOG_KEY), count_first=True),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null foreign key values of ``child.column`` with no exact parent key, with their row counts."""
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return (
        child.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        .join(keys, column, "left_anti")
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(column).alias("value"), "row_count")
    )


def check_references(department: DataFrame, employee: DataFrame, task_type: DataFrame, task_log: DataFrame) -> DataFrame:
    """Foreign key values without a parent row, for the three declared references."""
    parts = [
        orphan_references(employee, "employee", "department_id", department, "dept_id"),
        orphan_references(task_log, "task_log", "task_id", task_type, "task_id"),
        orphan_references(task_log, "task_log", "employee_id", employee, "employee_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


LOG_COLUMNS = [f.name for f in TASK_LOG.fields]


def conflicting_keys(log: DataFrame) -> DataFrame:
    """Task-log keys whose rows are not all identical.

    Repeated keys are found from key counts; only their rows are compared, by
    the smallest and largest whole row of each key.
    """
    key = list(TASK_LOG_KEY)
    whole = F.struct(*[F.col(c) for c in LOG_COLUMNS])
    rows = log.join(repeated_keys(log, key).select(*key), key, "left_semi")
    return (
        rows.groupBy(*key).agg(F.min(whole).alias("_lo"), F.max(whole).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(*key, F.lit(True).alias("_conflict"))
    )


def flag_task_log(log: DataFrame, task_type: DataFrame, employee: DataFrame) -> DataFrame:
    """Every log row with ``reasons``: the sorted codes of the rules it breaks (empty when fit).

    Codes: unknown_task, unknown_employee, end_before_start, too_long, conflicting_key.
    Each lookup side (known tasks, known employees, conflicting keys) is a
    small distinct set joined to the log, which Spark broadcasts when its
    measured size allows; the log itself is never sorted or windowed.
    """
    tasks = task_type.select(F.col("task_id"), F.lit(True).alias("_task_known")).where(F.col("task_id").isNotNull()).distinct()
    emps = employee.select(F.col("employee_id"), F.lit(True).alias("_emp_known")).where(F.col("employee_id").isNotNull()).distinct()
    flagged = (
        log.join(tasks, "task_id", "left")
        .join(emps, "employee_id", "left")
        .join(conflicting_keys(log), list(TASK_LOG_KEY), "left")
    )
    codes = [
        ("conflicting_key", F.col("_conflict")),
        ("end_before_start", F.col("actual_end_time").isNotNull() & (F.col("actual_end_time") < F.col("start_time"))),
        ("too_long", (F.char_length("task_id") > 10) | (F.char_length("employee_id") > 20) | (F.char_length("bike_unit_id") > 20)),
        ("unknown_employee", F.col("_emp_known").isNull()),
        ("unknown_task", F.col("_task_known").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in codes]),
        lambda x: x.isNotNull(),
    )
    return flagged.select(*LOG_COLUMNS, reasons.alias("reasons"))


def quarantine_task_log(log: DataFrame, task_type: DataFrame, employee: DataFrame) -> DataFrame:
    """Log rows unfit for metrics, each with its sorted reasons; repeats appear as often as they occur."""
    return flag_task_log(log, task_type, employee).where(F.size("reasons") > 0)


def clean_task_log(flagged: DataFrame) -> DataFrame:
    """The rows of a flagged log that break no rule, repeats kept."""
    return flagged.where(F.size("reasons") == 0).select(*LOG_COLUMNS)


def dedupe_task_log(log: DataFrame) -> DataFrame:
    """One row per exact ``(bike_unit_id, task_id)``.

    Among differing rows of a key the kept row has the greatest actual end
    (NULL lowest), then employee ID, scheduled end, start and date: the maximum
    of a struct in that order, a map-side combinable aggregate. Rows of keys
    that occur once pass through untouched; only the repeated keys, found from
    key counts, are aggregated, so the bulk of the log is not shuffled by key.
    """
    key = list(TASK_LOG_KEY)
    order = ["actual_end_time", "employee_id", "scheduled_end_time", "start_time", "task_date"]
    reps = repeated_keys(log, key).select(*key)
    single = log.join(reps, key, "left_anti").select(*LOG_COLUMNS)
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    merged = log.join(reps, key, "left_semi").groupBy(*key).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) if c in order else F.col(c) for c in LOG_COLUMNS]
    )
    return single.unionByName(merged)


QUARANTINE_SCHEMA = T.StructType(TASK_LOG.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
