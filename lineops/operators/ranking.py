"""Rankings, top-k, both ends of a ranking and period-over-period change.

All of these run on aggregated rows. A global top-k uses ``orderBy().limit(k)``,
which Spark plans as a per-partition top-k merged on one task (k rows per
partition), never a global sort; top-k per group uses ``row_number`` with a
filter, which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.operators.dims import log_with_department


def _order(metric: str, ascending: bool) -> Column:
    return F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()


def rank_by_metric(df: DataFrame, metric: str, ascending: bool = False, tie: str | None = None) -> DataFrame:
    """Full ranking with shared ranks for ties (1, 1, 3); NULLs last."""
    order = [_order(metric, ascending)] + ([F.col(tie)] if tie else [])
    return df.withColumn("rank", F.rank().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``rank`` 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_and_bottom(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """Both ends of a ranking: ``side`` 'best' (highest) and 'worst' (lowest), rank 1..k from the end inward."""
    best = top_k(df, [F.col(metric).desc_nulls_last(), F.col(key)], k).withColumn("side", F.lit("best"))
    worst = top_k(df, [F.col(metric).asc_nulls_last(), F.col(key)], k).withColumn("side", F.lit("worst"))
    return best.unionByName(worst)


def period_change(df: DataFrame, period: str, value: str, keys: list[str] = (), step: Column | None = None) -> DataFrame:
    """Previous period's value, difference and percent change; NULL when the preceding period is missing.

    ``step`` maps a period start to the next one (default: 7 days later). The
    previous value comes from an equi-join on the shifted period, so a gap in
    the series gives NULL instead of a value from further back.
    """
    shift = step if step is not None else F.date_add(F.col(period), 7)
    prev = df.select(*keys, shift.alias(period), F.col(value).alias(f"prev_{value}"))
    out = df.join(prev, [*keys, period], "left")
    p = F.col(f"prev_{value}")
    return out.withColumn("difference", F.col(value) - p).withColumn(
        "pct_change", F.when(p != 0, F.lit(100.0) * (F.col(value) - p) / p)
    )


def rank_tasks_by_duration(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Every task ranked by mean duration in minutes, longest first; tasks without finished rows share the last rank."""
    avg = (
        log.where(F.col("actual_end_time").isNotNull())
        .groupBy("task_id")
        .agg(F.avg(facts.duration_min()).alias("avg_duration_min"))
    )
    tasks = task_type.select("task_id", F.col("description").alias("task_name")).join(avg, "task_id", "left")
    return rank_by_metric(tasks, "avg_duration_min").select("task_id", "task_name", "avg_duration_min", "rank")


def _employee_rates(log: DataFrame) -> DataFrame:
    return log.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("tasks"), facts.on_time_count().alias("_on")
    ).withColumn("_rate", facts.unrounded_percent("_on", "tasks"))


def top_employees_on_time(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` employees with the highest unrounded on-time rate (ties: more rows, then ID)."""
    order = [F.col("_rate").desc_nulls_last(), F.col("tasks").desc(), F.col("employee_id")]
    return top_k(_employee_rates(log), order, k).select(
        "rank", "employee_id", "tasks", facts.rounded_percent("_on", "tasks").alias("on_time_pct")
    )


def slowest_employees_per_department(log: DataFrame, employee: DataFrame, department: DataFrame, k: int = 5) -> DataFrame:
    """In each department, the ``k`` employees with the longest mean duration (ties by ID)."""
    per_emp = log_with_department(
        log.where(F.col("actual_end_time").isNotNull()).groupBy("employee_id").agg(
            F.count(F.lit(1)).alias("finished"), F.avg(facts.duration_min()).alias("avg_duration_min")),
        employee, department,
    )
    order = [F.col("avg_duration_min").desc_nulls_last(), F.col("employee_id")]
    return top_k_per_group(per_emp, ["dept_id"], order, k).select(
        "dept_id", "rank", "employee_id", "finished", "avg_duration_min"
    )


def best_and_worst_tasks(log: DataFrame, task_type: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` known tasks with the highest and the ``k`` with the lowest unrounded on-time rate."""
    per_task = (
        log.join(task_type.select("task_id"), "task_id", "left_semi")
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("n"), facts.on_time_count().alias("on"))
        .withColumn("_rate", facts.unrounded_percent("on", "n"))
    )
    return top_and_bottom(per_task, "_rate", "task_id", k).select(
        "side", "rank", "task_id", facts.rounded_percent("on", "n").alias("on_time_pct")
    )
