"""Threshold checks with tiered alerts (the health check).

Each check returns ``check_name, level, entity_id, period_start, value,
threshold, breached`` for every entity it measures, healthy ones included.
Comparisons are strict and use unrounded values. Windows are half-open date
ranges on the bare ``task_date`` column, so they reach the Parquet scan as
pushed filters and a partitioned log is pruned to a week or two.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.functions.facts import FINAL_TASK, SHIFT_MINUTES
from lineops.operators.dims import log_with_department
from lineops.operators.reports import as_date, filter_period, latest_monday, prior_business_day

CHECK_COLUMNS = ["check_name", "level", "entity_id", "period_start", "value", "threshold", "breached"]

# Tier cut-offs on the relative gap past the threshold (positive when breached).
CRITICAL_GAP = 0.15
WARNING_GAP = -0.02


def _check(df: DataFrame, name: str, level: str, entity: Column, period: Column, value: Column,
           threshold: float, breached_below: bool) -> DataFrame:
    v = value.cast("double")
    t = F.lit(float(threshold))
    return df.select(
        F.lit(name).alias("check_name"), F.lit(level).alias("level"), entity.cast("string").alias("entity_id"),
        period.cast("date").alias("period_start"), v.alias("value"), t.alias("threshold"),
        (v < t if breached_below else v > t).alias("breached"),
    )


def _trailing(log: DataFrame, as_of, days: int = 7) -> tuple[DataFrame, dt.date]:
    d = as_date(as_of)
    start = d - dt.timedelta(days=days)
    return filter_period(log, start, d), start


def check_task_on_time(log: DataFrame, task_type: DataFrame, as_of, min_pct: float = 90.0) -> DataFrame:
    """Task on-time percent over the trailing seven days against ``min_pct``."""
    rows, start = _trailing(log, as_of)
    per_task = rows.join(task_type.select("task_id"), "task_id", "left_semi").groupBy("task_id").agg(
        facts.on_time_count().alias("on"), F.count(F.lit(1)).alias("n")
    )
    return _check(per_task, "task_on_time", "task", F.col("task_id"), F.lit(start),
                  facts.unrounded_percent("on", "n"), min_pct, True)


def check_task_duration(log: DataFrame, baselines: DataFrame, as_of, max_ratio: float = 1.2) -> DataFrame:
    """Mean duration over the trailing seven days divided by the baseline, against ``max_ratio``."""
    rows, start = _trailing(log.where(F.col("actual_end_time").isNotNull()), as_of)
    per_task = rows.groupBy("task_id").agg(F.avg(facts.duration_sec() / F.lit(60.0)).alias("avg_min")).join(
        baselines.select("task_id", "baseline_min"), "task_id", "inner"
    )
    return _check(per_task, "task_duration", "task", F.col("task_id"), F.lit(start),
                  F.try_divide(F.col("avg_min"), F.col("baseline_min").cast("double")), max_ratio, False)


def check_utilization(log: DataFrame, as_of, shift_min: int = SHIFT_MINUTES, min_ratio: float = 0.6) -> DataFrame:
    """Each employee's active minutes on the prior business day over the shift, against ``min_ratio``.

    The prior business day is a scalar subquery (the latest logged date before
    ``as_of``); only employees with rows that day are measured.
    """
    d = prior_business_day(log, as_of)
    ok = F.col("actual_end_time").isNotNull() & (F.col("actual_end_time") >= F.col("start_time"))
    day = log.where(F.col("task_date") == d).select("task_date", "employee_id", "start_time", "actual_end_time")
    per_emp = day.groupBy("employee_id", "task_date").agg(
        F.coalesce(F.sum(F.when(ok, (F.col("actual_end_time") - F.col("start_time")).cast("long"))), F.lit(0)).alias("_sec")
    )
    return _check(per_emp, "utilization", "employee", F.col("employee_id"), F.col("task_date"),
                  F.col("_sec") / F.lit(60.0 * shift_min), min_ratio, True)


def check_department_drop(log: DataFrame, employee: DataFrame, department: DataFrame, as_of,
                          max_drop: float = 0.15) -> DataFrame:
    """Rows in the last full week over rows in the week before, per department, against ``1 - max_drop``."""
    m = latest_monday(as_of)
    w1, w0 = m - dt.timedelta(days=7), m - dt.timedelta(days=14)
    last = F.col("task_date") >= F.lit(w1)
    per_employee = filter_period(log, w0, m).groupBy("employee_id").agg(
        facts.count_if(last).alias("last"), facts.count_if(~last).alias("prior"))
    counts = log_with_department(per_employee, employee, department).groupBy("dept_id").agg(
        F.sum("last").alias("last"), F.sum("prior").alias("prior")
    ).where(F.col("prior") > 0)
    return _check(counts, "department_drop", "department", F.col("dept_id"), F.lit(w1),
                  F.col("last") / F.col("prior"), round(1.0 - max_drop, 12), True)


def check_daily_output(log: DataFrame, as_of, target: float = 25, final_task: str = FINAL_TASK) -> DataFrame:
    """Completed bikes on each logged day of the trailing seven days against ``target``; 0 when none."""
    rows, _ = _trailing(log, as_of)
    per_day = rows.groupBy("task_date").agg(
        F.count_distinct(F.when(F.col("task_id") == final_task, F.col("bike_unit_id"))).alias("bikes")
    )
    return _check(per_day, "daily_output", "production", F.lit(None), F.col("task_date"), F.col("bikes"), target, True)


def classify_tier(checks: DataFrame) -> DataFrame:
    """Add ``tier``: CRITICAL when the relative gap past the threshold is at least 0.15,
    WARNING when it is above -0.02, else HEALTHY. Rows with a NULL value are left out."""
    above = F.col("check_name") == "task_duration"
    gap = F.when(above, (F.col("value") - F.col("threshold")) / F.col("threshold")).otherwise(
        (F.col("threshold") - F.col("value")) / F.col("threshold")
    )
    tier = F.when(gap >= CRITICAL_GAP, "CRITICAL").when(gap > WARNING_GAP, "WARNING").otherwise("HEALTHY")
    return checks.where(F.col("value").isNotNull()).withColumn("tier", tier)


def tier_order() -> Column:
    """Sort key putting CRITICAL first, then WARNING, then HEALTHY."""
    return F.when(F.col("tier") == "CRITICAL", 0).when(F.col("tier") == "WARNING", 1).otherwise(2)


def health_report(log: DataFrame, task_type: DataFrame, baselines: DataFrame, employee: DataFrame,
                  department: DataFrame, as_of) -> DataFrame:
    """All five checks in one table, tiered and ordered CRITICAL, WARNING, HEALTHY.

    The five checks are branches of one union, planned and run as one job.
    """
    parts = [
        check_task_on_time(log, task_type, as_of),
        check_task_duration(log, baselines, as_of),
        check_utilization(log, as_of),
        check_department_drop(log, employee, department, as_of),
        check_daily_output(log, as_of),
    ]
    return classify_tier(reduce(DataFrame.unionByName, parts)).orderBy(
        tier_order(), "check_name", F.col("entity_id").asc_nulls_first(), "period_start"
    )


def flag_outliers(df: DataFrame, value: str, keys: list[str] = (), baseline: str | None = None,
                  z_limit: float = 3.0) -> DataFrame:
    """Percent gap to a baseline column (or to the mean over ``keys``), z-score and extreme flags.
    The gap to a baseline of zero is NULL.

    Use on aggregated rows: the window spans each ``keys`` group.
    """
    w = Window.partitionBy(*keys)
    mean = F.avg(value).over(w)
    base = F.col(baseline) if baseline else mean
    sd = F.stddev_samp(value).over(w)
    z = F.when(sd != 0, (F.col(value) - mean) / sd)
    return df.select(
        "*",
        F.try_divide(F.lit(100.0) * (F.col(value) - base), base).alias("pct_gap"),
        z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("is_outlier"),
        (F.col(value) == F.max(value).over(w)).alias("is_max"),
        (F.col(value) == F.min(value).over(w)).alias("is_min"),
    )
