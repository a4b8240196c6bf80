"""The four input series of the forecasts, as long-format DataFrames.

Days without rows are absent, not zero. Each series is one aggregation over
the task log, so Spark does a partial aggregate before the shuffle and the
shuffled data is one row per key and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.operators.dims import log_with_department


def v_daily_bike_output(log: DataFrame, final_task: str = facts.FINAL_TASK) -> DataFrame:
    """``ds, y``: distinct bikes with a row at the final step, per date.

    The distinct count is computed as a two-level aggregate on ``(date, bike)``
    then ``date``, so a single busy date is spread over many tasks.
    """
    return (
        log.where(F.col("task_id") == final_task)
        .select(F.col("task_date").alias("ds"), "bike_unit_id")
        .groupBy("ds")
        .agg(F.count_distinct("bike_unit_id").alias("y"))
    )


def v_weekly_on_time_rate(log: DataFrame) -> DataFrame:
    """``ds, y``: percent of rows finished on time per Monday-based week, 2 decimals, 0 when none is."""
    return (
        log.groupBy(facts.week_start().alias("ds"))
        .agg(facts.on_time_count().alias("on"), F.count(F.lit(1)).alias("n"))
        .select("ds", facts.rounded_percent("on", "n").alias("y"))
    )


def v_task_duration_daily(log: DataFrame) -> DataFrame:
    """``ds, series_id, y``: mean duration in minutes per date and task, 2 decimals; NULL if no row ended."""
    return (
        log.groupBy(F.col("task_date").alias("ds"), F.col("task_id").alias("series_id"))
        .agg(F.sum(facts.duration_sec().cast("long")).alias("s"), F.count("actual_end_time").alias("c"))
        .select("ds", "series_id", facts.rounded_ratio(F.col("s"), F.col("c") * 60).alias("y"))
    )


def v_dept_daily_throughput(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """``ds, series_id, y``: log rows per date and department of the employee."""
    per_employee = log.groupBy("task_date", "employee_id").agg(F.count(F.lit(1)).alias("y"))
    return (
        log_with_department(per_employee, employee, department)
        .groupBy(F.col("task_date").alias("ds"), F.col("dept_id").alias("series_id"))
        .agg(F.sum("y").alias("y"))
    )


def ordered_series(df: DataFrame, forecast: bool = False) -> DataFrame:
    """Output order: input series by date then series, forecasts by series then date. Apply last."""
    has_series = "series_id" in df.columns
    date_col = "ts" if "ts" in df.columns else "ds"
    keys = (["series_id", date_col] if forecast else [date_col, "series_id"]) if has_series else [date_col]
    return df.orderBy(*keys)
