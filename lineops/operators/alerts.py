"""Alerts over time and the rows behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.operators.dims import employee_departments, known_task_rows
from lineops.operators.monitor import check_daily_output, check_task_on_time
from lineops.operators.reports import as_date

TRAILING_DAYS = 7


def alert_episodes(log: DataFrame, task_type: DataFrame, baselines: DataFrame, min_pct: float = 90.0,
                   max_ratio: float = 1.2) -> DataFrame:
    """Every longest run of dates on which a task was in alert for lateness or for long duration.

    The two checks are evaluated for each calendar date from the day after the first logged one to the day after the
    last. The log is read once into counts per task and day; each day then counts for the seven dates whose trailing
    window holds it, so no window of log rows is ever built.
    """
    closed = F.col("actual_end_time").isNotNull()
    daily = log.groupBy("task_id", "task_date").agg(
        F.count(F.lit(1)).alias("n"), facts.on_time_count().alias("on"), facts.count_if(closed).alias("closed"),
        F.coalesce(F.sum(facts.duration_sec()), F.lit(0)).alias("sec"))
    last_checked = log.agg(F.date_add(F.max("task_date"), 1)).scalar()
    dates = F.transform(F.sequence(F.lit(1), F.lit(TRAILING_DAYS)), lambda k: F.date_add("task_date", k))
    trailing = daily.select("*", F.explode(dates).alias("as_of")).groupBy("task_id", "as_of").agg(
        *[F.sum(c).alias(c) for c in ("n", "on", "closed", "sec")])
    late = known_task_rows(trailing, task_type).select(
        "task_id", "as_of", F.lit("task_on_time").alias("check_name"), facts.unrounded_percent("on", "n").alias("value"),
        F.lit(-1).alias("worse"), F.lit(float(min_pct)).alias("threshold"))
    slow = trailing.where("closed > 0").join(baselines.select("task_id", "baseline_min"), "task_id").select(
        "task_id", "as_of", F.lit("task_duration").alias("check_name"),
        F.try_divide(F.col("sec") / F.lit(60.0) / F.col("closed"), F.col("baseline_min")).alias("value"),
        F.lit(1).alias("worse"), F.lit(float(max_ratio)).alias("threshold"))
    breached = late.unionByName(slow).where((F.col("value") - F.col("threshold")) * F.col("worse") > 0).where(
        F.col("as_of") <= last_checked)
    # Dates of one run keep their distance from their rank.
    rank = F.row_number().over(Window.partitionBy("check_name", "task_id").orderBy("as_of"))
    runs = breached.withColumn("run", F.date_sub("as_of", rank)).groupBy("check_name", "task_id", "run").agg(
        F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"), F.count(F.lit(1)).cast("int").alias("days"),
        (F.max(F.col("value") * F.col("worse")) * F.first("worse")).alias("worst_value"))
    return runs.select("check_name", "task_id", "first_as_of", "last_as_of", "days", "worst_value",
                       (F.col("last_as_of") == last_checked).alias("ongoing"))


def alert_evidence(log: DataFrame, task_type: DataFrame, employee: DataFrame, department: DataFrame, as_of) -> DataFrame:
    """The figures behind each breached on-time and daily-output alert.

    A late task is broken down by the employees who did it in the check's window. A day of low output lists the
    departments with fewer active employees than their mean over that week.
    """
    day = as_date(as_of)
    past = log.where(F.col("task_date") < F.lit(day))
    wanted = ["check_name", "entity_id", "period_start", F.col("value").alias("alert_value"), "threshold"]

    late = check_task_on_time(log, task_type, day).where("breached").select(*wanted)
    window = past.where(F.col("task_date") >= F.date_sub(F.lit(day), TRAILING_DAYS))
    by_employee = window.groupBy("task_id", "employee_id").agg(F.count(F.lit(1)).alias("n"), facts.on_time_count().alias("on"))
    people = late.join(by_employee, F.col("entity_id") == F.col("task_id")).select(
        *late.columns, F.lit("employee").alias("evidence_kind"), F.col("employee_id").alias("evidence_id"),
        facts.unrounded_percent("on", "n").alias("value"), F.col("alert_value").alias("expected"))

    low = check_daily_output(log, day).where("breached").select(*wanted)
    # The week of the first day in the window begins at most six days before it.
    weeks = past.where(F.col("task_date") >= F.date_sub(F.lit(day), TRAILING_DAYS + 6)).select("task_date", "employee_id").distinct()
    active = weeks.join(employee_departments(employee, department), "employee_id").groupBy("dept_id", "task_date").agg(
        F.count(F.lit(1)).alias("active"))
    usual = active.groupBy("dept_id", facts.week_start().alias("week")).agg(
        F.avg("active").alias("expected"), F.map_from_entries(F.collect_list(F.struct("task_date", "active"))).alias("by_day"))
    on_day = F.coalesce(F.try_element_at("by_day", F.col("period_start")), F.lit(0)).cast("double")
    short = low.join(usual, facts.week_start("period_start") == F.col("week")).select(
        *low.columns, F.lit("department").alias("evidence_kind"), F.col("dept_id").alias("evidence_id"),
        on_day.alias("value"), "expected").where(F.col("value") < F.col("expected"))
    return people.unionByName(short)
