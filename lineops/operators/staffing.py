"""Planned and actual work of employees, and how fast they work compared with everyone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.operators.dims import employee_departments, log_with_department
from lineops.operators.forecast import latest_forecast_run
from lineops.operators.monitor import check_task_on_time
from lineops.operators.reports import as_date, filter_period


def planned_days(roster: DataFrame) -> DataFrame:
    """``employee_id, work_date, planned_min`` of everyone scheduled; of repeated shifts on a date the longest counts."""
    return roster.where(F.col("planned_min") > 0).groupBy("employee_id", F.col("shift_date").alias("work_date")).agg(
        F.max("planned_min").cast("long").alias("planned_min"))


def employee_days(roster: DataFrame, log: DataFrame) -> DataFrame:
    """``employee_id, work_date, planned_min, active`` for every employee and date that was planned or worked.

    ``planned_min`` is null for unplanned work. Both tables are reduced to one row per employee and date first, so
    the shared account's many log rows are combined before they are shuffled.
    """
    planned = planned_days(roster)
    worked = log.select("employee_id", F.col("task_date").alias("work_date")).distinct().withColumn("active", F.lit(True))
    return planned.unionByName(worked, allowMissingColumns=True).groupBy("employee_id", "work_date").agg(
        F.max("planned_min").alias("planned_min"), F.coalesce(F.max("active"), F.lit(False)).alias("active"))


def shift_coverage(days: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Planned against worked employees of ``employee_days`` per department and date.

    ``worked`` and ``idle`` split the scheduled employees; ``unscheduled`` ones worked without a plan.
    """
    count = lambda condition: F.count(F.when(condition, 1))
    scheduled, active = F.col("planned_min").isNotNull(), F.col("active")
    return days.join(employee_departments(employee, department), "employee_id").groupBy("dept_id", "work_date").agg(
        count(scheduled).alias("scheduled"), count(scheduled & active).alias("worked"), count(scheduled & ~active).alias("idle"),
        count(~scheduled).alias("unscheduled"), F.coalesce(F.sum("planned_min"), F.lit(0)).alias("planned_min"))


def idle_days(days: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Employees of a known department who were planned for a date and logged nothing."""
    staff = employee_departments(employee, department)
    return days.where(F.col("planned_min").isNotNull() & ~F.col("active")).join(staff, "employee_id", "left_semi").select(
        "employee_id", "work_date", "planned_min")


def fair_employee_speed(repaired: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Employees of each department ranked by their minutes over what everyone needed for the same tasks that month.

    Rows of ``repair_task_log`` are summed per employee, task and month first. The means and the employees' sums both
    come from these sums.
    """
    minutes = (F.unix_seconds("ended_at") - F.unix_seconds("started_at"))
    parts = repaired.where(F.col("ended_at").isNotNull()).groupBy(
        "employee_id", "task_id", F.date_trunc("month", "started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(minutes).alias("sec"))
    usual = parts.groupBy("task_id", "month").agg((F.sum("sec") / F.sum("n")).alias("usual"))
    per_employee = parts.join(usual, ["task_id", "month"]).groupBy("employee_id").agg(
        F.sum("n").alias("tasks"), (F.sum("sec") / F.lit(60.0)).alias("actual_min"),
        (F.sum(F.col("n") * F.col("usual")) / F.lit(60.0)).alias("expected_min"))
    ratio = per_employee.withColumn("ratio", F.try_divide("actual_min", "expected_min"))
    fastest = Window.partitionBy("dept_id").orderBy(F.round("ratio", 9).asc_nulls_last(), "employee_id")
    return ratio.join(employee_departments(employee, department), "employee_id").select(
        "dept_id", "employee_id", "tasks", "actual_min", "expected_min", "ratio", F.row_number().over(fastest).alias("speed_rank"))


def staffing_plan(runs: DataFrame, repaired: DataFrame, roster: DataFrame, employee: DataFrame,
                  department: DataFrame) -> DataFrame:
    """Minutes of work forecast per department and date against the minutes planned, to see where staff will be short.

    The newest throughput forecast is turned into minutes by the department's mean time per task. A department is short
    when the upper bound needs more than is planned; dates that the roster does not cover yet have no plan.
    """
    expected = latest_forecast_run(runs).where("forecast_name = 'dept_throughput'").select(
        F.col("series_id").alias("dept_id"), F.col("ts").alias("work_date"), "forecast", "upper_bound",
    ).join(department.select("dept_id"), "dept_id", "left_semi").groupBy("dept_id", "work_date").agg(
        F.max("forecast").alias("forecast"), F.max("upper_bound").alias("upper_bound"))
    seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    per_employee = repaired.where(F.col("ended_at").isNotNull()).groupBy("employee_id").agg(
        F.sum(seconds).alias("sec"), F.count(F.lit(1)).alias("tasks"))
    pace = log_with_department(per_employee, employee, department).groupBy("dept_id").agg(
        (F.sum("sec") / F.lit(60.0) / F.sum("tasks")).alias("min_per_task"))
    planned = log_with_department(planned_days(roster), employee, department).groupBy("dept_id", "work_date").agg(
        F.sum("planned_min").alias("planned"))
    covered = roster.select(F.col("shift_date").alias("work_date"), F.lit(0).cast("long").alias("nobody")).distinct()
    return (
        expected.join(pace, "dept_id", "left").join(planned, ["dept_id", "work_date"], "left").join(covered, "work_date", "left")
        .select("dept_id", "work_date", "min_per_task", (F.col("forecast") * F.col("min_per_task")).alias("needed_min"),
                (F.col("upper_bound") * F.col("min_per_task")).alias("needed_high_min"),
                F.coalesce("planned", "nobody").alias("planned_min"))
        .withColumn("short", F.col("needed_high_min") > F.col("planned_min"))
    )


def peer_pairings(log: DataFrame, task_type: DataFrame, roster: DataFrame, as_of=None, min_pct: float = 90.0) -> DataFrame:
    """For each task in alert for lateness, who of the next shift could work beside a more punctual colleague.

    Employees below ``min_pct`` on the task in the seven days before ``as_of`` seek a peer, the lowest rate first, and
    get the others in order of their rate; those left over have no peer. ``as_of`` is the last planned date unless given.
    """
    planned = planned_days(roster).select("employee_id", "work_date")
    if as_of is None:
        as_of = planned.agg(F.max("work_date")).first()[0] or dt.date(1970, 1, 1)
    as_of = as_date(as_of)
    next_shift = planned.where(F.col("work_date") >= F.lit(as_of)).agg(F.min("work_date")).scalar()
    staff = planned.where(F.col("work_date") == next_shift)
    alerts = check_task_on_time(log, task_type, as_of, min_pct).where("breached").select(F.col("entity_id").alias("task_id"))
    rates = (
        filter_period(log, as_of - dt.timedelta(days=7), as_of).groupBy("task_id", "employee_id")
        .agg(facts.unrounded_percent(facts.on_time_count(), F.count(F.lit(1))).alias("rate"))
        .join(alerts, "task_id", "left_semi").join(staff, "employee_id")
        .withColumn("seeks", F.col("rate") < F.lit(min_pct))
    )
    order = Window.partitionBy("task_id", "seeks").orderBy(F.when(F.col("seeks"), F.col("rate")).otherwise(-F.col("rate")), "employee_id")
    placed = rates.withColumn("place", F.row_number().over(order))
    peers = placed.where(~F.col("seeks")).select(
        "task_id", "place", F.col("employee_id").alias("peer_id"), F.col("rate").alias("peer_rate"))
    return placed.where("seeks").join(peers, ["task_id", "place"], "left").select(
        "task_id", F.col("work_date").alias("next_shift"), "employee_id", "rate", "peer_id", "peer_rate")
