"""Descriptive reports: output, schedule adherence, task, employee and department
performance, workforce, trends and daily summaries.

Every report is a DataFrame expression over the task log and its dimensions.
Rates, distinct counts and cycle times are not additive, so each is recomputed
from rows at its own grain, never averaged from a finer one. Windows run only
on already-aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.functions.facts import FINAL_TASK, FIRST_TASK, SHIFT_MINUTES
from lineops.operators.dims import employee_departments, known_task_rows, log_with_department
from lineops.operators.ranking import period_change
from lineops.operators.series import v_daily_bike_output


def _grain_periods(grains) -> Column:
    return F.array(*[F.struct(F.lit(g).alias("grain"), facts.period_start(g).alias("period_start")) for g in grains])


def output_by_period(log: DataFrame, grains=facts.GRAINS, final_task: str = FINAL_TASK) -> DataFrame:
    """Distinct bikes completed (a row at the final step) per period of each grain.

    Each final-step row is expanded once per grain and all grains are counted
    in one aggregation, so the log is scanned once.
    """
    return (
        log.where(F.col("task_id") == final_task)
        .select("bike_unit_id", F.inline(_grain_periods(grains)))
        .groupBy("grain", "period_start")
        .agg(F.count_distinct("bike_unit_id").alias("bikes"))
    )


def tasks_logged(log: DataFrame, grains=facts.GRAINS) -> DataFrame:
    """Log rows per period of each grain, repeats and dirty IDs included."""
    daily = log.groupBy("task_date").agg(F.count(F.lit(1)).alias("n"))
    return (
        daily.select("n", F.inline(_grain_periods(grains)))
        .groupBy("grain", "period_start")
        .agg(F.sum("n").cast("long").alias("task_rows"))
    )


def bike_spans(log: DataFrame, first_task: str = FIRST_TASK, final_task: str = FINAL_TASK,
               end: str | Column = "actual_end_time") -> DataFrame:
    """``bike_unit_id, t0, t1``: the earliest start of a bike's first step and the latest end of its final step.

    Both are seconds since 1970-01-01. Only bikes with both are returned. ``end`` is the end of a row in seconds
    of its date.
    """
    start = F.min(F.when(F.col("task_id") == first_task, facts.time_point("start_time")))
    finish = F.max(F.when(F.col("task_id") == final_task, facts.time_point(end)))
    return (
        log.where(F.col("task_id").isin(first_task, final_task))
        .groupBy("bike_unit_id")
        .agg(start.alias("t0"), finish.alias("t1"))
        .where(F.col("t0").isNotNull() & F.col("t1").isNotNull())
    )


def _cycles(log: DataFrame, first_task: str, final_task: str) -> DataFrame:
    """``end_date, cycle_min`` of each finished bike; minutes count the minute boundaries from start to end."""
    return bike_spans(log, first_task, final_task).select(
        F.date_from_unix_date(F.floor(F.col("t1") / 86400).cast("int")).alias("end_date"),
        (facts.minute_index("t1") - facts.minute_index("t0")).alias("cycle_min"),
    )


def avg_cycle_time(log: DataFrame, first_task: str = FIRST_TASK, final_task: str = FINAL_TASK) -> DataFrame:
    """Mean minutes from a bike's first-step start to its final-step end, per month of completion.

    Start is the earliest date-and-time of its first-step rows; end the latest
    date-and-time among its final-step rows with an end. Only bikes with both.
    """
    return (
        _cycles(log, first_task, final_task)
        .groupBy(F.trunc("end_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("bikes"), F.avg("cycle_min").alias("avg_cycle_min"))
    )


def cycle_time_trend(log: DataFrame, grains=facts.GRAINS, first_task: str = FIRST_TASK,
                     final_task: str = FINAL_TASK) -> DataFrame:
    """Mean cycle time and schedule variance per period of each grain, periods ranked by cycle time, best first.

    Both series are summed per day, and days are summed per period, so means are those of bikes and rows.
    """
    bikes = _cycles(log, first_task, final_task).groupBy(F.col("end_date").alias("task_date")).agg(
        F.count(F.lit(1)).alias("bikes"), F.sum("cycle_min").alias("cycle"))
    rows = log.where(F.col("actual_end_time").isNotNull()).groupBy("task_date").agg(
        F.count(F.lit(1)).alias("finished"), F.sum(facts.variance_min()).alias("variance"))
    per_period = (
        bikes.unionByName(rows, allowMissingColumns=True)
        .select("*", F.inline(_grain_periods(grains)))
        .groupBy("grain", "period_start")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bikes", "cycle", "finished", "variance")])
        .withColumn("avg_cycle_min", F.try_divide("cycle", "bikes"))
    )
    best_first = Window.partitionBy("grain").orderBy(F.col("avg_cycle_min").asc_nulls_last(), "period_start")
    return per_period.select(
        "grain", "period_start", "bikes", "avg_cycle_min",
        F.when(F.col("bikes") > 0, F.row_number().over(best_first)).alias("cycle_rank"),
        "finished", F.try_divide("variance", "finished").alias("avg_variance_min"),
    )


def bike_cycle_time(log: DataFrame) -> DataFrame:
    """Per bike: rows, first and last date, and minutes from the earliest start to the latest end by time of day."""
    return log.groupBy("bike_unit_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.min("task_date").alias("first_date"),
        F.max("task_date").alias("last_date"),
        (facts.minute_index(F.max("actual_end_time")) - facts.minute_index(F.min("start_time"))).cast("int").alias("cycle_min"),
    )


def _on_time_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        facts.on_time_count().alias("on_time"),
        facts.late_count().alias("late"),
        facts.open_count().alias("open_rows"),
    )


def on_time_by_task(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """On-time, late and open counts and the on-time percent per known task, plus an overall row.

    Counts are additive, so the overall row sums the per-task rows instead of
    re-reading the log.
    """
    per_task = _on_time_counts(known_task_rows(log, task_type), ["task_id"])
    counts = ["row_count", "on_time", "late", "open_rows"]
    overall = per_task.agg(*[F.sum(c).cast("long").alias(c) for c in counts]).where(F.col("row_count") > 0)
    names = task_type.select("task_id", F.col("description").alias("task_name"))
    rows = per_task.join(names, "task_id", "left").unionByName(
        overall.select(F.lit(None).cast("string").alias("task_id"), F.lit(None).cast("string").alias("task_name"), *counts)
    )
    return rows.select("task_id", "task_name", *counts, facts.rounded_percent("on_time", "row_count").alias("on_time_pct"))


def delay_by_task(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Per known task: late rows, mean delay of late rows, and the largest schedule variance."""
    v = facts.variance_min()
    return known_task_rows(log, task_type).groupBy("task_id").agg(
        facts.late_count().alias("late_rows"),
        F.avg(F.when(facts.is_late(), v)).alias("avg_delay_min"),
        F.max(v).alias("max_overrun_min"),
    )


def variance_trend(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Mean schedule variance in minutes per month and department, over finished rows."""
    per_employee = log.where(F.col("actual_end_time").isNotNull()).groupBy(
        facts.month_start().alias("month"), "employee_id").agg(
        F.count(F.lit(1)).alias("finished"), *_sum_and_count(facts.variance_min(), "variance"))
    return log_with_department(per_employee, employee, department).groupBy("month", "dept_id").agg(
        F.sum("finished").alias("finished"), _mean("variance").alias("avg_variance_min")
    )


def task_duration_stats(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and maximum duration in minutes per known task."""
    d = facts.duration_min()
    return (
        known_task_rows(log.where(F.col("actual_end_time").isNotNull()), task_type)
        .groupBy("task_id")
        .agg(F.count(F.lit(1)).alias("finished"), F.avg(d).alias("avg_duration_min"),
             F.stddev_samp(d).alias("stddev_duration_min"), F.max(d).alias("max_duration_min"))
    )


def duration_vs_baseline(log: DataFrame, baselines: DataFrame) -> DataFrame:
    """Mean duration (seconds / 60) of finished rows against the baseline minutes, per baseline task."""
    avg_min = (
        log.where(F.col("actual_end_time").isNotNull())
        .groupBy("task_id")
        .agg(F.avg(facts.duration_sec() / F.lit(60.0)).alias("avg_min"))
    )
    return avg_min.join(baselines.select("task_id", "baseline_min"), "task_id", "inner").select(
        "task_id", "avg_min", "baseline_min",
        F.when(F.col("baseline_min") != 0, F.col("avg_min") / F.col("baseline_min")).alias("ratio"),
    )


def employee_daily_tasks(log: DataFrame) -> DataFrame:
    """Rows per employee and day worked, IDs as stored."""
    return log.groupBy("employee_id", "task_date").agg(F.count(F.lit(1)).alias("tasks"))


def employee_scorecard(log: DataFrame) -> DataFrame:
    """Per employee: rows, distinct bikes, mean duration and on-time percent.

    The distinct-bike count shuffles on ``(employee, bike)`` first, so the
    shared kiosk account (a tenth of all rows) is spread over many tasks.
    """
    return log.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_distinct("bike_unit_id").alias("bikes"),
        F.avg(facts.duration_min()).alias("avg_duration_min"),
        facts.rounded_percent(facts.on_time_count(), F.count(F.lit(1))).alias("on_time_pct"),
    )


def _active_seconds() -> Column:
    """Seconds of a finished, well-ordered task; NULL otherwise."""
    ok = F.col("actual_end_time").isNotNull() & (F.col("actual_end_time") >= F.col("start_time"))
    return F.when(ok, (F.col("actual_end_time") - F.col("start_time")).cast("long"))


def employee_utilization(log: DataFrame, shift_min: int = SHIFT_MINUTES) -> DataFrame:
    """Active minutes over the shift, per employee and day worked; overlaps add up."""
    return (
        log.groupBy("employee_id", "task_date")
        .agg(F.coalesce(F.sum(_active_seconds()), F.lit(0)).alias("_sec"))
        .select("employee_id", "task_date", (F.col("_sec") / F.lit(60.0)).alias("active_min"))
        .withColumn("utilization", F.col("active_min") / F.lit(float(shift_min)))
    )


def _sum_and_count(value: Column, name: str) -> list[Column]:
    """What ``_mean`` needs to average an integer value over groups of groups."""
    return [F.sum(value).alias(f"_{name}_sum"), F.count(value).alias(f"_{name}_n")]


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(f"_{name}_sum"), F.sum(f"_{name}_n"))


def _rate_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tasks"), facts.on_time_count().alias("on"), facts.late_count().alias("late")
    )


def employees_below_rate(log: DataFrame, pct: float = 80.0) -> DataFrame:
    """Employees whose unrounded on-time percent over the whole log is under ``pct``."""
    rates = _rate_counts(log, ["employee_id"])
    return rates.where(F.col("on") * F.lit(100.0) < F.lit(float(pct)) * F.col("tasks")).select(
        "employee_id", "tasks", "late", facts.rounded_percent("on", "tasks").alias("on_time_pct")
    )


def department_scorecard(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Per department: rows, active days, rows per active day, mean duration, on-time percent."""
    per_day = log.groupBy("employee_id", "task_date").agg(
        F.count(F.lit(1)).alias("tasks"), facts.on_time_count().alias("_on"),
        *_sum_and_count(facts.duration_min(), "duration"))
    return log_with_department(per_day, employee, department).groupBy("dept_id").agg(
        F.sum("tasks").alias("tasks"),
        F.count_distinct("task_date").alias("active_days"),
        _mean("duration").alias("avg_duration_min"),
        F.sum("_on").alias("_on"),
    ).select(
        "dept_id", "tasks", "active_days", (F.col("tasks") / F.col("active_days")).alias("tasks_per_day"),
        "avg_duration_min", facts.rounded_percent("_on", "tasks").alias("on_time_pct"),
    )


def department_utilization(log: DataFrame, employee: DataFrame, department: DataFrame,
                           shift_min: int = SHIFT_MINUTES) -> DataFrame:
    """Per department: active minutes over shift minutes of the employee-days worked.

    Employee-days are counted from a per-(employee, day) aggregate, so neither
    the join nor the count sees raw rows.
    """
    return _department_load(log, employee, department, shift_min).select(
        "dept_id", "employee_days", "active_min", "utilization")


def _department_load(log: DataFrame, employee: DataFrame, department: DataFrame, shift_min: int) -> DataFrame:
    """Employee-days, active minutes, utilization, rows and on-time rows per department."""
    per_day = log.groupBy("employee_id", "task_date").agg(
        F.sum(_active_seconds()).alias("_sec"), F.count(F.lit(1)).alias("tasks"), facts.on_time_count().alias("on"))
    return log_with_department(per_day, employee, department).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employee_days"),
        (F.coalesce(F.sum("_sec"), F.lit(0)) / F.lit(60.0)).alias("active_min"),
        F.sum("tasks").alias("tasks"), F.sum("on").alias("on"),
    ).withColumn("utilization", F.col("active_min") / (F.lit(float(shift_min)) * F.col("employee_days")))


def bottleneck_department(log: DataFrame, employee: DataFrame, department: DataFrame,
                          shift_min: int = SHIFT_MINUTES) -> DataFrame:
    """Departments ranked by utilization (highest first), then unrounded on-time rate (lowest first)."""
    rate = facts.unrounded_percent("on", "tasks")
    w = Window.orderBy(F.col("utilization").desc_nulls_last(), rate.asc_nulls_last(), F.col("dept_id"))
    return _department_load(log, employee, department, shift_min).select(
        "dept_id", "utilization", facts.rounded_percent("on", "tasks").alias("on_time_pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def headcount(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct employees per department row, zero included; computed from the roster, not the log."""
    counts = employee_departments(employee, department).groupBy("dept_id").agg(F.count(F.lit(1)).alias("employees"))
    return department.select("dept_id", F.col("description").alias("dept_name")).join(counts, "dept_id", "left").select(
        "dept_id", "dept_name", F.coalesce("employees", F.lit(0)).cast("long").alias("employees")
    )


def gender_split(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct employees and their share per department and gender as stored; NULL is its own group."""
    known = department.select("dept_id").where(F.col("dept_id").isNotNull())
    triples = (
        employee.select("employee_id", F.col("department_id").alias("dept_id"), "gender")
        .join(known, "dept_id", "left_semi")
        .distinct()
    )
    by_gender = triples.groupBy("dept_id", "gender").agg(F.count_distinct("employee_id").alias("employees"))
    totals = triples.groupBy("dept_id").agg(F.count_distinct("employee_id").alias("_total"))
    return by_gender.join(totals, "dept_id").select(
        "dept_id", "gender", "employees", (F.col("employees") / F.col("_total")).alias("share")
    )


def age_by_department(employee: DataFrame, department: DataFrame, as_of) -> DataFrame:
    """Mean, least and greatest age in calendar years at ``as_of``, per department."""
    known = department.select("dept_id").where(F.col("dept_id").isNotNull())
    people = (
        employee.where(F.col("birthday").isNotNull())
        .select("employee_id", F.col("department_id").alias("dept_id"), "birthday")
        .join(known, "dept_id", "left_semi")
        .distinct()
        .withColumn("age", facts.age_years("birthday", as_of))
    )
    return people.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"), F.max("age").alias("max_age"),
    )


def employee_directory(employee: DataFrame, department: DataFrame, as_of) -> DataFrame:
    """Distinct employee rows with their department's name and age at ``as_of``."""
    names = department.select(F.col("dept_id").alias("department_id"), F.col("description").alias("dept_name"))
    return employee.distinct().join(names, "department_id", "left").select(
        "employee_id", "first_name", "last_name", "email", "gender", "birthday", "department_id", "dept_name",
        facts.age_years("birthday", as_of).alias("age"),
    )


def daily_totals(log: DataFrame, final_task: str = FINAL_TASK) -> DataFrame:
    """One row per logged date with additive totals (rows, on-time, open, duration sums) and completed bikes."""
    d = facts.duration_min()
    return log.groupBy("task_date").agg(
        F.count(F.lit(1)).alias("task_rows"),
        F.count_distinct(F.when(F.col("task_id") == final_task, F.col("bike_unit_id"))).alias("bikes_completed"),
        facts.on_time_count().alias("on_time"),
        F.sum(d).cast("long").alias("duration_sum"),
        F.count(d).alias("duration_n"),
        F.count_distinct("employee_id").alias("active_employees"),
        facts.open_count().alias("open_rows"),
    )


def daily_kpis(log: DataFrame, final_task: str = FINAL_TASK) -> DataFrame:
    """Daily summary: rows, completed bikes, on-time percent, mean duration, active employees, open rows."""
    return daily_totals(log, final_task).select(
        "task_date", "task_rows", "bikes_completed",
        facts.rounded_percent("on_time", "task_rows").alias("on_time_pct"),
        (F.col("duration_sum") / F.col("duration_n")).alias("avg_duration_min"),
        "active_employees", "open_rows",
    )


def weekday_pattern(log: DataFrame, final_task: str = FINAL_TASK) -> DataFrame:
    """Per weekday (1 is Monday): working days, mean daily bikes and rows, and mean duration."""
    daily = daily_totals(log, final_task)
    return daily.groupBy(facts.iso_weekday().alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("bikes_completed").alias("avg_daily_bikes"),
        F.avg("task_rows").alias("avg_daily_tasks"),
        (F.sum("duration_sum") / F.sum("duration_n")).alias("avg_duration_min"),
    )


def monthly_on_time_trend(log: DataFrame) -> DataFrame:
    """On-time percent per month with the previous calendar month's value and the change.

    Percentages are kept in exact hundredths so the change is exact too.
    """
    monthly = log.groupBy(facts.month_start().alias("month")).agg(
        facts.on_time_count().alias("on"), F.count(F.lit(1)).alias("n")
    ).select("month", facts.idiv(F.col("on") * 20000 + F.col("n"), F.col("n") * 2).alias("hund"))
    prev = monthly.select(F.add_months("month", 1).alias("month"), F.col("hund").alias("prev_hund"))
    return monthly.join(prev, "month", "left").select(
        "month",
        (F.col("hund") / F.lit(100.0)).alias("on_time_pct"),
        (F.col("prev_hund") / F.lit(100.0)).alias("prev_pct"),
        ((F.col("hund") - F.col("prev_hund")) / F.lit(100.0)).alias("change"),
    )


def compare_periods(log: DataFrame, a, b, months: int = 3, final_task: str = FINAL_TASK) -> DataFrame:
    """Completed bikes, rows and on-time percent in two periods of ``months`` months starting at ``a`` and ``b``.

    Both periods are measured in one scan with conditional aggregates; only
    rows of the two periods are read.
    """
    a = F.lit(a).cast("date")
    b = F.lit(b).cast("date")
    in_a = (F.col("task_date") >= a) & (F.col("task_date") < F.add_months(a, months))
    in_b = (F.col("task_date") >= b) & (F.col("task_date") < F.add_months(b, months))
    t14 = F.col("task_id") == final_task

    def side(flag: Column, s: str) -> list[Column]:
        return [
            F.count_distinct(F.when(flag & t14, F.col("bike_unit_id"))).alias(f"bikes_{s}"),
            facts.count_if(flag).alias(f"tasks_{s}"),
            facts.count_if(flag & facts.is_on_time()).alias(f"on_{s}"),
        ]

    totals = log.where(in_a | in_b).agg(*side(in_a, "a"), *side(in_b, "b"))
    metrics = F.array(
        F.struct(F.lit("completed_bikes").alias("metric"), F.col("bikes_a").cast("double").alias("value_a"),
                 F.col("bikes_b").cast("double").alias("value_b")),
        F.struct(F.lit("tasks").alias("metric"), F.col("tasks_a").cast("double").alias("value_a"),
                 F.col("tasks_b").cast("double").alias("value_b")),
        F.struct(F.lit("on_time_pct").alias("metric"), facts.unrounded_percent("on_a", "tasks_a").alias("value_a"),
                 facts.unrounded_percent("on_b", "tasks_b").alias("value_b")),
    )
    return totals.select(F.inline(metrics)).select(
        "metric", "value_a", "value_b",
        (F.col("value_b") - F.col("value_a")).alias("difference"),
        F.when(F.col("value_a") != 0, F.lit(100.0) * (F.col("value_b") - F.col("value_a")) / F.col("value_a")).alias("pct_change"),
    )


def weekly_output_change(log: DataFrame, final_task: str = FINAL_TASK) -> DataFrame:
    """Completed bikes per week with the previous week's value, the difference and percent change."""
    weekly = (
        log.where(F.col("task_id") == final_task)
        .groupBy(facts.week_start().alias("week_start"))
        .agg(F.count_distinct("bike_unit_id").alias("bikes"))
    )
    return period_change(weekly, "week_start", "bikes")


def unfinished_bikes(log: DataFrame, first_task: str = FIRST_TASK, final_task: str = FINAL_TASK) -> DataFrame:
    """Bikes with a first-step row and no final-step row, with their span, rows and open rows.

    Distinct tasks are counted for these bikes only, so that no task keeps every bike's tasks in memory.
    """
    bikes = log.groupBy("bike_unit_id").agg(
        F.min("task_date").alias("first_date"),
        F.max("task_date").alias("last_date"),
        F.count(F.lit(1)).alias("tasks"),
        facts.open_count().alias("open_rows"),
        F.max(F.col("task_id") == first_task).alias("_started"),
        F.max(F.col("task_id") == final_task).alias("_finished"),
    ).where(F.col("_started") & ~F.col("_finished"))
    same = F.col("bike_unit_id").eqNullSafe(F.col("_bike"))
    done = log.select("bike_unit_id", "task_id").join(bikes.select(F.col("bike_unit_id").alias("_bike")), same, "left_semi")
    counts = done.groupBy(F.col("bike_unit_id").alias("_bike")).agg(F.count_distinct("task_id").alias("distinct_tasks"))
    return bikes.join(counts, same).select(
        "bike_unit_id", "first_date", "last_date", "tasks", "distinct_tasks", "open_rows")


def department_tasks(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Rows and distinct employees per department and task ID as stored."""
    per_employee = log.groupBy("task_id", "employee_id").agg(F.count(F.lit(1)).alias("tasks"))
    return log_with_department(per_employee, employee, department).groupBy("dept_id", "task_id").agg(
        F.sum("tasks").alias("tasks"), F.count(F.lit(1)).alias("employees")
    )


def department_task_breakdown(log: DataFrame, employee: DataFrame, department: DataFrame, task_type: DataFrame,
                              dept_id: str) -> DataFrame:
    """One department's tasks with their on-time rate: the follow-up question to a department result.

    Rows are summed per task and employee before the department's employees are picked.
    """
    staff = employee_departments(employee, department.where(F.col("dept_id") == dept_id))
    parts = log.groupBy("task_id", "employee_id").agg(
        F.count(F.lit(1)).alias("tasks"), facts.on_time_count().alias("on"), facts.late_count().alias("late"),
        facts.open_count().alias("open_rows"), F.sum(facts.duration_min()).alias("minutes"))
    sums = parts.join(staff, "employee_id", "left_semi").groupBy("task_id").agg(
        *[F.sum(c).alias(c) for c in ("tasks", "on", "late", "open_rows", "minutes")])
    return sums.join(task_type.select("task_id", F.col("description").alias("task_name")), "task_id").select(
        "task_id", "task_name", "tasks", "late", "open_rows", facts.rounded_percent("on", "tasks").alias("on_time_pct"),
        F.try_divide("minutes", F.col("tasks") - F.col("open_rows")).alias("avg_duration_min"))


def staffing_vs_week(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Active employees per department and day against that department's mean over the same week."""
    daily = (
        log_with_department(log.select("task_date", "employee_id").distinct(), employee, department)
        .groupBy("dept_id", "task_date")
        .agg(F.count(F.lit(1)).alias("active_employees"))
        .withColumn("week_start", facts.week_start())
    )
    w = Window.partitionBy("dept_id", "week_start")
    return daily.select(
        "dept_id", "task_date", "week_start", "active_employees",
        F.avg("active_employees").over(w).alias("week_mean"),
    ).withColumn("ratio", F.col("active_employees") / F.col("week_mean"))


def daily_output_outliers(log: DataFrame, final_task: str = FINAL_TASK, z_limit: float = 3.0) -> DataFrame:
    """Daily completed bikes with the gap to the historical mean, a z-score and extreme-day flags.

    The statistics window spans all dates of the (already aggregated) daily
    series, one row per working day.
    """
    series = v_daily_bike_output(log, final_task)
    w = Window.partitionBy()
    s = series.select(
        "ds", F.col("y").alias("value"),
        F.avg("y").over(w).alias("mean"), F.stddev_samp("y").over(w).alias("_sd"),
        F.max("y").over(w).alias("_max"), F.min("y").over(w).alias("_min"),
    )
    z = F.when(F.col("_sd") != 0, (F.col("value") - F.col("mean")) / F.col("_sd"))
    return s.select(
        "ds", "value", "mean",
        (F.lit(100.0) * (F.col("value") - F.col("mean")) / F.col("mean")).alias("pct_gap"),
        z.alias("z"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("is_outlier"),
        (F.col("value") == F.col("_max")).alias("is_max"),
        (F.col("value") == F.col("_min")).alias("is_min"),
    )


def filter_period(log: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= task_date < end``; written on the bare column so the filter reaches the scan."""
    return log.where((F.col("task_date") >= F.lit(start).cast("date")) & (F.col("task_date") < F.lit(end).cast("date")))


def latest_monday(as_of) -> dt.date:
    """The latest Monday on or before ``as_of``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=d.weekday())


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def prior_business_day(log: DataFrame, as_of) -> Column:
    """Scalar subquery: the latest logged date before ``as_of``."""
    return log.where(F.col("task_date") < F.lit(as_date(as_of))).agg(F.max("task_date")).scalar()


def named_periods(log: DataFrame, as_of) -> list[tuple[str, Column, Column]]:
    """The half-open date ranges a scorecard can be asked for, relative to ``as_of``."""
    d = as_date(as_of)
    m = latest_monday(d)
    month0 = d.replace(day=1)
    prev_month = (month0 - dt.timedelta(days=1)).replace(day=1)
    pbd = prior_business_day(log, d)
    def lit(x) -> Column:
        return F.lit(x).cast("date")

    return [
        ("last_7_days", lit(d - dt.timedelta(days=7)), lit(d)),
        ("last_week", lit(m - dt.timedelta(days=7)), lit(m)),
        ("last_month", lit(prev_month), lit(month0)),
        ("ytd", lit(d.replace(month=1, day=1)), lit(d)),
        ("prior_business_day", pbd, F.date_add(pbd, 1)),
    ]


def period_task_scorecard(log: DataFrame, task_type: DataFrame, as_of) -> DataFrame:
    """Per named period and known task: rows, late rows, on-time percent and mean duration.

    The log is scanned once: each row is tagged with every period it lies in
    and the tags are exploded before one aggregation. The prior business day
    can lie any time before ``as_of``; other rows are read from the earliest
    period's start only.
    """
    periods = named_periods(log, as_of)
    tags = F.array(*[
        F.when((F.col("task_date") >= s) & (F.col("task_date") < e), F.struct(F.lit(name).alias("period"), s.alias("period_start")))
        for name, s, e in periods
    ])
    first = F.least(*[start for name, start, _ in periods if name != "prior_business_day"])
    wanted = (F.col("task_date") >= first) | (F.col("task_date") == prior_business_day(log, as_of))
    rows = known_task_rows(log.where((F.col("task_date") < F.lit(as_date(as_of))) & wanted), task_type)
    tagged = (
        rows.select("*", F.explode(tags).alias("_tag"))
        .where(F.col("_tag").isNotNull())
        .select("*", F.col("_tag.period").alias("period"), F.col("_tag.period_start").alias("period_start"))
    )
    return tagged.groupBy("period", "period_start", "task_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        facts.late_count().alias("late"),
        facts.on_time_count().alias("_on"),
        F.avg(facts.duration_min()).alias("avg_duration_min"),
    ).select("period", "period_start", "task_id", "row_count", "late",
             facts.rounded_percent("_on", "row_count").alias("on_time_pct"), "avg_duration_min")


def task_employee_drilldown(log: DataFrame, employee: DataFrame, department: DataFrame, as_of,
                            task_id: str = "T8") -> DataFrame:
    """For one task over the trailing seven days: each employee's rows, late and open counts, on-time percent
    and known departments."""
    d = as_date(as_of)
    rows = filter_period(log.where(F.col("task_id") == task_id), d - dt.timedelta(days=7), d)
    per_emp = rows.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("tasks"), facts.late_count().alias("late"), facts.open_count().alias("open_rows"),
        facts.on_time_count().alias("_on"),
    )
    depts = employee_departments(employee, department).groupBy("employee_id").agg(
        F.sort_array(F.collect_set("dept_id")).alias("dept_ids")
    )
    return per_emp.join(depts, "employee_id", "left").select(
        "employee_id", F.coalesce("dept_ids", F.array().cast("array<string>")).alias("dept_ids"),
        "tasks", "late", "open_rows", facts.rounded_percent("_on", "tasks").alias("on_time_pct"),
    )


def worst_department_drilldown(log: DataFrame, employee: DataFrame, department: DataFrame, k: int = 5) -> DataFrame:
    """The department with the lowest on-time rate, and its ``k`` employees with the lowest rate.

    The worst department is found with a top-1 and applied as a semi-join, so
    nothing is collected to the Spark driver.
    """
    staff = log_with_department(_rate_counts(log, ["employee_id"]), employee, department)
    worst = (
        staff.groupBy("dept_id").agg(F.sum("on").alias("on"), F.sum("tasks").alias("tasks"))
        .select("dept_id", facts.unrounded_percent("on", "tasks").alias("_rate"))
        .orderBy(F.col("_rate").asc_nulls_last(), "dept_id")
        .limit(1)
        .select("dept_id")
    )
    per_emp = staff.join(worst, "dept_id", "left_semi").withColumn(
        "_rate", facts.unrounded_percent("on", "tasks")
    )
    top = per_emp.orderBy(F.col("_rate").asc_nulls_last(), F.col("tasks").desc(), "employee_id").limit(k)
    w = Window.orderBy(F.col("_rate").asc_nulls_last(), F.col("tasks").desc(), "employee_id")
    return top.select(
        "dept_id", F.row_number().over(w).cast("int").alias("rank"), "employee_id", "tasks", "late",
        facts.rounded_percent("on", "tasks").alias("on_time_pct"),
    )


def metrics_cube(log: DataFrame, employee: DataFrame, department: DataFrame, task_type: DataFrame,
                 share: int = 500_000) -> DataFrame:
    """All named metrics plus the on-time percent by month, department and known task, rounded last.

    Distinct bikes are counted from one row in memory per bike and group, almost as many as the log has. The log is
    therefore dealt out by bike, about ``share`` rows to a task, so that a longer log takes more tasks, not larger ones.
    """
    from lineops.operators.metrics import METRICS

    dealt = known_task_rows(log, task_type).repartition(log.count() // share + 1, "bike_unit_id")
    rows = log_with_department(dealt, employee, department)
    names = ["row_count", "avg_delay_late_only", "avg_duration", "bike_cycle_time", "distinct_bikes",
             "max_over_run", "on_time_rate", "duration_stdev", "on_time_pct"]
    return rows.groupBy(facts.month_start().alias("month"), "dept_id", "task_id").agg(
        *[METRICS[n]().alias(n) for n in names]
    )


def task_handoff_gaps(log: DataFrame) -> DataFrame:
    """Waiting time between consecutive tasks on the same bike, per (task, next task) pair.

    The log is first reduced to one row per bike and task; each bike's rows
    are ordered by date, start and task ID, and the gap runs from a task's
    actual end to the next task's start, in minutes, dates included (a
    negative gap is an overlap). The window spans one bike, about as many
    rows as there are steps.
    """
    from lineops.operators.quality import dedupe_task_log

    rows = dedupe_task_log(log).select("bike_unit_id", "task_id", "task_date", "start_time", "actual_end_time")
    w = Window.partitionBy("bike_unit_id").orderBy("task_date", "start_time", "task_id")
    nxt = rows.select(
        "task_id",
        F.lead("task_id").over(w).alias("next_task_id"),
        F.when(F.col("actual_end_time").isNotNull(), facts.time_point("actual_end_time")).alias("_end"),
        F.lead(facts.time_point("start_time")).over(w).alias("_next_start"),
    ).where(F.col("next_task_id").isNotNull() & F.col("_end").isNotNull())
    gap = (F.col("_next_start") - F.col("_end")) / F.lit(60.0)
    return nxt.groupBy("task_id", "next_task_id").agg(
        F.count(F.lit(1)).alias("handoffs"),
        F.avg(gap).alias("avg_gap_min"),
        F.max(gap).alias("max_gap_min"),
        facts.count_if(gap < 0).alias("overlaps"),
    )


def tasks_by_hour(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Per department of the employee and hour of day the task started (0-23): rows, exact on-time
    percent and mean duration in whole minutes, to see how load and lateness spread over the shift."""
    per_employee = log.groupBy(
        "employee_id", facts.idiv(F.col("start_time"), F.lit(3600)).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("task_rows"), facts.on_time_count().alias("_on"),
        *_sum_and_count(facts.duration_min(), "duration"))
    return log_with_department(per_employee, employee, department).groupBy("dept_id", "hour").agg(
        F.sum("task_rows").alias("task_rows"), F.sum("_on").alias("_on"), _mean("duration").alias("avg_duration_min"),
    ).select("dept_id", "hour", "task_rows", facts.rounded_percent("_on", "task_rows").alias("on_time_pct"),
             "avg_duration_min")
