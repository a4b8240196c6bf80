"""Named metrics and dimensions, and a query function over them.

A metric is an aggregate Column valid at any grouping; a dimension is a
grouping Column together with the tables it needs. ``query_metrics`` answers
"metrics M by dimensions D where F" by joining only the tables that the chosen
dimensions need, so a question about tasks never touches the employee table.

Rounding to 2 decimals happens last. Metrics that are ratios of integers
(means of whole minutes, rates) are rounded exactly from their integer sums,
so a value such as 2.005 rounds up on every engine; real-valued metrics (the
standard deviation) are rounded once with ``round``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.operators.dims import employee_departments


def _on() -> Column:
    return facts.on_time_count()


def _n() -> Column:
    return F.count(F.lit(1))


def _late_variance() -> Column:
    return F.when(facts.is_late(), facts.variance_min())


@dataclass(frozen=True)
class Metric:
    name: str
    description: str
    value: Callable[[], Column]
    rounded: Callable[[], Column]


METRIC_LIST = [
    Metric("row_count", "Log rows, repeats included.", _n, _n),
    Metric(
        "avg_delay_late_only", "Mean schedule variance in minutes over late rows; NULL if none is late.",
        lambda: F.avg(_late_variance()),
        lambda: facts.rounded_ratio(F.sum(_late_variance()), F.count(_late_variance())),
    ),
    Metric(
        "avg_duration", "Mean duration in whole minutes over finished rows.",
        lambda: F.avg(facts.duration_min()),
        lambda: facts.rounded_ratio(F.sum(facts.duration_min()), F.count(facts.duration_min())),
    ),
    Metric(
        "bike_cycle_time", "Minutes from the earliest start to the latest actual end, by time of day.",
        lambda: (facts.minute_index(F.max("actual_end_time")) - facts.minute_index(F.min("start_time"))).cast("int"),
        lambda: (facts.minute_index(F.max("actual_end_time")) - facts.minute_index(F.min("start_time"))).cast("int"),
    ),
    Metric(
        "distinct_bikes", "Distinct bikes in the group, at any step.",
        lambda: F.count_distinct("bike_unit_id"), lambda: F.count_distinct("bike_unit_id"),
    ),
    Metric(
        "max_over_run", "Largest schedule variance in minutes; negative if always early.",
        lambda: F.max(facts.variance_min()), lambda: F.max(facts.variance_min()),
    ),
    Metric(
        "on_time_rate", "On-time rows over all rows as a fraction; NULL when no row is on time.",
        lambda: F.when(_on() > 0, _on() / _n()),
        lambda: F.when(_on() > 0, facts.rounded_ratio(_on(), _n())),
    ),
    Metric(
        "duration_stdev", "Sample standard deviation of the duration in whole minutes.",
        lambda: F.stddev_samp(facts.duration_min()),
        lambda: F.round(F.stddev_samp(facts.duration_min()), 2),
    ),
    Metric(
        "on_time_pct", "100 x on-time rows over all rows; 0 when none is on time.",
        lambda: facts.unrounded_percent(_on(), _n()),
        lambda: facts.rounded_percent(_on(), _n()),
    ),
    Metric("late_rows", "Rows that ended after their scheduled end.", facts.late_count, facts.late_count),
    Metric("open_rows", "Rows with no recorded end.", facts.open_count, facts.open_count),
]

METRIC_CATALOG = {m.name: m for m in METRIC_LIST}

# Rounded forms, keyed by name, for callers that want one Column per metric.
METRICS: dict[str, Callable[[], Column]] = {m.name: m.rounded for m in METRIC_LIST}


@dataclass(frozen=True)
class Dimension:
    """A column to group and filter by; ``table`` is the dimension table that it comes from, if any."""

    name: str
    column: Callable[[], Column]
    table: str | None = None


def _stored(names: str, table: str | None = None) -> list[Dimension]:
    return [Dimension(name, partial(F.col, name), table) for name in names.split()]


DIMENSION_LIST = [
    *_stored("task_date start_time scheduled_end_time actual_end_time task_id employee_id bike_unit_id"),
    Dimension("week", facts.week_start),
    Dimension("month", facts.month_start),
    Dimension("quarter", facts.quarter_start),
    Dimension("year", facts.year_start),
    Dimension("weekday", facts.iso_weekday),
    Dimension("duration_min", facts.duration_min),
    Dimension("variance_min", facts.variance_min),
    Dimension("status", facts.status),
    *_stored("task_name precedence", "task_type"),
    *_stored("dept_id dept_name", "department"),
    *_stored("first_name last_name email gender birthday age", "employee"),
]

DIMENSIONS = {d.name: d for d in DIMENSION_LIST}


def _attach(log: DataFrame, used: list[Dimension], task_type: DataFrame | None, employee: DataFrame | None,
            department: DataFrame | None, as_of: Column) -> DataFrame:
    """Log rows with the ``used`` dimensions as columns."""
    out = log
    names = {table: [d.name for d in used if d.table == table] for table in ("task_type", "department", "employee")}
    if names["task_type"]:
        tasks = task_type.withColumn("task_name", F.col("description")).select("task_id", *names["task_type"])
        out = out.join(tasks, "task_id", "inner")
    if names["department"]:
        pairs = employee_departments(employee, department)
        if "dept_name" in names["department"]:
            pairs = pairs.join(department.select("dept_id", F.col("description").alias("dept_name")), "dept_id", "inner")
        out = out.join(pairs, "employee_id", "inner")
    if names["employee"]:
        people = employee.withColumn("age", facts.age_years("birthday", as_of)).select("employee_id", *names["employee"])
        out = out.join(people.distinct(), "employee_id", "inner")
    return out.withColumns({d.name: d.column() for d in used})


def _filter_dimensions(where: Column | str | None) -> list[str]:
    """The dimensions that a row filter names; text in quotes is a value, not a name."""
    text = re.sub(r"'[^']*'", "", where) if isinstance(where, str) else str(where)
    return [d for d in DIMENSIONS if re.search(rf"\b{d}\b", text)]


def query_metrics(log: DataFrame, metrics: list[str], by: list[str] = (), where: Column | str | None = None,
                  having: Column | str | None = None, task_type: DataFrame | None = None,
                  employee: DataFrame | None = None, department: DataFrame | None = None,
                  rounded: bool = True, as_of=None) -> DataFrame:
    """Any named metrics by any named dimensions, with a row filter and a group filter.

    ``where`` is applied to log rows (with dimension columns attached) before
    grouping, ``having`` to the grouped result. Only the dimension tables that
    the grouping or the row filter needs are joined. An employee listed with
    several values of a dimension counts under each. Ages are those reached in
    the year of ``as_of``, today unless given.
    """
    unknown = [m for m in metrics if m not in METRIC_CATALOG] + [d for d in by if d not in DIMENSIONS]
    if unknown:
        raise ValueError(f"unknown metrics or dimensions: {unknown}")
    used = [DIMENSIONS[d] for d in dict.fromkeys([*by, *_filter_dimensions(where)])]
    rows = _attach(log, used, task_type, employee, department, F.current_date() if as_of is None else F.lit(as_of))
    if where is not None:
        rows = rows.where(where)
    pick = (lambda m: METRIC_CATALOG[m].rounded()) if rounded else (lambda m: METRIC_CATALOG[m].value())
    aggs = [pick(m).alias(m) for m in metrics]
    out = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    if having is not None:
        out = out.where(having)
    return out
