"""Joins of the task log to its dimensions.

A task's department is the department of the employee who logged it. The
employee table is not keyed in practice (transfers repeat an ID under another
department), so membership is the set of distinct ``(employee_id, dept_id)``
pairs whose department exists; an employee listed under two departments counts
in both. The pairs table grows with the workforce, so it is joined without a
broadcast hint: Spark broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with adaptive
execution splitting the partition of a hot employee ID (the shared kiosk
account) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.sources.tables import TASK_LOG


def employee_departments(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct ``(employee_id, dept_id)`` pairs whose department exists (exact match)."""
    pairs = employee.select("employee_id", F.col("department_id").alias("dept_id")).where(F.col("dept_id").isNotNull())
    known = department.select("dept_id").where(F.col("dept_id").isNotNull())
    return pairs.join(known, "dept_id", "left_semi").distinct()


def employee_with_department(employee: DataFrame, department: DataFrame) -> DataFrame:
    """Employee rows with the name of their department; inner join on ``department_id = dept_id``."""
    d = department.select("dept_id", F.col("description").alias("dept_name"))
    return employee.join(d, employee["department_id"] == d["dept_id"], "inner")


def log_with_employee(log: DataFrame, employee: DataFrame) -> DataFrame:
    """Log rows with their employee's columns; inner join on ``employee_id``."""
    return log.join(employee, "employee_id", "inner")


def log_with_task(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Log rows with the task's name; inner join on the exact ``task_id``."""
    t = task_type.select("task_id", F.col("description").alias("task_name"))
    return log.join(t, "task_id", "inner")


def log_with_department(log: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Each row once per known department of its employee (a ``dept_id`` column is added).

    Rows of employees with no known department drop out. ``log`` may hold log
    rows or sums of them per employee; reports that only need sums join those,
    so that a busy account's rows are added up before they are moved.
    """
    return log.join(employee_departments(employee, department), "employee_id", "inner")


def known_task_rows(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Log rows whose ``task_id`` equals a task type's ID exactly."""
    return log.join(task_type.select("task_id"), "task_id", "left_semi")


def enriched_task_log(log: DataFrame, task_type: DataFrame, employee: DataFrame, department: DataFrame) -> DataFrame:
    """Wide fact table: each log row with task name, department and per-row time facts.

    A row appears once per known department of its employee, or once with NULL
    department columns when the employee has none.
    """
    pairs = employee_departments(employee, department).join(
        department.select("dept_id", F.col("description").alias("dept_name")), "dept_id", "inner"
    )
    names = task_type.select("task_id", F.col("description").alias("task_name"))
    out = log.join(names, "task_id", "left").join(pairs, "employee_id", "left")
    return out.select(
        "task_date", "start_time", "scheduled_end_time", "actual_end_time", "task_id", "employee_id", "bike_unit_id",
        "task_name", "dept_id", "dept_name",
        facts.duration_min().alias("duration_min"),
        facts.duration_sec().alias("duration_sec"),
        facts.variance_min().alias("variance_min"),
        facts.status().alias("status"),
    )


# Columns by table and dimension name; the two description columns are renamed for the tables they describe.
DIMENSION_COLUMNS = {
    "department": {"dept_id": "dept_id", "dept_name": "description"},
    "task_type": {"task_id": "task_id", "task_name": "description", "precedence": "precedence"},
    "employee": {"employee_id": "employee_id", "first_name": "first_name", "last_name": "last_name",
                 "email": "email", "gender": "gender", "birthday": "birthday", "department_id": "department_id"},
    "task_log": {name: name for name in TASK_LOG.fieldNames()},
}


def select_dimensions(df: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Named dimension columns of a table (``task_name``, ``dept_name`` for the descriptions)."""
    cols = DIMENSION_COLUMNS[table]
    return df.select(*[F.col(cols[n]).alias(n) for n in names])


def filter_entities(log: DataFrame, employee: DataFrame, department: DataFrame, task_ids=None, employee_ids=None,
                    dept_ids=None) -> DataFrame:
    """Log rows restricted to the given task, employee and department IDs.

    Each argument is a list of IDs or a DataFrame with one ID column; lists
    become ``isin`` filters that reach the scan, DataFrames are semi-joins.
    Departments apply through the employee's known departments.
    """
    out = log
    for col, ids in (("task_id", task_ids), ("employee_id", employee_ids)):
        if ids is None:
            continue
        if isinstance(ids, DataFrame):
            out = out.join(ids.select(F.col(ids.columns[0]).alias(col)), col, "left_semi")
        else:
            out = out.where(F.col(col).isin(list(ids)))
    if dept_ids is not None:
        pairs = employee_departments(employee, department)
        if isinstance(dept_ids, DataFrame):
            pairs = pairs.join(dept_ids.select(F.col(dept_ids.columns[0]).alias("dept_id")), "dept_id", "left_semi")
        else:
            pairs = pairs.where(F.col("dept_id").isin(list(dept_ids)))
        out = out.join(pairs.select("employee_id").distinct(), "employee_id", "left_semi")
    return out
