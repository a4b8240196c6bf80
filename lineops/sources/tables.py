"""The warehouse tables: schemas and a lazy loader for a folder of Parquet files.

Each table lives at ``<root>/<name>.parquet``. Reading is lazy, so a job that
uses two columns of the task log only scans those two columns, and date
filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEPARTMENT = T.StructType([
    T.StructField("dept_id", T.StringType()),
    T.StructField("description", T.StringType()),
])

TASK_TYPE = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("precedence", T.StringType()),
])

TASK_BASELINE = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("baseline_min", T.IntegerType()),
])

EMPLOYEE = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthday", T.DateType()),
    T.StructField("department_id", T.StringType()),
])

TASK_LOG = T.StructType([
    T.StructField("task_date", T.DateType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("scheduled_end_time", T.IntegerType()),
    T.StructField("actual_end_time", T.IntegerType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("bike_unit_id", T.StringType()),
])

STAGE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SHIFT_ROSTER = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("shift_date", T.DateType()),
    T.StructField("planned_min", T.IntegerType()),
])

FORECAST_RUN = T.StructType([
    T.StructField("run_timestamp", T.TimestampType()),
    T.StructField("forecast_name", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("ts", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
])

ENTITY_MENTION = T.StructType([
    T.StructField("mention_id", T.LongType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "department": DEPARTMENT,
    "task_type": TASK_TYPE,
    "task_baseline": TASK_BASELINE,
    "employee": EMPLOYEE,
    "task_log": TASK_LOG,
    "stage_lines": STAGE_LINES,
    "shift_roster": SHIFT_ROSTER,
    "forecast_run": FORECAST_RUN,
    "entity_mention": ENTITY_MENTION,
}

WAREHOUSE_TABLES = ("department", "employee", "task_type", "task_log")

TASK_LOG_KEY = ("bike_unit_id", "task_id")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared column order."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Tables:
    """Lazy handle on the tables of one folder; each attribute reads on first use."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def department(self) -> DataFrame:
        return self.table("department")

    @property
    def task_type(self) -> DataFrame:
        return self.table("task_type")

    @property
    def task_baseline(self) -> DataFrame:
        return self.table("task_baseline")

    @property
    def employee(self) -> DataFrame:
        return self.table("employee")

    @property
    def task_log(self) -> DataFrame:
        return self.table("task_log")

    @property
    def shift_roster(self) -> DataFrame:
        return self.table("shift_roster")

    @property
    def stage_lines(self) -> DataFrame:
        return self.table("stage_lines")

    @property
    def forecast_run(self) -> DataFrame:
        return self.table("forecast_run")

    @property
    def entity_mention(self) -> DataFrame:
        return self.table("entity_mention")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Lazy handle on the tables under ``root``."""
    return Tables(spark, root)
