"""Jobs that write tables: publishing the warehouse, loading staged drops, the
daily summary and its incremental refresh, the wide fact table and the
forecast run history.

Every writing job takes the folder it writes under (``work``). The
``(spark, root)`` wrappers used by the job catalog place a fresh ``work``
folder under the session's checkpoint folder (``spark.checkpoint.dir``), the
shared location a cluster names for job state.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.operators import bikes, dims, forecast, history, quality, reports, series, staffing
from lineops.session import work_dir
from lineops.sources import load, store
from lineops.sources.tables import FORECAST_RUN, TASK_LOG, WAREHOUSE_TABLES, load_tables

SERIES_VIEWS = {
    "v_daily_bike_output": lambda t: series.v_daily_bike_output(t["task_log"]),
    "v_weekly_on_time_rate": lambda t: series.v_weekly_on_time_rate(t["task_log"]),
    "v_task_duration_daily": lambda t: series.v_task_duration_daily(t["task_log"]),
    "v_dept_daily_throughput": lambda t: series.v_dept_daily_throughput(t["task_log"], t["employee"], t["department"]),
}

# The run timestamp the shipped jobs stamp on a new forecast run.
RUN_TIMESTAMP = dt.datetime(2024, 1, 1, 6, 0, 0)


# --- publishing -------------------------------------------------------------

def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose the warehouse tables and the four series views by name for ad hoc ``spark.sql``."""
    for name in WAREHOUSE_TABLES:
        tables[name].createOrReplaceTempView(name)
    for view, build in SERIES_VIEWS.items():
        build(tables).createOrReplaceTempView(view)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str, location: str) -> DataFrame:
    """Write the four warehouse tables into ``namespace`` (stored under ``location``), replacing earlier
    versions, and register them and the four series views by name.

    Returns ``name, kind, row_count`` read back by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    for name in WAREHOUSE_TABLES:
        tables[name].write.mode("overwrite").format("parquet").saveAsTable(f"{namespace}.{name}")
    register_views({name: spark.table(f"{namespace}.{name}") for name in WAREHOUSE_TABLES})
    counts = [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("name"), F.lit("table").alias("kind"), "row_count") for n in WAREHOUSE_TABLES]
    counts += [spark.table(v).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(v).alias("name"), F.lit("view").alias("kind"), "row_count") for v in SERIES_VIEWS]
    return reduce(DataFrame.unionByName, counts)


def publish_tables_job(spark: SparkSession, root: str, namespace: str = "lineops_wh") -> DataFrame:
    t = load_tables(spark, root)
    location = work_dir(spark, "publish_tables") + f"/{namespace}.db"
    return publish_tables(spark, {n: t.table(n) for n in WAREHOUSE_TABLES}, namespace, location)


# --- wide fact table ---------------------------------------------------------

ENRICHED_COLUMNS = [
    "task_date", "start_time", "scheduled_end_time", "actual_end_time", "task_id", "employee_id", "bike_unit_id",
    "task_name", "dept_id", "dept_name", "duration_min", "duration_sec", "variance_min", "status",
]


def write_enriched_task_log(spark: SparkSession, log: DataFrame, task_type: DataFrame, employee: DataFrame,
                            department: DataFrame, table_dir: str) -> DataFrame:
    """Write the wide fact table partitioned by month, as a new committed version, and read it back.

    Partitioning by month keeps file counts modest while letting date filters
    prune whole months.
    """
    wide = dims.enriched_task_log(log, task_type, employee, department).withColumn(
        "month", F.date_format("task_date", "yyyy-MM"))
    path = store.commit_version(spark, table_dir, {"data": wide}, partition_by={"data": ["month"]})
    return store.read_part(spark, path, "data").select(*ENRICHED_COLUMNS)


def enriched_task_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return write_enriched_task_log(spark, t.task_log, t.task_type, t.employee, t.department,
                                   work_dir(spark, "enriched_task_log") + "/table")


# --- daily summary table --------------------------------------------------------

KPI_COLUMNS = ["task_date", "task_rows", "bikes_completed", "on_time_pct", "avg_duration_min", "active_employees", "open_rows"]
KPI_SCHEMA = T.StructType([
    T.StructField("task_rows", T.LongType()),
    T.StructField("bikes_completed", T.LongType()),
    T.StructField("on_time_pct", T.DoubleType()),
    T.StructField("avg_duration_min", T.DoubleType()),
    T.StructField("active_employees", T.LongType()),
    T.StructField("open_rows", T.LongType()),
    T.StructField("task_date", T.DateType()),
])


def write_daily_kpis(kpis: DataFrame, table_dir: str) -> None:
    """Write daily rows into the summary table partitioned by date, replacing only the dates present.

    Rows are shuffled by date first so each date partition is written by one
    task as one file.
    """
    store.write_partitions(kpis.select(*KPI_COLUMNS).repartition("task_date"), table_dir, ["task_date"])


def read_daily_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The daily summary table; dates emptied by a load are stored as zero-row markers and left out."""
    return spark.read.schema(KPI_SCHEMA).parquet(table_dir).where(F.col("task_rows") > 0).select(*KPI_COLUMNS)


def daily_kpis_table(spark: SparkSession, log: DataFrame, table_dir: str) -> DataFrame:
    """Build (or rebuild) the daily summary table from a whole log.

    A first build writes all date partitions in one plain write; rebuilding an
    existing table replaces its date partitions.
    """
    kpis = reports.daily_kpis(log).select(*KPI_COLUMNS).repartition("task_date")
    if store.path_exists(spark, table_dir):
        write_daily_kpis(kpis, table_dir)
    else:
        kpis.write.mode("errorifexists").partitionBy("task_date").parquet(table_dir)
    return read_daily_kpis(spark, table_dir)


def daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_kpis_table(spark, load_tables(spark, root).task_log, work_dir(spark, "daily_kpis") + "/table")


def refresh_daily_kpis(spark: SparkSession, state_dir: str, kpi_dir: str) -> DataFrame:
    """Recompute the summary rows of the dates changed by loads not yet applied, and only those.

    Each committed load lists the dates it touched. Dates changed since the
    last applied load are recomputed from the newest log (a semi-join on the
    changed dates, so a date-partitioned log is pruned to them) and written
    with dynamic partition overwrite; a date left with no rows gets a
    zero-row marker. The applied load number is recorded last, so a stopped
    refresh redoes the same dates and ends with the same table.
    """
    done = store.versions(spark, f"{kpi_dir}_applied")
    applied = done[-1] if done else 0
    pending = [v for v in store.versions(spark, state_dir) if v > applied]
    if not pending:
        return read_daily_kpis(spark, kpi_dir)
    changed = reduce(DataFrame.unionByName, [
        spark.read.schema(load.CHANGED_DATES).parquet(f"{state_dir}/v{v:010d}/changed") for v in pending
    ]).distinct()
    newest = store.read_part(spark, f"{state_dir}/v{pending[-1]:010d}", "table", TASK_LOG)
    fresh = reports.daily_kpis(newest.join(changed, "task_date", "left_semi"))
    empty = changed.join(fresh.select("task_date"), "task_date", "left_anti").select(
        "task_date", F.lit(0).cast("long").alias("task_rows"), F.lit(0).cast("long").alias("bikes_completed"),
        F.lit(None).cast("double").alias("on_time_pct"), F.lit(None).cast("double").alias("avg_duration_min"),
        F.lit(0).cast("long").alias("active_employees"), F.lit(0).cast("long").alias("open_rows"),
    )
    write_daily_kpis(fresh.select(*KPI_COLUMNS).unionByName(empty), kpi_dir)
    for v in range(applied + 1, pending[-1] + 1):
        store.commit_version(spark, f"{kpi_dir}_applied", {"data": spark.createDataFrame([(v,)], "load_version int")})
    return read_daily_kpis(spark, kpi_dir)


def refresh_daily_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the summary over the given log, load the staged drops, then refresh only the changed dates."""
    t = load_tables(spark, root)
    work = work_dir(spark, "refresh_daily_kpis")
    daily_kpis_table(spark, t.task_log, f"{work}/kpis")
    load.load_task_log_files(spark, f"{work}/state", t.stage_lines, t.task_log)
    return refresh_daily_kpis(spark, f"{work}/state", f"{work}/kpis")


# --- staged loads --------------------------------------------------------------

def load_task_log_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return load.load_task_log_files(spark, work_dir(spark, "load_task_log_files") + "/state", t.stage_lines, t.task_log)


def load_employee_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return load.load_employee_files(spark, work_dir(spark, "load_employee_files") + "/state", t.stage_lines, t.employee)


# --- forecast run history ------------------------------------------------------

RUN_PARTITIONS = ["forecast_name", "run_id"]


def write_runs(runs: DataFrame, history_dir: str) -> None:
    """Write runs into the history, replacing only the (forecast, run) partitions they hold."""
    store.write_partitions(
        runs.select(*forecast.RUN_COLUMNS).withColumn("run_id", store.run_id()), history_dir, RUN_PARTITIONS
    )


def read_runs(spark: SparkSession, history_dir: str) -> DataFrame:
    schema = T.StructType([f for f in FORECAST_RUN.fields if f.name != "forecast_name"]
                          + [T.StructField("forecast_name", T.StringType()), T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(history_dir).select(*forecast.RUN_COLUMNS)


def store_forecast_run(spark: SparkSession, history_dir: str, forecast_name: str, run_timestamp: dt.datetime,
                       rows: DataFrame) -> DataFrame:
    """Store one forecast's rows as run ``run_timestamp``; earlier runs are not rewritten and a retried
    run replaces its own partial rows. Returns the whole history."""
    sid = F.col("series_id") if "series_id" in rows.columns else F.lit(None).cast("string")
    stamped = rows.select(
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"), F.lit(forecast_name).alias("forecast_name"),
        sid.cast("string").alias("series_id"), "ts", "forecast", "lower_bound", "upper_bound",
    )
    write_runs(stamped, history_dir)
    return read_runs(spark, history_dir)


def import_history(spark: SparkSession, runs: DataFrame, history_dir: str) -> None:
    """Start a history folder from existing stored runs, kept as given (repeats included)."""
    write_runs(runs, history_dir)


def store_forecast_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a fresh daily bike-output forecast as a new run after the given history."""
    t = load_tables(spark, root)
    history = work_dir(spark, "store_forecast_run") + "/history"
    import_history(spark, t.forecast_run, history)
    return store_forecast_run(spark, history, "bike_output", RUN_TIMESTAMP, forecast.forecast_bike_output(t.task_log))


def forecast_refresh(spark: SparkSession, history_dir: str, run_timestamp: dt.datetime, log: DataFrame,
                     employee: DataFrame, department: DataFrame, task_type: DataFrame) -> DataFrame:
    """Rebuild the four series, refit the four models and store all forecasts as one run; returns the run."""
    rows = forecast.all_forecasts(log, employee, department, task_type).select(
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"), "*")
    write_runs(rows, history_dir)
    return read_runs(spark, history_dir).where(F.col("run_timestamp") == F.lit(run_timestamp).cast("timestamp"))


def forecast_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    history = work_dir(spark, "forecast_refresh") + "/history"
    import_history(spark, t.forecast_run, history)
    return forecast_refresh(spark, history, RUN_TIMESTAMP, t.task_log, t.employee, t.department, t.task_type)


# --- quarantine and clean log ---------------------------------------------------

def write_quarantine(spark: SparkSession, log: DataFrame, task_type: DataFrame, employee: DataFrame,
                     table_dir: str) -> DataFrame:
    """Flag the log once and commit it as one version partitioned by ``fit``: the clean rows (repeats
    kept) and the quarantined rows with their reasons. Returns the quarantined rows read back."""
    flagged = quality.flag_task_log(log, task_type, employee).withColumn("fit", F.size("reasons") == 0)
    path = store.commit_version(spark, table_dir, {"rows": flagged}, partition_by={"rows": ["fit"]})
    return _quarantine_rows(spark, path, quality.QUARANTINE_SCHEMA, fit=False)


def _quarantine_rows(spark: SparkSession, path: str, schema: T.StructType, fit: bool) -> DataFrame:
    """One side of a committed quarantine run; a side without rows has no folder and reads as empty."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("fit", T.BooleanType())])).parquet(f"{path}/rows")
    return rows.where(F.col("fit") == fit).select(*[f.name for f in schema.fields])


def read_clean_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean task log of the newest committed quarantine run."""
    path = store.current_version_path(spark, table_dir)
    return _quarantine_rows(spark, path, TASK_LOG, fit=True)


def quarantine_task_log_job(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return write_quarantine(spark, t.task_log, t.task_type, t.employee, work_dir(spark, "quarantine_task_log") + "/table")


# --- history, coverage and repaired log -------------------------------------------

def employee_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the staged employee files over the employee table and write every version of each record."""
    t = load_tables(spark, root)
    versions = history.employee_history(t.employee, load.employee_changes(t.stage_lines))
    return store.replace_table(spark, versions, work_dir(spark, "employee_history") + "/table")


def shift_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Planned against worked employees per department and date; the idle employee-days are written as a table."""
    t = load_tables(spark, root)
    work = work_dir(spark, "shift_coverage")
    days = store.replace_table(spark, staffing.employee_days(t.shift_roster, t.task_log), f"{work}/employee_days")
    store.replace_table(spark, staffing.idle_days(days, t.employee, t.department), f"{work}/idle_days")
    return staffing.shift_coverage(days, t.employee, t.department)


def repair_task_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one trusted row per bike and task, and the unfit rows with their reasons, as one version."""
    t = load_tables(spark, root)
    return write_repaired_log(spark, t.task_log, t.task_type, work_dir(spark, "repair_task_log") + "/table")


def write_repaired_log(spark: SparkSession, log: DataFrame, task_type: DataFrame, table_dir: str) -> DataFrame:
    """Commit the repaired log and the quarantined rows together; returns the repaired log read back."""
    dated = bikes.dated_task_log(log, task_type)
    path = store.commit_version(spark, table_dir, {
        "rows": bikes.trusted_rows(dated), "quarantine": dated.where(F.col("reason").isNotNull())})
    return store.read_part(spark, path, "rows")


def bike_build_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one build record per bike as a table and return it."""
    t = load_tables(spark, root)
    records = bikes.bike_build_records(bikes.repair_task_log(t.task_log, t.task_type, by_unit=True), t.task_type)
    return store.replace_table(spark, records, work_dir(spark, "bike_build_records") + "/table")
