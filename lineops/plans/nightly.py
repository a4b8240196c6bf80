"""The nightly run: loads, daily summary, forecasts and health report as one job that can be stopped and run again.

Each step leaves a committed result and then a line in the progress list with what it worked from: the versions of
the loaded tables and the run's dates. A later run with the same inputs takes the result as it is; a step that was
stopped half way has no line and is done again, which replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.operators import monitor
from lineops.plans import tables
from lineops.session import work_dir
from lineops.sources import load, store
from lineops.sources.tables import Tables, load_tables

PROGRESS = "step string, inputs string"


def _once(spark: SparkSession, state: str, step: str, inputs: str, work: Callable[[], object]) -> None:
    """Does ``work`` unless the last finished run of ``step`` had the same ``inputs``."""
    done = f"{state}/progress/{step}"
    last = store.read_table_version(spark, done)
    if last is None or last.first().inputs != inputs:
        work()
        store.replace_table(spark, spark.createDataFrame([(step, inputs)], PROGRESS), done)


def nightly_run(spark: SparkSession, state: str, t: Tables, as_of: dt.date | None = None,
                run_timestamp: dt.datetime | None = None) -> DataFrame:
    """Bring everything under ``state`` up to date with the stage and return the health report for ``as_of``.

    Loads the staged task-log and employee files once each, with rejected lines in the loads' quarantine; refreshes
    the daily summary; stores the four forecasts as the run ``run_timestamp`` and keeps earlier runs; and writes the
    health report. ``as_of`` is the day after the last logged date and ``run_timestamp`` its midnight unless given.
    """
    log = load.load_task_log_files(spark, f"{state}/task_log", t.stage_lines, t.task_log)
    staff = load.load_employee_files(spark, f"{state}/employee", t.stage_lines, t.employee)
    if as_of is None:
        as_of = log.agg(F.date_add(F.max("task_date"), 1)).first()[0]
    if as_of is None:
        raise ValueError("the task log is empty, so as_of must be given")
    run_timestamp = run_timestamp or dt.datetime.combine(as_of, dt.time())
    loaded = f"{store.current_version_path(spark, f'{state}/task_log')} {store.current_version_path(spark, f'{state}/employee')}"

    _once(spark, state, "first_summary", "", lambda: tables.daily_kpis_table(spark, t.task_log, f"{state}/daily_kpis"))
    tables.refresh_daily_kpis(spark, f"{state}/task_log", f"{state}/daily_kpis")
    _once(spark, state, "earlier_forecasts", "", lambda: tables.import_history(spark, t.forecast_run, f"{state}/forecasts"))
    _once(spark, state, "forecasts", f"{loaded} {run_timestamp}", lambda: tables.forecast_refresh(
        spark, f"{state}/forecasts", run_timestamp, log, staff, t.department, t.task_type))
    _once(spark, state, "health", f"{loaded} {as_of}", lambda: store.replace_table(spark, monitor.health_report(
        log, t.task_type, t.task_baseline, staff, t.department, as_of), f"{state}/health_report"))
    return store.read_table_version(spark, f"{state}/health_report")


def nightly_run_job(spark: SparkSession, root: str) -> DataFrame:
    return nightly_run(spark, work_dir(spark, "nightly_run"), load_tables(spark, root))
