"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the tables as
``<name>.parquet`` and returns a lazy DataFrame; nothing runs until the caller
acts on it. Parameters default to the line's standard values (final step T14,
a 540-minute shift, the alert thresholds) and the reporting date
``REPORT_DATE``, the first day after the logged year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lineops.operators import (
    alerts, approx, bikes, dims, forecast, metrics, monitor, process, quality, ranking, reports, resolve, series, shifts, staffing,
)
from lineops.sources import stage
from lineops.sources.tables import load_tables

# Reporting date of the shipped jobs: the first day after the logged year. Pass as_of for any other.
REPORT_DATE = dt.date(2024, 1, 1)

# First days of the two quarters compared by default: the first and the third of 2023.
QUARTER_A = dt.date(2023, 1, 1)
QUARTER_B = dt.date(2023, 7, 1)

# The months whose on-time rates are compared by default, and the department that is broken down by task.
MONTH_A = dt.date(2023, 11, 1)
MONTH_B = dt.date(2023, 12, 1)
DEPARTMENT = "DRIV"


# --- data quality -----------------------------------------------------------

def check_columns(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.check_columns(t.department, t.employee, t.task_type, t.task_log)


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.check_keys(t.department, t.employee, t.task_type, t.task_log)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.check_references(t.department, t.employee, t.task_type, t.task_log)


def quarantine_task_log(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return quality.quarantine_task_log(t.task_log, t.task_type, t.employee)


def dedupe_task_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.dedupe_task_log(load_tables(spark, root).task_log)


# --- series -----------------------------------------------------------------

def v_daily_bike_output(spark: SparkSession, root: str) -> DataFrame:
    return series.v_daily_bike_output(load_tables(spark, root).task_log)


def v_weekly_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    return series.v_weekly_on_time_rate(load_tables(spark, root).task_log)


def v_task_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    return series.v_task_duration_daily(load_tables(spark, root).task_log)


def v_dept_daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return series.v_dept_daily_throughput(t.task_log, t.employee, t.department)


# --- descriptive reports ----------------------------------------------------

def output_by_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.output_by_period(load_tables(spark, root).task_log)


def avg_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.avg_cycle_time(load_tables(spark, root).task_log)


def bike_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.bike_cycle_time(load_tables(spark, root).task_log)


def tasks_logged(spark: SparkSession, root: str) -> DataFrame:
    return reports.tasks_logged(load_tables(spark, root).task_log)


def on_time_by_task(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.on_time_by_task(t.task_log, t.task_type)


def delay_by_task(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.delay_by_task(t.task_log, t.task_type)


def variance_trend(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.variance_trend(t.task_log, t.employee, t.department)


def task_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.task_duration_stats(t.task_log, t.task_type)


def duration_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.duration_vs_baseline(t.task_log, t.task_baseline)


def employee_daily_tasks(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_daily_tasks(load_tables(spark, root).task_log)


def employee_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_scorecard(load_tables(spark, root).task_log)


def employee_utilization(spark: SparkSession, root: str) -> DataFrame:
    return reports.employee_utilization(load_tables(spark, root).task_log)


def employees_below_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.employees_below_rate(load_tables(spark, root).task_log)


def department_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.department_scorecard(t.task_log, t.employee, t.department)


def department_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.department_utilization(t.task_log, t.employee, t.department)


def bottleneck_department(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.bottleneck_department(t.task_log, t.employee, t.department)


def headcount(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.headcount(t.employee, t.department)


def gender_split(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.gender_split(t.employee, t.department)


def age_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.age_by_department(t.employee, t.department, REPORT_DATE)


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.employee_directory(t.employee, t.department, REPORT_DATE)


def weekday_pattern(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekday_pattern(load_tables(spark, root).task_log)


def monthly_on_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_on_time_trend(load_tables(spark, root).task_log)


def compare_quarters(spark: SparkSession, root: str) -> DataFrame:
    return reports.compare_periods(load_tables(spark, root).task_log, QUARTER_A, QUARTER_B)


def department_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.department_tasks(t.task_log, t.employee, t.department)


def worst_department_drilldown(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.worst_department_drilldown(t.task_log, t.employee, t.department)


def task_employee_drilldown(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.task_employee_drilldown(t.task_log, t.employee, t.department, REPORT_DATE)


def metrics_cube(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.metrics_cube(t.task_log, t.employee, t.department, t.task_type)


def query_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Example question: on-time percent, mean duration and late rows by department name and quarter."""
    t = load_tables(spark, root)
    return metrics.query_metrics(
        t.task_log, ["on_time_pct", "avg_duration", "late_rows", "row_count"], by=["dept_name", "quarter"],
        task_type=t.task_type, employee=t.employee, department=t.department,
    )


def unfinished_bikes(spark: SparkSession, root: str) -> DataFrame:
    return reports.unfinished_bikes(load_tables(spark, root).task_log)


def daily_kpis_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_kpis(load_tables(spark, root).task_log)


def weekly_output_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_output_change(load_tables(spark, root).task_log)


def period_task_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.period_task_scorecard(t.task_log, t.task_type, REPORT_DATE)


def enriched_task_log_frame(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return dims.enriched_task_log(t.task_log, t.task_type, t.employee, t.department)


# --- rankings ---------------------------------------------------------------

def rank_tasks_by_duration(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.rank_tasks_by_duration(t.task_log, t.task_type)


def top_employees_on_time(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_employees_on_time(load_tables(spark, root).task_log)


def slowest_employees_per_department(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.slowest_employees_per_department(t.task_log, t.employee, t.department)


def best_and_worst_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return ranking.best_and_worst_tasks(t.task_log, t.task_type)


# --- alerts -----------------------------------------------------------------

def check_task_on_time(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return monitor.check_task_on_time(t.task_log, t.task_type, REPORT_DATE)


def check_task_duration(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return monitor.check_task_duration(t.task_log, t.task_baseline, REPORT_DATE)


def check_utilization(spark: SparkSession, root: str) -> DataFrame:
    return monitor.check_utilization(load_tables(spark, root).task_log, REPORT_DATE)


def check_department_drop(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return monitor.check_department_drop(t.task_log, t.employee, t.department, REPORT_DATE)


def check_daily_output(spark: SparkSession, root: str) -> DataFrame:
    return monitor.check_daily_output(load_tables(spark, root).task_log, REPORT_DATE)


def health_report(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return monitor.health_report(t.task_log, t.task_type, t.task_baseline, t.employee, t.department, REPORT_DATE)


def staffing_vs_week(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.staffing_vs_week(t.task_log, t.employee, t.department)


def daily_output_outliers(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_output_outliers(load_tables(spark, root).task_log)


# --- forecasts ----------------------------------------------------------------

def fit_forecast_models(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return forecast.fit_all_models(t.task_log, t.employee, t.department, t.task_type)


def forecast_bike_output(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_bike_output(load_tables(spark, root).task_log)


def forecast_on_time_rate(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_on_time_rate(load_tables(spark, root).task_log)


def forecast_task_duration(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return forecast.forecast_task_duration(t.task_log, t.task_type)


def forecast_dept_throughput(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return forecast.forecast_dept_throughput(t.task_log, t.employee, t.department)


def latest_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    return forecast.latest_forecast_run(load_tables(spark, root).forecast_run)


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_summary(load_tables(spark, root).forecast_run)


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return forecast.forecast_backtest(t.forecast_run, t.task_log, t.employee, t.department)


def forecast_run_audit(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_run_audit(load_tables(spark, root).forecast_run)


# --- process graph -------------------------------------------------------------

def task_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    return process.task_prerequisites(load_tables(spark, root).task_type)


def prerequisite_closure(spark: SparkSession, root: str) -> DataFrame:
    return process.prerequisite_closure(process.task_prerequisites(load_tables(spark, root).task_type))


def parallel_tasks(spark: SparkSession, root: str) -> DataFrame:
    tt = load_tables(spark, root).task_type
    return process.parallel_tasks(tt, process.prerequisite_closure(process.task_prerequisites(tt)))


def critical_path(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    edges = process.task_prerequisites(t.task_type)
    return process.critical_path(t.task_type, t.task_baseline, edges, process.prerequisite_closure(edges))


# --- name resolution -----------------------------------------------------------

def resolve_aliases(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return resolve.resolve_aliases(t.entity_mention, t.task_type, t.department)


def resolve_entities(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return resolve.resolve_entities(t.entity_mention, t.employee, t.task_type, t.department)


# --- approximate aggregates ----------------------------------------------------

def approx_daily_bikes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_bikes(load_tables(spark, root).task_log)


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return approx.approx_duration_quantiles(t.task_log, t.task_type)


def approx_weekly_staffing(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return approx.approx_weekly_staffing(t.task_log, t.employee, t.department)


# --- stage -----------------------------------------------------------------------

def parse_task_log_lines(spark: SparkSession, root: str) -> DataFrame:
    return stage.parse_task_log_lines(load_tables(spark, root).stage_lines)


def stage_file_report(spark: SparkSession, root: str) -> DataFrame:
    return stage.stage_file_report(load_tables(spark, root).stage_lines)


def task_handoff_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_handoff_gaps(load_tables(spark, root).task_log)


def tasks_by_hour(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.tasks_by_hour(t.task_log, t.employee, t.department)


# --- changes and alerts over time --------------------------------------------------

def task_duration_shifts(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return shifts.task_duration_shifts(t.task_log, t.task_type)


def on_time_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return shifts.on_time_change_drivers(t.task_log, t.task_type, MONTH_A, MONTH_B)


def cycle_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.cycle_time_trend(load_tables(spark, root).task_log)


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return alerts.alert_episodes(t.task_log, t.task_type, t.task_baseline)


def alert_evidence(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return alerts.alert_evidence(t.task_log, t.task_type, t.employee, t.department, REPORT_DATE)


def department_task_breakdown(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return reports.department_task_breakdown(t.task_log, t.employee, t.department, t.task_type, DEPARTMENT)


# --- single bikes --------------------------------------------------------------------

def night_shift_cycle_time(spark: SparkSession, root: str) -> DataFrame:
    return bikes.night_shift_cycle_time(load_tables(spark, root).task_log)


def rework_bikes(spark: SparkSession, root: str) -> DataFrame:
    return bikes.rework_bikes(load_tables(spark, root).task_log)


def precedence_violations(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return bikes.precedence_violations(t.task_log, t.task_type)


def work_in_progress(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return bikes.work_in_progress(bikes.repair_task_log(t.task_log, t.task_type))


def fair_employee_speed(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return staffing.fair_employee_speed(bikes.repair_task_log(t.task_log, t.task_type), t.employee, t.department)


def parallel_build_savings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return bikes.parallel_build_savings(bikes.repair_task_log(t.task_log, t.task_type), t.task_type)


def staffing_plan(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    repaired = bikes.repair_task_log(t.task_log, t.task_type)
    return staffing.staffing_plan(t.forecast_run, repaired, t.shift_roster, t.employee, t.department)


def peer_pairings(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return staffing.peer_pairings(t.task_log, t.task_type, t.shift_roster)
