"""Physical plans: filters reach the Parquet scan, columns are pruned, no row-at-a-time Python runs."""

import datetime as dt

from lineops.operators import monitor, reports, series
from lineops.plans import jobs
from lineops.sources.tables import load_tables
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_final_step_filter_and_columns_reach_the_scan(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan_of(series.v_daily_bike_output(t.task_log))
    assert "PushedFilters: [IsNotNull(task_id), EqualTo(task_id,T14)]" in p
    assert "ReadSchema: struct<task_date:date,task_id:string,bike_unit_id:string>" in p


def test_trailing_window_is_pushed_to_the_scan(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan_of(monitor.check_task_on_time(t.task_log, t.task_type, dt.date(2024, 1, 1)))
    assert "GreaterThanOrEqual(task_date,2023-12-25)" in p and "LessThan(task_date,2024-01-01)" in p


def test_small_dimensions_are_broadcast(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    p = plan_of(reports.department_scorecard(t.task_log, t.employee, t.department))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_no_row_at_a_time_python_in_any_batch_job(spark):
    root = data_dir("sf0.001")
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
    assert len(names) > 50
    for name in names:
        df = getattr(jobs, name)(spark, root)
        p = plan_of(df)
        assert "BatchEvalPython" not in p, name
        if name not in ("resolve_aliases", "resolve_entities"):
            assert "ArrowEvalPython" not in p, name


def test_forecasts_read_the_log_once(spark):
    for job in (jobs.forecast_bike_output, jobs.forecast_on_time_rate, jobs.forecast_task_duration, jobs.forecast_dept_throughput):
        assert plan_of(job(spark, data_dir("sf0.01"))).count("task_log.parquet") == 1


def test_departments_join_sums_of_the_log(spark):
    for job in (jobs.department_scorecard, jobs.bottleneck_department, jobs.variance_trend, jobs.tasks_by_hour):
        p = plan_of(job(spark, data_dir("sf0.01")))
        assert p.count("task_log.parquet") == 1
        assert "HashAggregate" in p[p.index("Join"):p.index("task_log.parquet")]


def test_longer_log_gives_the_metrics_cube_more_tasks(spark):
    log = spark.range(100).selectExpr(
        "DATE'2023-05-02' AS task_date", "100 AS start_time", "900 AS scheduled_end_time", "CAST(id * 10 AS int) AS actual_end_time",
        "'T1' AS task_id", "'100-1' AS employee_id", "concat('BU-', id % 40) AS bike_unit_id")
    others = (spark.sql("SELECT '100-1' AS employee_id, 'FRM' AS department_id"), spark.sql("SELECT 'FRM' AS dept_id"),
              spark.sql("SELECT 'T1' AS task_id"))
    many, few = reports.metrics_cube(log, *others, share=10), reports.metrics_cube(log, *others)
    assert ", 11), REPARTITION_BY_NUM" in plan_of(many) and ", 1), REPARTITION_BY_NUM" in plan_of(few).replace("SinglePartition", ", 1)")
    assert many.collect() == few.collect() and many.first().distinct_bikes == 40
