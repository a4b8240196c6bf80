"""Awkward lines, dates, filters and reruns; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lineops.operators import dims, metrics, monitor, ranking, reports
from lineops.plans import tables
from lineops.sources import stage, store
from lineops.sources.tables import DEPARTMENT, EMPLOYEE, FORECAST_RUN, TASK_LOG, TASK_TYPE

DAY = dt.date(2023, 12, 29)


@pytest.fixture(scope="module")
def line(spark):
    """A log with one day, two tasks and two departments, and its dimension tables."""
    log = [(DAY, 0, 600, end, task, emp, f"BU-{n}") for n, (end, task, emp) in enumerate(
        [(500, "T1", "100-00001"), (700, "T1", "100-00001"), (600, "T2", "100-00001"), (900, "T1", "100-00002")])]
    employee = [("100-00001", "A", "B", "a@x", "Female", None, "WHL"), ("100-00002", "C", "D", "c@x", "Male", None, "FRM")]
    return (spark.createDataFrame(log, TASK_LOG), spark.createDataFrame(employee, EMPLOYEE),
            spark.createDataFrame([("WHL", "Wheels"), ("FRM", "Frame")], DEPARTMENT),
            spark.createDataFrame([("T1", "One", None), ("T2", "Two", None)], TASK_TYPE))


@pytest.mark.parametrize(("text", "want"), [
    ('a,b,c', ["a", "b", "c"]), ('"a,b",c', ['"a,b"', "c"]), ('x"a,b"y,c', ['x"a,b"y', "c"]), ('"a""b,",,', ['"a""b,"', "", ""]),
    ('a,"b,c', []), ("", [""]), ('a,b\r', ["a", "b"]), ('"' + 'x,' * 500_000 + '",b', ['"' + 'x,' * 500_000 + '"', "b"]),
    ('"' + '""' * 20_000 + '",b', ['"' + '""' * 20_000 + '"', "b"])], ids=range(9))
def test_fields_of_a_line(spark, text, want):
    rows = spark.createDataFrame([(text,)], "line string")
    assert rows.select(stage.raw_fields(rows.line)).first()[0] == want


def test_prior_business_day_long_before(line):
    log, _, _, task_type = line
    got = reports.period_task_scorecard(log, task_type, "2024-06-03").collect()
    assert {(r.period, r.period_start, r.task_id, r.row_count) for r in got} == {
        ("prior_business_day", DAY, "T1", 3), ("prior_business_day", DAY, "T2", 1)}


def test_metrics_filtered_by_another_dimension(line):
    log, employee, department, task_type = line
    got = metrics.query_metrics(log, ["on_time_pct", "row_count"], by=["task_id"], where="dept_id = 'WHL'",
                                task_type=task_type, employee=employee, department=department).collect()
    assert {(r.task_id, float(r.on_time_pct), r.row_count) for r in got} == {("T1", 50.0, 2), ("T2", 100.0, 1)}


@pytest.mark.parametrize(("where", "rows"), [
    ("month = '2023-12-01' AND weekday = 5", 4), ("week = '2023-12-18'", 0), ("year = '2023-01-01' AND quarter < '2023-10-01'", 0),
    ("last_name = 'B' AND status = 'late'", 1), ("age = 34", 1), ("dept_name = 'Wheels' AND task_name = 'One'", 2)])
def test_metrics_filtered_by_what_is_not_stored_in_the_log(line, where, rows):
    log, employee, department, task_type = line
    employee = employee.withColumn("birthday", F.when(F.col("gender") == "Male", F.lit("1990-12-31").cast("date")))
    got = metrics.query_metrics(log, ["row_count"], where=where, task_type=task_type, employee=employee,
                                department=department, as_of="2024-01-01")
    assert got.first()[0] == rows


def test_metrics_by_every_dimension(line):
    log, employee, department, task_type = line
    for names in (list(metrics.DIMENSIONS), *([d] for d in metrics.DIMENSIONS)):
        got = metrics.query_metrics(log, ["row_count"], by=names, task_type=task_type, employee=employee, department=department)
        assert got.columns == [*names, "row_count"]
        assert got.agg(F.sum("row_count")).first()[0] == 4


def test_zero_baseline_has_no_gap(spark):
    rows = spark.createDataFrame([(1.0, 0.0), (3.0, 2.0)], "v double, base double")
    assert [r.pct_gap for r in monitor.flag_outliers(rows, "v", baseline="base").orderBy("v").collect()] == [None, 50.0]


def test_clean_log_gives_empty_quarantine(spark, line, tmp_path):
    log, employee, _, task_type = line
    assert tables.write_quarantine(spark, log, task_type, employee, f"{tmp_path}/q").count() == 0
    assert tables.read_clean_log(spark, f"{tmp_path}/q").count() == log.count()


def test_runs_within_a_second_are_kept(spark, tmp_path):
    for micros in (0, 500_000):
        at = dt.datetime(2024, 1, 1, 6, 0, 0, micros)
        tables.write_runs(spark.createDataFrame([(at, "bike_output", None, DAY, 1.0, 0.0, 2.0)], FORECAST_RUN), f"{tmp_path}/h")
    assert tables.read_runs(spark, f"{tmp_path}/h").select("run_timestamp").distinct().count() == 2


def test_second_writer_of_a_version_fails(spark, tmp_path, monkeypatch):
    one = spark.range(1)
    store.commit_version(spark, f"{tmp_path}/t", {"data": one})
    monkeypatch.setattr(store, "versions", lambda *_: [])
    with pytest.raises(RuntimeError):
        store.commit_version(spark, f"{tmp_path}/t", {"data": one})


def test_joins_keep_rows_with_a_partner(spark, line):
    log, employee, department, task_type = line
    stray = spark.createDataFrame([(DAY, 0, 60, 60, "t1", "100-00009", "x"), (DAY, 0, 60, 60, None, None, "y")], TASK_LOG)
    rows = log.unionByName(stray)
    assert sorted(r.last_name for r in dims.log_with_employee(rows, employee).collect()) == ["B", "B", "B", "D"]
    assert sorted(r.task_name for r in dims.log_with_task(rows, task_type).collect()) == ["One", "One", "One", "Two"]
    moved = employee.unionByName(spark.createDataFrame([("100-00001", "A", "B", "a@x", "Female", None, "FRM"),
                                                        ("100-00003", "E", "F", "e@x", "Male", None, "frm")], EMPLOYEE))
    assert sorted((r.employee_id, r.dept_name) for r in dims.employee_with_department(moved, department).collect()) == [
        ("100-00001", "Frame"), ("100-00001", "Wheels"), ("100-00002", "Frame")]
    assert sorted(r.dept_id for r in dims.log_with_department(rows, moved, department).collect()) == ["FRM"] * 4 + ["WHL"] * 3


def test_change_needs_the_period_before(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = spark.createDataFrame([("a", day(0), 0), ("a", day(7), 4), ("a", day(14), 5), ("a", day(28), 9), ("b", day(7), 1)], "k string, week date, n int")
    got = ranking.period_change(rows, "week", "n", ["k"]).orderBy("k", "week").collect()
    assert [(r.prev_n, r.difference, r.pct_change) for r in got] == [
        (None, None, None), (0, 4, None), (4, 1, 25.0), (None, None, None), (None, None, None)]
