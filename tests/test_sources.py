"""CSV round trip, published tables, stored forecast runs and entity filters."""

import datetime as dt

from pyspark.sql import functions as F

from lineops.operators import dims, forecast, series
from lineops.plans import tables as T
from lineops.sources import csv, store
from lineops.sources.tables import TASK_LOG, load_tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


def test_csv_round_trip(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    path = str(tmp_path / "log")
    csv.write_csv(t.task_log, path, "task_log")
    back = csv.load_csv(spark, path, "task_log")
    assert back.where(~F.col("ok")).count() == 0
    cols = [f.name for f in TASK_LOG.fields]
    assert_same_rows(rows_of_spark(back.select(*cols)), rows_of_spark(t.task_log.select(*cols)), "csv")


def test_csv_rejects_malformed_values(spark, tmp_path):
    # Made-up CSV lines: a bad minute, a bad month, a missing field, NULL tokens and a quoted comma.
    p = tmp_path / "in"
    p.mkdir()
    (p / "a.csv").write_text(
        "task_date,start_time,scheduled_end_time,actual_end_time,task_id,employee_id,bike_unit_id\n"
        "2024-01-02,08:61:00,08:10:00,08:09:00,T1,100-00001,BU-1\n"
        "2024-13-02,08:00:00,08:10:00,08:09:00,T2,100-00001,BU-2\n"
        "2024-01-02,08:00:00,08:10:00,08:09:00,T3,100-00001\n"
        "2024-01-02,08:00:00,08:10:00,NULL,\"T,4\",null,BU-4\n"
        "2024-01-02,08:00:00,08:10:00,,T5,100-00001,BU-5\n"
    )
    rows = {r.bike_unit_id or r.error: r for r in csv.load_csv(spark, str(p), "task_log").collect()}
    assert rows["BU-4"].ok and rows["BU-4"].task_id == "T,4" and rows["BU-4"].employee_id is None
    assert rows["BU-5"].ok and rows["BU-5"].actual_end_time is None
    assert sum(1 for r in rows.values() if not r.ok) == 3


def test_published_tables_read_back(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    out = {r.name: r for r in T.publish_tables_job(spark, data_dir("sf0.001")).collect()}
    assert out["task_log"].row_count == t.task_log.count() and out["task_log"].kind == "table"
    assert out["v_daily_bike_output"].row_count == series.v_daily_bike_output(t.task_log).count()
    assert spark.table("lineops_wh.employee").schema == t.employee.schema
    again = {r.name: r.row_count for r in T.publish_tables_job(spark, data_dir("sf0.001")).collect()}
    assert again == {k: v.row_count for k, v in out.items()}
    assert spark.sql("SELECT count(*) FROM v_weekly_on_time_rate").first()[0] == out["v_weekly_on_time_rate"].row_count


def test_store_run_is_append_only_and_retry_safe(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.001"))
    hist = str(tmp_path / "history")
    T.import_history(spark, t.forecast_run, hist)
    fc = forecast.forecast_bike_output(t.task_log)
    ts = dt.datetime(2024, 1, 1, 6, 0, 0)
    T.store_forecast_run(spark, hist, "bike_output", ts, fc.limit(3))
    after = T.store_forecast_run(spark, hist, "bike_output", ts, fc)
    assert after.count() == t.forecast_run.count() + 30
    latest = forecast.latest_forecast_run(after).where("forecast_name = 'bike_output'")
    assert latest.count() == 30 and latest.select("run_timestamp").distinct().first()[0] == ts
    older = after.where(F.col("run_timestamp") != F.lit(ts))
    assert_same_rows(rows_of_spark(older), rows_of_spark(t.forecast_run.select(*forecast.RUN_COLUMNS)), "history kept")


def test_versioned_table_keeps_old_version_until_commit(spark, tmp_path):
    d = str(tmp_path / "t")
    a = store.replace_table(spark, spark.range(3).toDF("x"), d)
    assert a.count() == 3
    b = store.replace_table(spark, spark.range(5).toDF("x"), d)
    assert b.count() == 5 and store.versions(spark, d) == [1, 2]
    assert store.read_table_version(spark, d).count() == 5


def test_filter_entities_and_dimensions(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rows = dims.filter_entities(t.task_log, t.employee, t.department, task_ids=["T8"], dept_ids=["DRIV"])
    assert rows.count() > 0 and {r.task_id for r in rows.select("task_id").distinct().collect()} == {"T8"}
    names = dims.select_dimensions(t.department, "department", ["dept_id", "dept_name"])
    assert names.columns == ["dept_id", "dept_name"] and names.count() == t.department.count()
    o = series.ordered_series(forecast.forecast_task_duration(t.task_log, t.task_type), forecast=True).collect()
    assert [(r.series_id, r.ts) for r in o] == sorted((r.series_id, r.ts) for r in o)


def test_quarantine_job_writes_clean_log(spark, tmp_path):
    from lineops.operators import quality

    t = load_tables(spark, data_dir("odd"))
    d = str(tmp_path / "q")
    bad = T.write_quarantine(spark, t.task_log, t.task_type, t.employee, d)
    clean = T.read_clean_log(spark, d)
    assert bad.count() + clean.count() == t.task_log.count()
    assert_same_rows(rows_of_spark(bad), rows_of_spark(quality.quarantine_task_log(t.task_log, t.task_type, t.employee)),
                     "quarantine")
