"""Employee versions against a replay in plain Python, and the nightly run against its parts, stopped and run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lineops.operators import monitor
from lineops.operators.history import employee_history
from lineops.plans import nightly, tables
from lineops.sources import load, store
from lineops.sources.tables import EMPLOYEE, load_tables
from tests.conftest import data_dir

COLUMNS = [f.name for f in EMPLOYEE.fields]


def replayed(start, changes):
    """Versions as lists of record, from, to; ``changes`` are (staged_at, file_name, line_no, record)."""
    versions = [[r, None, None] for r in set(start)]
    last = {}
    for at, name, line, record in sorted(changes, key=lambda c: c[:3]):
        last[at, record[0]] = record
    for (at, employee), record in sorted(last.items()):
        current = [v for v in versions if v[0][0] == employee and v[2] is None]
        for v in current:
            if v[0] != record:
                v[2] = at
        if record not in [v[0] for v in current]:
            versions.append([record, at, None])
    return sorted(((*r, a, b) for r, a, b in versions), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_replay(spark, folder):
    t = load_tables(spark, data_dir(folder))
    changes = [(r.staged_at, r.file_name, r.line_no, tuple(r[c] for c in COLUMNS)) for r in load.employee_changes(t.stage_lines).collect()]
    want = replayed([tuple(r) for r in t.employee.collect()], changes)
    got = tables.employee_history_job(spark, data_dir(folder))
    assert sorted((tuple(r) for r in got.collect()), key=str) == want
    # Current versions are the rows that a load of the same files leaves.
    current = got.where("valid_to IS NULL").select(*COLUMNS)
    loaded = tables.load_employee_files_job(spark, data_dir(folder)).distinct()
    assert current.exceptAll(loaded).isEmpty() and loaded.exceptAll(current).isEmpty()


def test_returning_repeated_and_competing_records(spark):
    """Made-up records: a transfer and back, a line that changes nothing, and two lines of one moment."""
    person = lambda i, dept: (i, "Ann", "Lee", "a@example.org", None, dt.date(1990, 1, 1), dept)
    start = [person("1", "FRM"), person("1", "FRM"), person("2", "FRM"), person("2", None), person("3", "WHL")]
    at = lambda d: dt.datetime(2024, 1, d)
    changes = [(at(1), "a", 2, person("1", "FRM")), (at(2), "b", 2, person("1", "WHL")), (at(3), "c", 2, person("1", "FRM")),
               (at(1), "a", 3, person("2", None)), (at(2), "b", 3, person("2", "PACK")), (at(2), "b", 4, person("2", None)),
               (at(4), "d", 2, person("4", "FQC"))]
    lines = spark.createDataFrame([(*c[:3], *c[3]) for c in changes],
                                  "staged_at timestamp, file_name string, line_no int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EMPLOYEE))
    got = employee_history(spark.createDataFrame(start, EMPLOYEE), lines)
    assert sorted((tuple(r) for r in got.collect()), key=str) == replayed(start, changes)


def test_nightly_run_can_be_stopped_and_repeated(spark, tmp_path, monkeypatch):
    t, state = load_tables(spark, data_dir("sf0.001")), str(tmp_path)

    def stopped(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "forecast_refresh", stopped)
        with pytest.raises(KeyboardInterrupt):
            nightly.nightly_run(spark, state, t)
    first = nightly.nightly_run(spark, state, t)
    log = load.load_task_log_files(spark, f"{state}/task_log", t.stage_lines, t.task_log)
    staff = load.load_employee_files(spark, f"{state}/employee", t.stage_lines, t.employee)
    as_of = log.agg(F.max("task_date")).first()[0] + dt.timedelta(days=1)
    want = monitor.health_report(log, t.task_type, t.task_baseline, staff, t.department, as_of)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(first) == rows(want)
    kpis = tables.read_daily_kpis(spark, f"{state}/daily_kpis")
    assert rows(kpis.where("task_rows > 0")) == rows(tables.reports.daily_kpis(log).select(kpis.columns))
    runs = tables.read_runs(spark, f"{state}/forecasts")
    earlier = t.forecast_run.distinct().count()
    assert runs.where(F.col("run_timestamp") == F.lit(as_of).cast("timestamp")).select("forecast_name").distinct().count() == 4
    before = runs.count(), store.versions(spark, f"{state}/health_report")
    assert before[0] > earlier > 0
    # With nothing new on the stage another run writes nothing.
    assert rows(nightly.nightly_run(spark, state, t)) == rows(first)
    assert before == (tables.read_runs(spark, f"{state}/forecasts").count(), store.versions(spark, f"{state}/health_report"))
