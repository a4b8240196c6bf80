"""Build records, savings by parallel work, the staffing plan and peer pairings against plain-Python versions."""

import datetime as dt
from collections import defaultdict

import pytest

from lineops.operators import bikes, staffing
from lineops.operators.process import task_prerequisites
from lineops.plans import jobs, tables
from lineops.sources.tables import TASK_LOG, TASK_TYPE, load_tables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def line(spark, request):
    root = data_dir(request.param)
    t = load_tables(spark, root)
    return root, t, bikes.repair_task_log(t.task_log, t.task_type).collect()


def test_build_records(spark, line):
    root, t, rows = line
    units = defaultdict(list)
    for r in rows:
        unit = r.bike_unit_id
        while unit and "-REWORK-" in unit:
            unit = unit.rpartition("-REWORK-")[0]
        units[unit].append(r)
    tasks = {r.task_id for r in t.task_type.collect()} - {None}
    got = {r.unit_id: r for r in tables.bike_build_records_job(spark, root).collect()}
    assert got.keys() == units.keys()
    for unit, steps in units.items():
        steps.sort(key=lambda r: (r.started_at, r.task_id, r.bike_unit_id))
        record = got[unit]
        assert [tuple(s) for s in record.steps] == [
            (r.task_id, r.employee_id, r.started_at, r.ended_at, r.ended_at and r.ended_at > r.due_at, r.bike_unit_id != unit) for r in steps]
        assert record.missing_tasks == sorted(tasks - {r.task_id for r in steps})
        assert record.complete == any(r.task_id == "T14" for r in steps)
        assert record.started_at == steps[0].started_at
        assert record.finished_at == max((r.ended_at for r in steps if r.ended_at), default=None)


def test_build_records_move_the_log_once(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    records = bikes.bike_build_records(bikes.repair_task_log(t.task_log, t.task_type, by_unit=True), t.task_type)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(unit_id") == 1 and "hashpartitioning(bike_unit_id" not in plan


def test_parallel_savings(spark, line):
    root, t, rows = line
    tasks = {r.task_id for r in t.task_type.collect()} - {None}
    needed = defaultdict(set)
    for task, before in task_prerequisites(t.task_type).collect():
        if before in tasks - {task}:
            needed[task].add(before)
    by_bike = defaultdict(dict)
    for r in rows:
        by_bike[r.bike_unit_id][r.task_id] = r
    want = set()
    for bike, steps in by_bike.items():
        if {task for task, r in steps.items() if r.ended_at} == tasks:
            def finish(task):
                r = steps[task]
                return max(map(finish, needed[task]), default=0) + int((r.ended_at - r.started_at).total_seconds())
            actual = int((max(r.ended_at for r in steps.values()) - min(r.started_at for r in steps.values())).total_seconds())
            ideal = max(map(finish, tasks))
            want.add((bike, actual, ideal, actual - ideal))
    assert {tuple(r) for r in jobs.parallel_build_savings(spark, root).collect()} == want


def test_savings_of_a_process_with_a_cycle(spark):
    day = dt.date(2023, 5, 31)
    log = spark.createDataFrame([(day, 0, 60, 60, "T1", "e", "b"), (day, 60, 90, 90, "T2", "e", "b")], TASK_LOG)
    for second, want in (("T1", ("b", 90, 90, 0)), (None, ("b", 90, 60, 30))):
        types = spark.createDataFrame([("T1", "", None), ("T2", "", second)], TASK_TYPE)
        assert [tuple(r) for r in bikes.parallel_build_savings(bikes.repair_task_log(log, types), types).collect()] == [want]
    types = spark.createDataFrame([("T1", "", "T2"), ("T2", "", "T1")], TASK_TYPE)
    assert [tuple(r) for r in bikes.parallel_build_savings(bikes.repair_task_log(log, types), types).collect()] == [("b", 90, None, None)]


def test_staffing_plan(spark, line):
    root, t, rows = line
    known = {r.dept_id for r in t.department.collect()} - {None}
    staff = defaultdict(set)
    for r in t.employee.collect():
        if r.department_id in known and r.employee_id is not None:
            staff[r.department_id].add(r.employee_id)
    roster = t.shift_roster.collect()
    shifts = defaultdict(int)
    for r in roster:
        if (r.planned_min or 0) > 0:
            shifts[r.employee_id, r.shift_date] = max(shifts[r.employee_id, r.shift_date], r.planned_min)
    runs = [r for r in t.forecast_run.collect() if r.forecast_name == "dept_throughput"]
    newest = max(r.run_timestamp for r in runs)
    want = {}
    for r in runs:
        if r.run_timestamp == newest and r.series_id in known:
            low, high = want.get((r.series_id, r.ts), (0, 0))
            want[r.series_id, r.ts] = max(low, r.forecast), max(high, r.upper_bound)
    got = {(r.dept_id, r.work_date): r for r in jobs.staffing_plan(spark, root).collect()}
    assert got.keys() == want.keys() and got
    for (dept, day), (forecast, high) in want.items():
        took = [(r.ended_at - r.started_at).total_seconds() / 60 for r in rows if r.ended_at and r.employee_id in staff[dept]]
        pace = sum(took) / len(took) if took else None
        planned = sum(shifts.get((e, day), 0) for e in staff[dept]) if any(r.shift_date == day for r in roster) else None
        r = got[dept, day]
        assert r.planned_min == planned and r.min_per_task == (pace and pytest.approx(pace))
        assert r.needed_min == (pace and pytest.approx(forecast * pace))
        assert r.short == (None if pace is None or planned is None else high * pace > planned)


def test_peers_are_paired_by_rate(spark):
    day = dt.date(2023, 5, 30)
    done = {"a": (0, 4), "b": (2, 4), "c": (2, 4), "d": (4, 4), "e": (19, 20), "away": (4, 4)}
    log = [(day, 0, 60, 60 if i < on else 90, "T1", who, f"{who}{i}") for who, (on, n) in done.items() for i in range(n)]
    log += [(day, 0, 60, 60, "T2", "a", "x"), (day - dt.timedelta(days=9), 0, 60, 60, "T1", "a", "y")]
    roster = spark.createDataFrame([(who, day + dt.timedelta(days=2), 0 if who == "away" else 480) for who in done],
                                   "employee_id string, shift_date date, planned_min int")
    types = spark.createDataFrame([("T1", "", None), ("T2", "", None)], TASK_TYPE)
    log = spark.createDataFrame(log, TASK_LOG)
    shift = day + dt.timedelta(days=2)
    want = {("T1", shift, "a", 0.0, "d", 100.0), ("T1", shift, "b", 50.0, "e", 95.0), ("T1", shift, "c", 50.0, None, None)}
    for as_of in (None, day + dt.timedelta(days=1)):
        assert {tuple(r) for r in staffing.peer_pairings(log, types, roster, as_of).collect()} == want
    assert staffing.peer_pairings(log, types, roster, day + dt.timedelta(days=3)).count() == 0
    assert staffing.peer_pairings(log, types, roster.limit(0)).count() == 0
