"""Single bikes on a few log rows, with results worked out by hand. All rows are made up."""

import datetime as dt

import pytest

from lineops.operators import bikes, reports
from lineops.sources.tables import TASK_LOG, TASK_TYPE

DAY = dt.date(2023, 5, 31)


def at(hour, minute=0, second=0):
    return hour * 3600 + minute * 60 + second


def log(spark, *rows):
    """Rows of (bike, task, start, end), with an optional date; the schedule ends when the task did."""
    return spark.createDataFrame([(r[4] if len(r) > 4 else DAY, r[2], r[3] or r[2], r[3], r[1], "100-00001", r[0]) for r in rows], TASK_LOG)


def task_types(spark, **precedence):
    return spark.createDataFrame([(t, t, p) for t, p in precedence.items()], TASK_TYPE)


def test_cycle_time_counts_minute_boundaries(spark):
    rows = log(spark, ("a", "T1", at(8, 0, 59), at(8, 5)), ("a", "T14", at(8), at(8, 1)),
               ("b", "T1", at(8), at(8, 5)), ("b", "T14", at(8), at(8, 0, 59)), ("c", "T14", at(8), at(9)), ("d", "T1", at(8), None))
    month, = reports.avg_cycle_time(rows).collect()
    assert tuple(month) == (dt.date(2023, 5, 1), 2, 0.5)
    day = reports.cycle_time_trend(rows).where("grain = 'day'").first()
    assert (day.bikes, day.avg_cycle_min, day.cycle_rank, day.finished) == (2, 0.5, 1, 5)


def test_night_work_ends_on_the_next_day(spark):
    rows = log(spark, ("a", "T1", at(22), at(22, 30)), ("a", "T14", at(23, 59, 59), 0), ("b", "T1", at(9), at(10)), ("b", "T14", at(10), at(11)),
               ("c", "T1", at(23, 59, 59), at(23, 59, 59)), ("c", "T14", 0, 0, DAY + dt.timedelta(days=1)))
    got = {r.bike_unit_id: tuple(r)[1:] for r in bikes.night_shift_cycle_time(rows).collect()}
    june = dt.date(2023, 6, 1)
    assert got == {"a": (DAY, june, 120), "c": (DAY, june, 1)}


def test_rework_ids(spark):
    twice = "u-REWORK-1-REWORK-22"
    rows = log(spark, ("u", "T1", 0, 60), (twice, "T1", 0, 60), (twice, "T1", 0, 60), (twice, "T2", at(23, 59), 0), (twice, "T3", 60, 0),
               ("v-REWORK-1", "T1", 0, None), ("-REWORK-1", "T1", 0, 60), ("w-REWORK-", "T1", 0, 60), ("w-rework-1", "T1", 0, 60))
    assert {tuple(r) for r in bikes.rework_bikes(rows).collect()} == {(twice, "u", 3, 2.0, True), ("v-REWORK-1", "v", 1, 0.0, False)}


def test_violations_of_direct_prerequisites(spark):
    types = task_types(spark, T1=None, T2="T1", T3="T1, T2 (after T9)", T4="T4, T9")
    rows = log(spark, ("ok", "T1", 0, 60), ("ok", "T2", 60, 90), ("ok", "T4", 0, 1), ("early", "T1", 0, 61), ("early", "T2", 60, 90),
               ("open", "T1", 0, None), ("open", "T2", 60, 90), ("gap", "T3", 60, 90), ("night", "T1", at(23), at(1)),
               ("night", "T2", at(0, 30), at(2), DAY + dt.timedelta(days=1)), ("gap", "t1", 0, 1))
    got = {tuple(r) for r in bikes.precedence_violations(rows, types).collect()}
    assert got == {("early", "T2", "T1", "early", 1), ("open", "T2", "T1", "open", None), ("gap", "T3", "T1", "missing", None),
                   ("gap", "T3", "T2", "missing", None), ("night", "T2", "T1", "early", 1800)}


def test_repair_keeps_one_fit_row_and_says_why_others_are_not(spark):
    types = task_types(spark, T3=None, t3=None, T8=None)
    rows = log(spark, ("a", "T 3", 10, 20), ("a", "T3", 10, 30), ("a", "t3", 10, None), ("a", "T8 ", at(23), at(1)), ("a", "T9", 1, 2), ("b", "T8", 50, 40))
    got = {(r.bike_unit_id, r.task_id): (r.started_at, r.ended_at) for r in bikes.repair_task_log(rows, types).collect()}
    t0 = dt.datetime(2023, 5, 31)
    sec = lambda s: t0 + dt.timedelta(seconds=s)
    assert got == {("a", "T3"): (sec(10), sec(30)), ("a", "t3"): (sec(10), None), ("a", "T8"): (sec(at(23)), sec(at(25)))}
    unfit = bikes.dated_task_log(rows, types).where("reason IS NOT NULL").collect()
    assert sorted((r.logged_task_id, r.reason) for r in unfit) == [("T8", "due before start"), ("T9", "unknown task")]


def test_bikes_that_follow_one_another_do_not_overlap(spark):
    types = task_types(spark, T1=None)
    rows = log(spark, ("a", "T1", at(8), at(8, 30)), ("b", "T1", at(8, 30), at(10)), ("c", "T1", at(9), at(9)), ("d", "T1", at(9), at(9, 15)))
    got = [tuple(r)[1:] for r in bikes.work_in_progress(bikes.repair_task_log(rows, types)).orderBy("hour_start").collect()]
    assert got == [(2, 1, 1.0), (2, 2, 1.25)]
