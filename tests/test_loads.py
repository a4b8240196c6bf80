"""Staged loads against a brute-force pandas version of the same rules."""

import datetime as dt

import pytest

from lineops.plans import tables as T
from lineops.sources import load, stage, store
from lineops.sources.tables import STAGE_LINES, TASK_LOG, load_tables
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir

LOG_COLS = ["task_date", "start_time", "scheduled_end_time", "actual_end_time", "task_id", "employee_id", "bike_unit_id"]
EMP_COLS = ["employee_id", "first_name", "last_name", "email", "gender", "birthday", "department_id"]


def split_line(line):
    line = line[:-1] if line.endswith("\r") else line
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(None if f in ("NULL", "null", "") else f)
    return out


def parse_time(s):
    if s is None:
        return None, True
    if len(s) != 8 or s[2] != ":" or s[5] != ":" or not (s[:2] + s[3:5] + s[6:]).isdigit():
        return None, False
    h, m, x = int(s[:2]), int(s[3:5]), int(s[6:])
    if h > 23 or m > 59 or x > 59:
        return None, False
    return h * 3600 + m * 60 + x, True


def parse_date(s):
    if s is None or len(s) != 10 or s[4] != "-" or s[7] != "-" or not (s[:4] + s[5:7] + s[8:]).isdigit():
        return None
    try:
        return dt.date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


def parse_log_line(line):
    f = split_line(line)
    if len(f) != 7:
        return None
    d = parse_date(f[0])
    if f[0] is None or d is None:
        return None
    times = []
    for i, required in ((1, True), (2, True), (3, False)):
        v, ok = parse_time(f[i])
        if not ok or (required and f[i] is None):
            return None
        times.append(v)
    if any(f[i] is None for i in (4, 5, 6)):
        return None
    return (d, times[0], times[1], times[2], f[4], f[5], f[6])


def parse_emp_line(line):
    f = split_line(line)
    if len(f) != 7 or any(f[i] is None for i in range(4)):
        return None
    b = None
    if f[5] is not None:
        b = parse_date(f[5])
        if b is None:
            return None
    return (f[0], f[1], f[2], f[3], f[4], b, f[6])


def brute_force_load(stage_pdf, base_rows, prefix, parse, key_of):
    st = stage_pdf[stage_pdf.file_name.str.startswith(prefix)]
    copies = sorted({(r.staged_at, r.file_name) for r in st.itertuples()})
    seen = set()
    winners = {}
    for ts, name in copies:
        lines = st[(st.file_name == name) & (st.staged_at == ts)].sort_values("line_no")
        content = (name, tuple(zip(lines.line_no, lines.line)))
        if content in seen:
            continue
        seen.add(content)
        for r in lines.itertuples():
            if r.line_no <= 1:
                continue
            row = parse(r.line)
            if row is not None:
                winners[key_of(row)] = row
    kept = [r for r in base_rows if key_of(r) not in winners]
    return kept + list(winners.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_task_log_load_matches_brute_force(spark, tmp_path, folder):
    t = load_tables(spark, data_dir(folder))
    got = load.load_task_log_files(spark, str(tmp_path / "state"), t.stage_lines, t.task_log)
    base = rows_of_spark(t.task_log.select(*LOG_COLS))
    want = brute_force_load(t.stage_lines.toPandas(), base, "task_log/", parse_log_line, lambda r: (r[6], r[4]))
    assert_same_rows(rows_of_spark(got.select(*LOG_COLS)), want, f"load@{folder}")


def test_task_log_load_is_idempotent_and_resumable(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    state = str(tmp_path / "state")
    first = rows_of_spark(load.load_task_log_files(spark, state, t.stage_lines, t.task_log))
    n_versions = len(store.versions(spark, state))
    again = rows_of_spark(load.load_task_log_files(spark, state, t.stage_lines, t.task_log))
    assert len(store.versions(spark, state)) == n_versions
    assert_same_rows(again, first, "rerun")
    assert load.quarantine(spark, state).count() > 0


def test_load_split_over_two_runs_equals_one(spark, tmp_path):
    t = load_tables(spark, data_dir("sf0.01"))
    cut = t.stage_lines.agg({"staged_at": "max"}).first()[0] - dt.timedelta(days=3)
    early = t.stage_lines.where(t.stage_lines.staged_at <= cut)
    state = str(tmp_path / "state")
    load.load_task_log_files(spark, state, early, t.task_log)
    both = rows_of_spark(load.load_task_log_files(spark, state, t.stage_lines, t.task_log))
    once = rows_of_spark(load.load_task_log_files(spark, str(tmp_path / "once"), t.stage_lines, t.task_log))
    assert_same_rows(both, once, "two runs")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employee_load_matches_brute_force(spark, tmp_path, folder):
    t = load_tables(spark, data_dir(folder))
    got = load.load_employee_files(spark, str(tmp_path / "state"), t.stage_lines, t.employee)
    base = rows_of_spark(t.employee.select(*EMP_COLS))
    want = brute_force_load(t.stage_lines.toPandas(), base, "employee/", parse_emp_line, lambda r: r[0])
    assert_same_rows(rows_of_spark(got.select(*EMP_COLS)), want, f"employee@{folder}")


def test_parse_rules(spark):
    # Made-up stage lines covering quoting, NULL tokens and malformed values.
    ts = dt.datetime(2024, 1, 2, 18, 0, 0)
    header = "task_date,start_time,scheduled_end_time,actual_end_time,task_id,employee_id,bike_unit_id"
    lines = [
        header,
        '2024-01-02,08:00:00,08:10:00,NULL,T1,100-00001,BU-1',
        '"2024-01-02","08:00:00",08:10:00,null,"T""2",100-00001,BU-2',
        '2024-01-02,08:00:00,08:10:00,,"T,3",100-00001,BU-3\r',
        '2024-01-02,08:61:00,08:10:00,08:09:00,T4,100-00001,BU-4',
        '2024-13-02,08:00:00,08:10:00,08:09:00,T5,100-00001,BU-5',
        '2024-01-02,08:00:00,08:10:00,08:09:00,T6,100-00001',
        '2024-01-02,08:00:00,08:10:00,08:09:00,T7,100-00001,BU-7,extra',
        '2024-01-02,8am,08:10:00,08:09:00,T8,100-00001,BU-8',
        '2024-01-02,08:00:00,08:10:00,08:09:00,NULL,100-00001,BU-9',
    ]
    df = spark.createDataFrame([("task_log/2024-01-02/x.csv", ts, i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, staged_at timestamp, line_no int, line string")
    out = {r.line_no: r for r in stage.parse_task_log_lines(df).collect()}
    assert len(out) == len(lines) - 1
    assert out[2].ok and out[2].actual_end_time is None and out[2].start_time == 8 * 3600
    assert out[3].ok and out[3].task_id == 'T"2' and out[3].task_date == dt.date(2024, 1, 2)
    assert out[4].ok and out[4].task_id == "T,3" and out[4].bike_unit_id == "BU-3"
    for n in (5, 6, 7, 8, 9, 10):
        assert not out[n].ok and out[n].error, n
        assert out[n].task_date is None and out[n].task_id is None
    report = {r.file_name: r for r in stage.stage_file_report(df).collect()}
    assert report["task_log/2024-01-02/x.csv"].ok_lines == 3
    assert report["task_log/2024-01-02/x.csv"].rejected_lines == 6


def test_stage_report_counts(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rep = stage.stage_file_report(t.stage_lines)
    pdf = t.stage_lines.toPandas()
    assert rep.count() == len(pdf.groupby(["file_name", "staged_at"]))
    rows = {(r.file_name, r.staged_at): r for r in rep.collect()}
    for (name, ts), g in pdf.groupby(["file_name", "staged_at"]):
        r = rows[(name, ts.to_pydatetime())]
        assert r.data_lines == int((g.line_no > 1).sum())
        if name.startswith("task_log/"):
            parsed = [parse_log_line(x) for x in g[g.line_no > 1].line]
            assert r.ok_lines == sum(p is not None for p in parsed)
            drop = parse_date(name.split("/")[1]) if name.count("/") >= 2 else None
            late = sum(1 for p in parsed if p is not None and drop is not None and p[0] < drop)
            assert r.late_lines == late
    skipped = [r for r in rows.values() if r.skipped]
    assert len(skipped) >= 1


def test_refresh_daily_kpis_equals_full_recompute(spark, tmp_path):
    from lineops.operators import reports

    t = load_tables(spark, data_dir("sf0.01"))
    kpi = str(tmp_path / "kpis")
    T.daily_kpis_table(spark, t.task_log, kpi)
    state = str(tmp_path / "state")
    new_log = load.load_task_log_files(spark, state, t.stage_lines, t.task_log)
    got = rows_of_spark(T.refresh_daily_kpis(spark, state, kpi))
    want = rows_of_spark(reports.daily_kpis(new_log).select(*T.KPI_COLUMNS))
    assert_same_rows(got, want, "refresh")
    again = rows_of_spark(T.refresh_daily_kpis(spark, state, kpi))
    assert_same_rows(again, want, "refresh again")


def test_log_is_not_shuffled_to_replace_few_rows(spark, tmp_path):
    # Made-up rows: many staged lines for new bikes, one for a bike that the log has.
    day, at = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 18)
    log = spark.createDataFrame([(day, 0, 60, 60, "T1", "e", f"old-{i}") for i in range(3000)], TASK_LOG)
    log.write.parquet(f"{tmp_path}/log")
    line = "2024-01-02,08:00:00,08:10:00,08:09:00,T1,e,"
    lines = spark.createDataFrame([("task_log/x.csv", at, i + 2, line + (f"new-{i}" if i else "old-7")) for i in range(3000)], STAGE_LINES)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        plan = load.plan_task_log_load(spark.read.parquet(f"{tmp_path}/log"), lines, spark.createDataFrame([], load.LOADED_FILES))
        assert [tuple(r) for r in plan.changed_dates.collect()] == [(day,)]
        assert "BroadcastHashJoin [bike_unit_id" in plan.table._jdf.queryExecution().executedPlan().toString()
        assert plan.table.count() == 5999
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
