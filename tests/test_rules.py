"""Hand-computed rows for the metric rules, tiers, outliers, forecasts, process graph and name resolution."""

import datetime as dt
import itertools
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from lineops.operators import forecast, metrics, monitor, process, reports, resolve, series
from lineops.sources.tables import EMPLOYEE, TASK_LOG, load_tables
from tests.conftest import data_dir

D = dt.date(2023, 1, 3)


def hms(s):
    h, m, x = (int(p) for p in s.split(":"))
    return h * 3600 + m * 60 + x


def edge_log(spark):
    rows = [
        ("B1", "T1", "08:00:59", "08:01:00", "08:01:00"),
        ("B1", "T14", "09:00:00", "09:15:00", "09:15:30"),
        ("B2", "T1", "08:10:00", "08:35:00", "08:40:10"),
        ("B2", "T14", "10:00:00", "10:15:00", None),
        ("B3", "T1", "08:20:00", "08:45:00", "08:42:59"),
    ]
    data = [(D, hms(s), hms(e), None if a is None else hms(a), t, "100-00001", b) for b, t, s, e, a in rows]
    return spark.createDataFrame(data, TASK_LOG)


def test_metric_rules_on_edge_rows(spark):
    log = edge_log(spark)
    names = ["avg_delay_late_only", "avg_duration", "distinct_bikes", "max_over_run", "on_time_rate",
             "duration_stdev", "on_time_pct"]
    r = metrics.query_metrics(log, names, rounded=False).first()
    assert r.avg_delay_late_only == 2.5
    assert r.avg_duration == 17
    assert r.distinct_bikes == 3
    assert r.max_over_run == 5
    assert r.on_time_rate == pytest.approx(0.4)
    assert round(r.duration_stdev, 2) == 12.30
    assert r.on_time_pct == pytest.approx(40.0)
    t14 = metrics.query_metrics(log.where("task_id = 'T14'"), ["on_time_rate", "on_time_pct"]).first()
    assert t14.on_time_rate is None and t14.on_time_pct == 0.0
    assert series.v_daily_bike_output(log).first().y == 2
    per_bike = {r.bike_unit_id: r.cycle_min for r in reports.bike_cycle_time(log).collect()}
    assert per_bike == {"B1": 75, "B2": 30, "B3": 22}
    assert reports.avg_cycle_time(log).first().avg_cycle_min == pytest.approx((hms("09:15:00") - hms("08:00:00")) / 60)


def test_exact_rounding(spark):
    df = spark.createDataFrame([(1, 8), (201, 200), (-201, 200), (1, 3)], "n long, d long")
    got = [r[0] for r in df.select(metrics.facts.rounded_ratio("n", "d")).collect()]
    assert got == [0.13, 1.01, -1.01, 0.33]
    pct = [r[0] for r in df.where("n > 0").select(metrics.facts.rounded_percent("n", "d")).collect()]
    assert pct == [12.5, 100.5, 33.33]


def test_week_and_age_rules(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1), dt.date(1976, 12, 31))], "d date, b date")
    r = df.select(metrics.facts.week_start("d").alias("w"), metrics.facts.age_years("b", dt.date(2023, 1, 1)).alias("a")).first()
    assert r.w == dt.date(2022, 12, 26) and r.a == 47


def test_tiers_follow_the_examples(spark):
    rows = [("task_on_time", 76.0, 90.0), ("daily_output", 22.0, 25.0), ("daily_output", 30.0, 25.0),
            ("task_duration", 1.5, 1.2), ("task_duration", 1.0, 1.2), ("task_on_time", None, 90.0)]
    df = spark.createDataFrame(rows, "check_name string, value double, threshold double")
    got = [(r.check_name, r.value, r.tier) for r in monitor.classify_tier(df).collect()]
    assert got == [("task_on_time", 76.0, "CRITICAL"), ("daily_output", 22.0, "WARNING"),
                   ("daily_output", 30.0, "HEALTHY"), ("task_duration", 1.5, "CRITICAL"),
                   ("task_duration", 1.0, "HEALTHY")]


def test_outlier_gap(spark):
    df = spark.createDataFrame([("a", 19.0, 25.0)], "k string, v double, base double")
    r = monitor.flag_outliers(df, "v", baseline="base").first()
    assert r.pct_gap == pytest.approx(-24.0)


def test_health_report_has_every_tier_and_orders_them(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    rep = monitor.health_report(t.task_log, t.task_type, t.task_baseline, t.employee, t.department, dt.date(2024, 1, 1))
    tiers = [r.tier for r in rep.collect()]
    assert set(tiers) == {"CRITICAL", "WARNING", "HEALTHY"}
    order = {"CRITICAL": 0, "WARNING": 1, "HEALTHY": 2}
    assert [order[x] for x in tiers] == sorted(order[x] for x in tiers)
    t1 = {r.entity_id: r for r in monitor.check_task_on_time(t.task_log, t.task_type, dt.date(2024, 1, 1)).collect()}
    assert t1["T13"].breached


# --- forecasts ----------------------------------------------------------------

def line_series(spark, days, f):
    start = dt.date(2023, 1, 2)
    dates = [start + dt.timedelta(days=i) for i in range(days)]
    rows = [(d, float(f(d, i))) for i, d in enumerate(dates) if d.weekday() < 5]
    return spark.createDataFrame(rows, "ds date, y double")


def test_exact_line_with_weekday_effect_is_continued_exactly(spark):
    effect = [5.0, -2.0, 0.0, 3.0, 7.0]
    s = line_series(spark, 120, lambda d, i: 10 + 0.5 * i + effect[d.weekday()])
    out = forecast.predict_forecast(forecast.fit_forecast(s), 10).orderBy("ts").collect()
    assert len(out) == 10
    origin = dt.date(2023, 1, 2)
    for r in out:
        want = 10 + 0.5 * (r.ts - origin).days + effect[r.ts.weekday()]
        assert r.forecast == pytest.approx(want, abs=1e-6)
        assert r.lower_bound == pytest.approx(r.forecast, abs=1e-6) and r.upper_bound == pytest.approx(r.forecast, abs=1e-6)
        assert r.ts.weekday() < 5


def test_constant_and_short_series(spark):
    flat = forecast.predict_forecast(forecast.fit_forecast(line_series(spark, 60, lambda d, i: 4.0)), 5).collect()
    assert all(r.forecast == pytest.approx(4.0) and r.upper_bound == pytest.approx(4.0) for r in flat)
    one = spark.createDataFrame([(dt.date(2023, 1, 2), 3.0)], "ds date, y double")
    assert forecast.predict_forecast(forecast.fit_forecast(one), 5).count() == 0
    short = line_series(spark, 9, lambda d, i: i)
    assert forecast.predict_forecast(forecast.fit_forecast(short), 5).count() == 0


def test_forecast_laws_and_holdout_coverage(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    fc = forecast.forecast_bike_output(t.task_log).collect()
    assert len(fc) == 30 and all(r.lower_bound <= r.forecast <= r.upper_bound and r.lower_bound >= 0 for r in fc)
    last = series.v_daily_bike_output(t.task_log).agg(F.max("ds")).first()[0]
    assert min(r.ts for r in fc) > last
    rate = forecast.forecast_on_time_rate(t.task_log).collect()
    assert len(rate) == 12 and all(r.ts.weekday() == 0 and 0 <= r.lower_bound <= r.upper_bound <= 100 for r in rate)
    dur = forecast.forecast_task_duration(t.task_log, t.task_type)
    assert dur.select("series_id").distinct().count() == 14
    one = forecast.forecast_task_duration(t.task_log, t.task_type, task_id="T5")
    assert [r.series_id for r in one.select("series_id").distinct().collect()] == ["T5"]
    cutoff = last - dt.timedelta(days=27)
    s = series.v_daily_bike_output(t.task_log)
    fit = forecast.fit_forecast(s.where(F.col("ds") < F.lit(cutoff)))
    held = s.where(F.col("ds") >= F.lit(cutoff))
    pred = forecast.predict_forecast(fit, 40).withColumnRenamed("ts", "ds").join(held, "ds")
    cov = pred.select(F.avg(F.when((F.col("lower_bound") <= F.col("y")) & (F.col("y") <= F.col("upper_bound")), 1.0)
                             .otherwise(0.0))).first()[0]
    assert 0.5 <= cov <= 1.0


# --- process graph -------------------------------------------------------------

def graph(spark, rows):
    return spark.createDataFrame(rows, "task_id string, description string, precedence string")


def test_precedence_parsing_ignores_comments(spark):
    tt = graph(spark, [("T1", "a", None), ("T2", "b", "T1 (T9 may wait)"), ("T3", "c", "T1, T2"), ("T4", "d", "T99")])
    edges = sorted(tuple(r) for r in process.task_prerequisites(tt).collect())
    assert edges == [("T2", "T1"), ("T3", "T1"), ("T3", "T2"), ("T4", "T99")]


def test_closure_ends_on_a_cycle_and_reports_it(spark):
    tt = graph(spark, [("T1", "a", "T2"), ("T2", "b", "T1"), ("T3", "c", "T2")])
    cl = {(r.task_id, r.prerequisite_id): (r.depth, r.in_cycle) for r in
          process.prerequisite_closure(process.task_prerequisites(tt)).collect()}
    assert cl[("T1", "T1")] == (2, True) and cl[("T2", "T2")] == (2, True)
    assert cl[("T3", "T1")] == (2, False) and ("T3", "T3") not in cl
    par = process.parallel_tasks(tt, process.prerequisite_closure(process.task_prerequisites(tt)))
    assert par.count() == 0


def test_critical_path_on_a_small_graph(spark):
    tt = graph(spark, [("T1", "", None), ("T2", "", "T1"), ("T3", "", "T1"), ("T4", "", "T2, T3"), ("T5", "", None)])
    base = spark.createDataFrame([("T1", 3), ("T2", 2), ("T3", 5), ("T4", 1), ("T5", 4)], "task_id string, baseline_min int")
    edges = process.task_prerequisites(tt)
    cp = {r.task_id: r for r in process.critical_path(tt, base, edges, process.prerequisite_closure(edges)).collect()}
    assert (cp["T1"].earliest_start_min, cp["T3"].earliest_start_min, cp["T4"].earliest_start_min) == (0, 3, 8)
    assert cp["T4"].earliest_finish_min == 9
    assert {k for k, r in cp.items() if r.on_critical_path} == {"T1", "T3", "T4"}


def test_critical_path_marks_cycles_null(spark):
    tt = graph(spark, [("T1", "", "T2"), ("T2", "", "T1"), ("T3", "", "T1"), ("T4", "", None)])
    base = spark.createDataFrame([("T4", 5)], "task_id string, baseline_min int")
    edges = process.task_prerequisites(tt)
    cp = {r.task_id: r for r in process.critical_path(tt, base, edges, process.prerequisite_closure(edges)).collect()}
    assert cp["T1"].earliest_start_min is None and cp["T3"].earliest_finish_min is None
    assert cp["T4"].earliest_finish_min == 5 and cp["T4"].on_critical_path


# --- name resolution -----------------------------------------------------------

def py_norm(s):
    s = unicodedata.normalize("NFKC", s).casefold()
    s = "".join(ch if ch.isalnum() else " " for ch in s)
    return " ".join(w for w in s.split() if w not in resolve.STOP_WORDS)


def py_grams(s):
    if not s:
        return set()
    return {s[i:i + 3] for i in range(len(s) - 2)} if len(s) >= 3 else {s}


def test_resolution_examples(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    # Made-up mentions for the test.
    m = spark.createDataFrame([
        (1, "task", "the handlebar task"), (2, "task", "quality check"), (3, "department", "the packing team"),
        (4, "department", "the QC department"), (5, None, "zzqxv"), (6, None, "   "), (7, "task", "Ｔ６"),
    ], "mention_id long, entity_type string, text string")
    got = {r.mention_id: r for r in resolve.resolve_entities(m, t.employee, t.task_type, t.department).collect()}
    handlebar = t.task_type.where("description LIKE '%Handlebar%'").first().task_id
    assert got[1].entity_id == handlebar and got[1].score == 1.0
    assert got[2].entity_id == "T13" and got[3].entity_id == "PACK"
    assert got[4].entity_id == "FQC" and got[5].status == "unmatched" and got[6].status == "unmatched"
    assert got[7].entity_id == "T6"
    al = {r.mention_id: r for r in resolve.resolve_aliases(m, t.task_type, t.department).collect()}
    assert al[4].entity_id == "FQC" and al[7].entity_id == "T6" and al[1].status == "unmatched"


def test_shared_first_name_is_ambiguous(spark):
    # Made-up employees sharing a first name.
    emp = spark.createDataFrame([
        ("100-00001", "Dalia", "Normore", "d1@example.test", None, None, "FRM"),
        ("100-00002", "Dalia", "Langham", "d2@example.test", None, None, "WHL"),
    ], EMPLOYEE)
    t = load_tables(spark, data_dir("sf0.01"))
    m = spark.createDataFrame([(1, "employee", "dalia")], "mention_id long, entity_type string, text string")
    rows = resolve.resolve_entities(m, emp, t.task_type, t.department).collect()
    assert sorted(r.entity_id for r in rows) == ["100-00001", "100-00002"] and {r.status for r in rows} == {"ambiguous"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entity_resolution_matches_all_pairs_scoring(spark, folder):
    t = load_tables(spark, data_dir(folder))
    names = resolve.candidate_names(t.employee, t.task_type, t.department).collect()
    cands = {}
    for r in names:
        n = py_norm(r.name)
        if n:
            cands.setdefault((r.entity_kind, r.entity_id), set()).add(n)
    for kind, rows in (("task", t.task_type), ("department", t.department)):
        for r in rows.collect():
            cands[kind, r[0]] |= {w for w in py_norm(r.description).split() if w != "and"}
    want = {}
    for m in t.entity_mention.collect():
        g = py_grams(py_norm(m.text))
        scores = {}
        for (kind, eid), ns in cands.items():
            if m.entity_type is not None and m.entity_type != kind:
                continue
            best = max((len(g & py_grams(n)) / len(g | py_grams(n)) if g else 0.0) for n in ns)
            scores[(kind, eid)] = best
        top = max(scores.values(), default=0.0)
        if top >= 0.3:
            want[m.mention_id] = {k for k, v in scores.items() if v == top}
        else:
            want[m.mention_id] = set()
    got = {}
    for r in resolve.resolve_entities(t.entity_mention, t.employee, t.task_type, t.department).collect():
        got.setdefault(r.mention_id, set())
        if r.status != "unmatched":
            got[r.mention_id].add((r.entity_kind, r.entity_id))
    assert got == want


def test_prefix_filter_never_misses_a_pair_over_the_threshold():
    import random

    rng = random.Random(7)
    universe = [f"g{i}" for i in range(12)]
    sets = [frozenset(rng.sample(universe, rng.randint(1, 8))) for _ in range(300)]
    freq = {g: sum(g in s for s in sets) for g in universe}

    def prefix(s):
        return set(sorted(s, key=lambda g: (freq[g], g))[:resolve.prefix_length(len(s))])

    for a, b in itertools.combinations(sets, 2):
        if len(a & b) / len(a | b) >= resolve.MIN_SCORE:
            assert prefix(a) & prefix(b), (sorted(a), sorted(b))


def test_each_score_level_finds_all_pairs_that_reach_it(spark):
    import random

    # Made-up names.
    rng = random.Random(3)
    norms = sorted({"".join(rng.choice("abc ") for _ in range(rng.randint(1, 9))).strip() for _ in range(120)} - {""})
    texts = spark.createDataFrame([(n,) for n in norms], "norm string")
    freq = texts.select(F.explode(resolve.trigrams(F.col("norm"))).alias("gram")).groupBy("gram").agg(F.count("*").alias("freq"))
    sets = resolve._gram_sets(texts, freq).checkpoint()
    left = sets.select(F.lit(None).cast("string").alias("entity_type"), F.col("norm").alias("text_id"), "grams")
    for level in (*resolve.CLOSE_SCORES, resolve.MIN_SCORE):
        pairs = resolve._similar(left, sets.withColumn("entity_kind", F.lit("task")), level, 4).collect()
        score = lambda a, b: len(py_grams(a) & py_grams(b)) / len(py_grams(a) | py_grams(b))
        assert len(pairs) == len({(r.text_id, r.norm) for r in pairs})
        assert {(r.text_id, r.norm): r.score for r in pairs} == {
            (a, b): score(a, b) for a in norms for b in norms if score(a, b) >= level}


# --- approximate aggregates ----------------------------------------------------


def test_results_do_not_depend_on_partitioning(spark):
    t = load_tables(spark, data_dir("odd"))
    a = sorted(tuple(r) for r in reports.daily_kpis(t.task_log).collect())
    b = sorted(tuple(r) for r in reports.daily_kpis(t.task_log.repartition(13, "bike_unit_id")).collect())
    assert a == b


def test_on_time_late_open_add_up(spark):
    t = load_tables(spark, data_dir("odd"))
    for r in reports.on_time_by_task(t.task_log, t.task_type).collect():
        assert r.on_time + r.late + r.open_rows == r.row_count
    totals = {r.dept_id: r.tasks for r in reports.department_tasks(t.task_log, t.employee, t.department)
              .groupBy("dept_id").agg(F.sum("tasks").alias("tasks")).collect()}
    sc = {r.dept_id: r.tasks for r in reports.department_scorecard(t.task_log, t.employee, t.department).collect()}
    assert totals == sc


def test_itertools_pairs_match_parallel_count(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    edges = process.task_prerequisites(t.task_type)
    cl = {(r.task_id, r.prerequisite_id) for r in process.prerequisite_closure(edges).collect()}
    ids = sorted(r.task_id for r in t.task_type.collect())
    want = {(a, b) for a, b in itertools.combinations(ids, 2) if (a, b) not in cl and (b, a) not in cl}
    got = {(r.task_a, r.task_b) for r in process.parallel_tasks(t.task_type, process.prerequisite_closure(edges)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alias_resolution_matches_brute_force(spark, folder):
    t = load_tables(spark, data_dir(folder))
    names = {}
    for r in t.task_type.collect():
        for n in (r.task_id, r.description):
            if n is not None and py_norm(n):
                names.setdefault(py_norm(n), set()).add(("task", r.task_id))
    for r in t.department.collect():
        for n in (r.dept_id, r.description) + (("qc",) if r.dept_id == "FQC" else ()):
            if n is not None and py_norm(n):
                names.setdefault(py_norm(n), set()).add(("department", r.dept_id))
    want = {}
    for m in t.entity_mention.collect():
        hits = {e for e in names.get(py_norm(m.text), set()) if m.entity_type is None or m.entity_type == e[0]}
        if len(hits) == 1:
            want[m.mention_id] = ("matched",) + next(iter(hits))
        else:
            want[m.mention_id] = ("ambiguous" if hits else "unmatched", None, None)
    got = {r.mention_id: (r.status, r.entity_kind, r.entity_id)
           for r in resolve.resolve_aliases(t.entity_mention, t.task_type, t.department).collect()}
    assert got == want


def test_exact_rounding_matches_fractions(spark):
    import random
    from fractions import Fraction

    rng = random.Random(11)
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**6)) for _ in range(3000)]
    pairs += [(n, d) for d in (8, 16, 40, 200, 400, 800) for n in range(0, 3 * d)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", metrics.facts.rounded_percent("n", "d").alias("p"),
                    metrics.facts.rounded_ratio(-F.col("n"), "d").alias("r")).collect()

    def half_away(x: Fraction) -> Fraction:
        q = abs(x) * 100
        k = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
        return Fraction(k if x >= 0 else -k, 100)

    for row in got:
        assert row.p == float(half_away(Fraction(100 * row.n, row.d))), (row.n, row.d)
        assert row.r == float(half_away(Fraction(-row.n, row.d))), (row.n, row.d)


@pytest.mark.parametrize("name", ["dedupe_task_log", "quarantine_task_log", "employee_scorecard", "output_by_period",
                                  "task_handoff_gaps", "v_dept_daily_throughput", "avg_cycle_time"])
def test_more_results_do_not_depend_on_partitioning(spark, name):
    from lineops.operators import quality

    t = load_tables(spark, data_dir("odd"))
    fn = {
        "dedupe_task_log": lambda log: quality.dedupe_task_log(log),
        "quarantine_task_log": lambda log: quality.quarantine_task_log(log, t.task_type, t.employee),
        "employee_scorecard": lambda log: reports.employee_scorecard(log),
        "output_by_period": lambda log: reports.output_by_period(log),
        "task_handoff_gaps": lambda log: reports.task_handoff_gaps(log),
        "v_dept_daily_throughput": lambda log: series.v_dept_daily_throughput(log, t.employee, t.department),
        "avg_cycle_time": lambda log: reports.avg_cycle_time(log),
    }[name]
    from tests.compare import assert_same_rows, rows_of_spark

    a = rows_of_spark(fn(t.task_log))
    b = rows_of_spark(fn(t.task_log.repartition(7, "employee_id").sortWithinPartitions("bike_unit_id")))
    assert_same_rows(b, a, name)


def test_parallel_tasks_gather_no_list_of_all_tasks(spark):
    tasks = spark.createDataFrame([("T1", None), ("T2", "T1"), ("T3", "T1"), (None, None)], "task_id string, precedence string")
    pairs = process.parallel_tasks(tasks, process.prerequisite_closure(process.task_prerequisites(tasks)))
    assert [(r.task_a, r.task_b) for r in pairs.collect()] == [("T2", "T3")]
    assert "collect_list" not in pairs._jdf.queryExecution().optimizedPlan().toString()
