"""Single bikes on the line: repaired log rows, builds out of order, rework, night work and bikes in progress.

Every report here looks at one bike at a time. A bike has at most one row per task once repeats are settled, so what
is gathered per bike is bounded by the number of task types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.functions.facts import FINAL_TASK, FIRST_TASK
from lineops.operators.process import prerequisite_closure, task_prerequisites
from lineops.operators.quality import dedupe_task_log
from lineops.operators.reports import bike_spans

# A unit that came back for rework: its ID with one or more of these endings.
REWORK_ID = r"(?s)\A(.+?)(?:-REWORK-[0-9]+)+\z"

REPAIRED_COLUMNS = ["bike_unit_id", "task_id", "employee_id", "started_at", "due_at", "ended_at"]
HOUR = 3600


def _date_of(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def night_shift_cycle_time(log: DataFrame, first_task: str = FIRST_TASK, final_task: str = FINAL_TASK) -> DataFrame:
    """Cycle time in minute boundaries of every bike that is finished on a later date than it was begun."""
    spans = bike_spans(log, first_task, final_task, end=facts.rolled())
    return spans.select(
        "bike_unit_id", _date_of(F.col("t0")).alias("start_date"), _date_of(F.col("t1")).alias("end_date"),
        (facts.minute_index("t1") - facts.minute_index("t0")).alias("cycle_min"),
    ).where(F.col("end_date") > F.col("start_date"))


def rework_bikes(log: DataFrame) -> DataFrame:
    """Bikes sent back for rework, their original unit, the tasks done again and the minutes these took."""
    original = F.regexp_extract("bike_unit_id", REWORK_ID, 1)
    extra = (
        log.where(original != "").distinct()
        .groupBy("bike_unit_id", original.alias("original_unit_id"))
        .agg(F.count(F.lit(1)).alias("extra_tasks"), F.coalesce(F.sum(facts.worked_min()), F.lit(0.0)).alias("added_min"))
    )
    units = extra.select(F.col("original_unit_id").alias("unit")).distinct()
    logged = log.select(F.col("bike_unit_id").alias("unit")).join(units, "unit", "left_semi").distinct()
    return extra.join(logged, F.col("original_unit_id") == F.col("unit"), "left").select(
        "bike_unit_id", "original_unit_id", "extra_tasks", "added_min", F.col("unit").isNotNull().alias("original_logged"))


def precedence_violations(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Tasks that a bike got before a direct prerequisite was finished (early, open) or without any record of it (missing).

    Each bike's rows are gathered once, one per task type, and every edge of the process is looked up among them.
    """
    known = task_type.select("task_id").distinct()
    edges = (
        task_prerequisites(task_type).where(F.col("task_id") != F.col("prerequisite_id"))
        .join(known.withColumnRenamed("task_id", "prerequisite_id"), "prerequisite_id", "left_semi")
        .groupBy("task_id").agg(F.collect_set("prerequisite_id").alias("needed"))
    )
    rows = dedupe_task_log(log.join(known, "task_id", "left_semi").select(log.columns)).join(edges, "task_id", "left")
    times = F.struct(facts.time_point("start_time").alias("start"), facts.time_point(facts.rolled()).alias("end"))
    steps = rows.groupBy("bike_unit_id").agg(
        F.map_from_entries(F.collect_list(F.struct("task_id", times))).alias("done"),
        F.collect_list(F.when(F.col("needed").isNotNull(), F.struct("task_id", "needed"))).alias("steps"))
    pairs = steps.select("bike_unit_id", "done", F.inline("steps")).select(
        "bike_unit_id", "task_id", F.explode("needed").alias("prerequisite_id"), "done")
    start = F.try_element_at("done", F.col("task_id"))["start"]
    before = F.try_element_at("done", F.col("prerequisite_id"))
    violation = (F.when(before.isNull(), "missing").when(before["end"].isNull(), "open").when(start < before["end"], "early"))
    return pairs.select(
        "bike_unit_id", "task_id", "prerequisite_id", violation.alias("violation"),
        F.when(violation == "early", before["end"] - start).alias("early_sec"),
    ).where(F.col("violation").isNotNull())


def dated_task_log(log: DataFrame, task_type: DataFrame) -> DataFrame:
    """Log rows with the task they mean, real start, due and end times, and the ``reason`` why a row is unfit.

    A mistyped task ID means the task whose ID is the same without spaces and in any case; an exact match goes first,
    then the least ID. The reason is null for fit rows.
    """
    bare = lambda c: F.lower(F.replace(F.col(c), F.lit(" "), F.lit("")))
    exact = task_type.select("task_id").distinct()
    alike = exact.groupBy(bare("task_id").alias("bare")).agg(F.min("task_id").alias("meant"), F.collect_set("task_id").alias("spelled"))
    task = F.when(F.array_contains("spelled", F.col("task_id")), F.col("task_id")).otherwise(F.col("meant"))
    at = lambda seconds: F.timestamp_seconds(facts.time_point(seconds))
    dated = log.withColumn("bare", bare("task_id")).join(alike, "bare", "left").select(
        "bike_unit_id", task.alias("task_id"), F.col("task_id").alias("logged_task_id"), "employee_id",
        at("start_time").alias("started_at"), at(facts.rolled("scheduled_end_time")).alias("due_at"),
        at(facts.rolled()).alias("ended_at"))
    reason = (F.when(F.col("task_id").isNull(), "unknown task").when(F.col("due_at") < F.col("started_at"), "due before start")
              .when(F.col("ended_at") < F.col("started_at"), "ended before start"))
    return dated.withColumn("reason", reason)


def unit_id() -> Column:
    """The unit that a row belongs to: the original one of a rework ID, else the bike itself."""
    original = F.regexp_extract("bike_unit_id", REWORK_ID, 1)
    return F.when(original != "", original).otherwise(F.col("bike_unit_id"))


def repair_task_log(log: DataFrame, task_type: DataFrame, by_unit: bool = False) -> DataFrame:
    """One trusted row per bike and task: of the fit rows the one that ended last, then by employee, due time and start.

    With ``by_unit`` rows also have their ``unit_id`` and those of a unit lie together, so that a report on units
    moves the log once and not a second time.
    """
    dated = dated_task_log(log, task_type)
    if not by_unit:
        return trusted_rows(dated)
    return trusted_rows(dated.where(F.col("reason").isNull()).withColumn("unit_id", unit_id()).repartition("unit_id"), ["unit_id"])


def trusted_rows(dated: DataFrame, also: list[str] = ()) -> DataFrame:
    """The rows that stay of ``dated_task_log``, found by a struct maximum that Spark combines before the shuffle.

    ``also`` names columns that follow from the bike and are to be kept.
    """
    order = ["ended_at", "employee_id", "due_at", "started_at"]
    return dated.where(F.col("reason").isNull()).groupBy(*also, "bike_unit_id", "task_id").agg(
        F.max(F.struct(*order)).alias("best")).select(*also, "bike_unit_id", "task_id", "best.*").select(*REPAIRED_COLUMNS, *also)


def work_in_progress(repaired: DataFrame) -> DataFrame:
    """Bikes on the line in every clock hour: how many in all, at most at one moment, and on average.

    Each bike is cut into the hours it touches. Within an hour, arrivals and departures are summed per second first,
    so the running count that gives the peak sees at most 3600 rows an hour, however many bikes there are.
    """
    seconds = lambda c: F.unix_seconds(F.col(c))
    stays = repaired.groupBy("bike_unit_id").agg(
        F.min(seconds("started_at")).alias("t0"),
        F.max(F.coalesce(seconds("ended_at"), seconds("started_at"))).alias("t1")).where(F.col("t1") > F.col("t0"))
    hours = F.sequence(F.floor(F.col("t0") / HOUR), F.floor((F.col("t1") - 1) / HOUR))
    cut = stays.select("t0", "t1", F.explode(hours).alias("hour")).select(
        "hour", F.greatest("t0", F.col("hour") * HOUR).alias("a"), F.least("t1", (F.col("hour") + 1) * HOUR).alias("b"))
    move = lambda at, step, bikes, sec: F.struct(at.alias("at"), F.lit(step).alias("move"), F.lit(bikes).alias("bikes"), sec.alias("sec"))
    arrives, leaves = move(F.col("a"), 1, 1, F.col("b") - F.col("a")), move(F.col("b"), -1, 0, F.lit(0).cast("long"))
    moves = cut.select("hour", F.inline(F.array(arrives, leaves))).groupBy("hour", "at").agg(
        *[F.sum(c).alias(c) for c in ("move", "bikes", "sec")])
    present = F.sum("move").over(Window.partitionBy("hour").orderBy("at"))
    return moves.withColumn("present", present).groupBy("hour").agg(
        F.sum("bikes").alias("bikes"), F.max("present").alias("peak"), F.sum("sec").alias("sec")).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "bikes", "peak", (F.col("sec") / F.lit(3600.0)).alias("avg_bikes"))


def bike_build_records(repaired: DataFrame, task_type: DataFrame, final_task: str = FINAL_TASK) -> DataFrame:
    """One record per unit for tracing faults: its steps in order with who did them and when, and the tasks without a row.

    Rows of ``repair_task_log`` under a rework ID belong to the original unit and are marked as rework.
    """
    if "unit_id" not in repaired.columns:
        repaired = repaired.withColumn("unit_id", unit_id())
    late = F.when(F.col("ended_at").isNotNull(), F.coalesce(F.col("ended_at") > F.col("due_at"), F.lit(False)))
    step = F.struct("started_at", "task_id", "bike_unit_id", "employee_id", "ended_at", late.alias("late"),
                    (F.col("unit_id") != F.col("bike_unit_id")).alias("rework"))
    shown = ["task_id", "employee_id", "started_at", "ended_at", "late", "rework"]
    tasks = task_type.agg(F.sort_array(F.collect_set("task_id"))).scalar()
    return repaired.groupBy("unit_id").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("finished_at"),
        F.max(F.col("task_id") == final_task).alias("complete"),
        F.collect_set("task_id").alias("logged"), F.sort_array(F.collect_list(step)).alias("steps")).select(
        "unit_id", "started_at", "finished_at", "complete", F.array_except(tasks, "logged").alias("missing_tasks"),
        F.transform("steps", lambda s: F.struct(*[s[c].alias(c) for c in shown])).alias("steps"))


def parallel_build_savings(repaired: DataFrame, task_type: DataFrame) -> DataFrame:
    """Seconds that each finished bike took, and would have taken had every task begun once its prerequisites were done.

    Tasks are put in order once, by how many others must precede them, which places each after its prerequisites. Every
    bike's finish times then follow in one pass over that list. A process with a cycle has no such order and gives nulls.
    """
    known = task_type.select("task_id").where(F.col("task_id").isNotNull()).distinct()
    edges = task_prerequisites(task_type).where(F.col("task_id") != F.col("prerequisite_id")).join(
        known.withColumnRenamed("task_id", "prerequisite_id"), "prerequisite_id", "left_semi")
    needed = edges.groupBy("task_id").agg(F.collect_set("prerequisite_id").alias("needed"))
    before = prerequisite_closure(edges).groupBy("task_id").agg(
        F.count(F.lit(1)).alias("before"), F.max("in_cycle").alias("in_cycle"))
    ordered = known.join(needed, "task_id", "left").join(before, "task_id", "left").agg(
        F.sort_array(F.collect_list(F.struct(
            F.coalesce("before", F.lit(0)).alias("before"), "task_id", F.coalesce("needed", F.array().cast("array<string>")).alias("needed")))).alias("tasks"),
        F.coalesce(F.max("in_cycle"), F.lit(False)).alias("cyclic"))
    plan = ordered.select(F.struct("tasks", "cyclic")).scalar()
    seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    built = repaired.join(known, "task_id", "left_semi").groupBy("bike_unit_id").agg(
        F.map_from_entries(F.collect_list(F.when(seconds.isNotNull(), F.struct("task_id", seconds)))).alias("took"),
        (F.unix_seconds(F.max("ended_at")) - F.unix_seconds(F.min("started_at"))).alias("actual_sec"),
    ).withColumn("plan", plan).where(F.size("took") == F.size("plan.tasks"))

    def finish(done: Column, task: Column) -> Column:
        ready = F.array_max(F.transform(task["needed"], lambda p: F.try_element_at(done, p)))
        end = F.coalesce(ready, F.lit(0)) + F.try_element_at("took", task["task_id"])
        return F.map_concat(done, F.create_map(task["task_id"], end))

    done = F.aggregate("plan.tasks", F.create_map().cast("map<string,bigint>"), finish)
    ideal = F.when(~F.col("plan.cyclic"), F.array_max(F.map_values(done)))
    return built.select("bike_unit_id", "actual_sec", ideal.alias("ideal_sec")).withColumn(
        "saved_sec", F.col("actual_sec") - F.col("ideal_sec"))
