"""Loading staged CSV drops into the task log and the employee table.

A load is an upsert: each parsed line replaces every existing row with its key,
and among staged lines of one key the last processed wins (later copy by
``staged_at`` then ``file_name``, then the higher line number). The winner per
key is the maximum of a struct that starts with that order, a map-side
combinable aggregate, so a key is never gathered into one task. A load replaces few rows of the log, so
these are found first, from the log's key columns alone; the rest of the log is
then rewritten where it lies instead of being shuffled, however many keys a load brings.

State lives in a versioned folder (see ``store``): each committed version holds
the resulting table, the list of loaded file copies and the rejected lines of
that load, and is published by one atomic rename. The parsed lines of the
pending copies (one drop, a small fraction of the log), the rows they end in
and the keys they replace are persisted while a load writes its parts, so each
is worked out once per load. A stopped job leaves the
previous version in place; rerunning it finds the same new copies and
produces the same version, and a finished load is never repeated because its
copies are listed as loaded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.functions.keys import rows_with, rows_without
from lineops.sources import stage, store
from lineops.sources.tables import EMPLOYEE, TASK_LOG, TASK_LOG_KEY

LOADED_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("fingerprint", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("staged_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

CHANGED_DATES = T.StructType([T.StructField("task_date", T.DateType())])

ORDER = ["staged_at", "file_name", "line_no"]


@dataclass
class LoadPlan:
    """The outcome of one load, not yet written: the new table, the copies it loads, rejected lines and touched dates.

    ``persisted`` is what to release once the load is written.
    """

    table: DataFrame
    new_files: DataFrame
    rejects: DataFrame
    changed_dates: DataFrame | None
    persisted: list[DataFrame] = field(default_factory=list)


def pending_copies(stage_lines: DataFrame, prefix: str, loaded: DataFrame) -> DataFrame:
    """File copies of one kind not yet loaded: not a repeat of an earlier copy, and not already listed."""
    copies = stage.file_copies(stage_lines, prefix).where(~F.col("skipped"))
    return copies.join(loaded.select("file_name", "fingerprint"), ["file_name", "fingerprint"], "left_anti").select(
        "file_name", "staged_at", F.col("lines").cast("long").alias("lines"), "fingerprint"
    )


def upsert_winners(parsed_ok: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the last processed line, by ``staged_at``, ``file_name``, ``line_no``."""
    rest = [c for c in columns if c not in key]
    best = F.max(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in rest])).alias("_w")
    return parsed_ok.groupBy(*key).agg(best).select(*[F.col(f"_w.{c}").alias(c) if c in rest else F.col(c) for c in columns])


def replaced_rows(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Key and date of the log rows that ``winners`` replace; both are persisted, and the caller releases them.

    Only log rows that may have a key of ``winners`` are joined with them, so the log's keys are not shuffled.
    """
    winners.persist().count()
    replaced = rows_with(current.select(*TASK_LOG_KEY, "task_date"), winners.select(*TASK_LOG_KEY)).distinct().persist()
    replaced.count()
    return replaced


def _lines_of(stage_lines: DataFrame, copies: DataFrame) -> DataFrame:
    return stage_lines.join(copies.select(*stage.COPY_KEY), stage.COPY_KEY, "left_semi")


def plan_task_log_load(current: DataFrame, stage_lines: DataFrame, loaded: DataFrame) -> LoadPlan:
    """The task log after loading every pending task-log copy, with its bookkeeping."""
    copies = pending_copies(stage_lines, stage.TASK_LOG_PREFIX, loaded)
    parsed = stage.parse_task_log_lines(_lines_of(stage_lines, copies)).persist()
    cols, key = [f.name for f in TASK_LOG.fields], list(TASK_LOG_KEY)
    winners = upsert_winners(parsed.where("ok"), key, cols)
    replaced = replaced_rows(current, winners)
    table = rows_without(current.select(*cols), replaced.select(*key)).unionByName(winners.select(*cols))
    changed = replaced.select("task_date").unionByName(winners.select("task_date")).distinct()
    rejects = parsed.where(~F.col("ok")).select("file_name", "staged_at", "line_no", "error")
    return LoadPlan(table, copies, rejects, changed, [parsed, winners, replaced])


def employee_changes(stage_lines: DataFrame) -> DataFrame:
    """The parsed lines of all employee files that a load of the stage would take, with their place in load order."""
    copies = pending_copies(stage_lines, stage.EMPLOYEE_PREFIX, stage_lines.sparkSession.createDataFrame([], LOADED_FILES))
    return stage.parse_employee_lines(_lines_of(stage_lines, copies)).where("ok").select(*ORDER, *[f.name for f in EMPLOYEE.fields])


def plan_employee_load(current: DataFrame, stage_lines: DataFrame, loaded: DataFrame) -> LoadPlan:
    """The employee table after loading every pending employee copy, upserting on ``employee_id``."""
    copies = pending_copies(stage_lines, stage.EMPLOYEE_PREFIX, loaded)
    parsed = stage.parse_employee_lines(_lines_of(stage_lines, copies)).persist()
    cols = [f.name for f in EMPLOYEE.fields]
    winners = upsert_winners(parsed.where("ok"), ["employee_id"], cols)
    table = current.join(winners.select("employee_id"), "employee_id", "left_anti").select(*cols).unionByName(
        winners.select(*cols)
    )
    rejects = parsed.where(~F.col("ok")).select("file_name", "staged_at", "line_no", "error")
    return LoadPlan(table, copies, rejects, None, [parsed])


def _state(spark: SparkSession, state_dir: str, base: DataFrame, schema: T.StructType):
    path = store.current_version_path(spark, state_dir)
    if path is None:
        return None, base, spark.createDataFrame([], LOADED_FILES)
    return path, store.read_part(spark, path, "table", schema), store.read_part(spark, path, "files", LOADED_FILES)


def _load(spark: SparkSession, state_dir: str, stage_lines: DataFrame, base: DataFrame, schema: T.StructType,
          planner) -> DataFrame:
    path, current, loaded = _state(spark, state_dir, base, schema)
    plan = planner(current, stage_lines, loaded)
    try:
        return _commit(spark, state_dir, path, current, loaded, plan, schema)
    finally:
        for rows in plan.persisted:
            rows.unpersist()


def _commit(spark: SparkSession, state_dir: str, path: str | None, current: DataFrame, loaded: DataFrame,
            plan: LoadPlan, schema: T.StructType) -> DataFrame:
    if plan.new_files.isEmpty():
        if path is None:
            path = store.commit_version(spark, state_dir, {
                "table": current, "files": loaded,
                "quarantine": spark.createDataFrame([], QUARANTINE),
                "changed": spark.createDataFrame([], CHANGED_DATES),
            })
        return store.read_part(spark, path, "table", schema)
    parts = {
        "table": plan.table,
        "files": loaded.unionByName(plan.new_files),
        "quarantine": plan.rejects,
        "changed": plan.changed_dates if plan.changed_dates is not None else spark.createDataFrame([], CHANGED_DATES),
    }
    path = store.commit_version(spark, state_dir, parts)
    return store.read_part(spark, path, "table", schema)


def load_task_log_files(spark: SparkSession, state_dir: str, stage_lines: DataFrame, task_log: DataFrame) -> DataFrame:
    """Load pending task-log copies from the stage into the task log kept under ``state_dir``.

    The first load starts from ``task_log``. Returns the committed log.
    """
    return _load(spark, state_dir, stage_lines, task_log, TASK_LOG, plan_task_log_load)


def load_employee_files(spark: SparkSession, state_dir: str, stage_lines: DataFrame, employee: DataFrame) -> DataFrame:
    """Load pending employee copies from the stage into the employee table kept under ``state_dir``."""
    return _load(spark, state_dir, stage_lines, employee, EMPLOYEE, plan_employee_load)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines of every committed load under ``state_dir``."""
    if not store.versions(spark, state_dir):
        return spark.createDataFrame([], QUARANTINE)
    return spark.read.schema(QUARANTINE).parquet(f"{state_dir}/v*/quarantine")


def loaded_files(spark: SparkSession, state_dir: str) -> DataFrame:
    path = store.current_version_path(spark, state_dir)
    if path is None:
        return spark.createDataFrame([], LOADED_FILES)
    return store.read_part(spark, path, "files", LOADED_FILES)
