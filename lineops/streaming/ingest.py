"""Continuous ingestion of staged task-log files into the task log.

Staged files arrive as Parquet files of stage lines (``file_name, staged_at,
line_no, line``), one or more whole file copies per landed file. A micro-batch
takes all files that have landed since the last one, so a backlog of many small
files costs one pass over the log and not one for each file. It applies the same rules as the batch load (``sources.load``): copies whose name
and content were loaded before are skipped, lines are parsed, bad lines go to
the quarantine and good ones upsert on ``(bike_unit_id, task_id)`` with the
last processed line winning.

The streamed log is stored partitioned by ``task_date``, and a micro-batch
rewrites only the dates its drop touches: the dates of the incoming rows and
of the rows they replace. The replaced rows are found by a semi-join of the
log's key columns to the drop's keys (broadcast when small, so the log is
scanned but not shuffled; never sorted). The cost of a micro-batch therefore follows the
size of the drop and the days it touches, not the size of the log. Each
rewritten date also gets one marker row, which readers skip, so that a date
left without rows is overwritten too.

The work folder holds::

    table/log       the task log, one folder per date
    batches/<id>    what a micro-batch did: its touched dates as they are to be
                    (until they are in the log), the copies it loaded and the
                    lines it rejected
    checkpoint      which landed files were read

A micro-batch first commits its folder under ``batches`` with one rename and
then overwrites the log's dates from it. Stopped before the rename, it left no
trace; stopped later, the replay finds the folder and overwrites the same dates
with the same rows. So a restart neither loses nor repeats a file or a rejected
line. The checkpoint numbers the batches: keep it with the other two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lineops.sources import load, stage, store
from lineops.sources.tables import STAGE_LINES, TASK_LOG, TASK_LOG_KEY

LOG_COLUMNS = [f.name for f in TASK_LOG.fields]
MARKER = "is_marker"
_STORED = T.StructType([*TASK_LOG.fields, T.StructField(MARKER, T.BooleanType())])


def read_stage_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stage-line Parquet files under ``landing_dir`` as a stream; each micro-batch has all that landed since the last."""
    return spark.readStream.schema(STAGE_LINES).option("recursiveFileLookup", "true").parquet(landing_dir)


def read_partitioned_log(spark: SparkSession, work: str) -> DataFrame:
    """The streamed task log, marker rows left out."""
    return spark.read.schema(_STORED).parquet(f"{work}/table/log").where(F.col(MARKER).isNull()).select(*LOG_COLUMNS)


def start_partitioned_log(spark: SparkSession, task_log: DataFrame, work: str) -> None:
    """Write the starting task log partitioned by date, once."""
    if not store.path_exists(spark, f"{work}/table"):
        start = task_log.select(*LOG_COLUMNS).repartition("task_date")
        store.commit_folder(spark, f"{work}/table", {"log": start}, {"log": ["task_date"]})


def _of_all_batches(spark: SparkSession, work: str, part: str, schema: T.StructType) -> DataFrame:
    done = [name for name in store.list_names(spark, f"{work}/batches") if not name.startswith("_")]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{work}/batches/{name}/{part}" for name in done])


def upsert_drop(spark: SparkSession, stage_lines: DataFrame, batch_id: int, work: str) -> None:
    """Apply the pending task-log copies in ``stage_lines`` to the date-partitioned log."""
    batch = f"{work}/batches/{batch_id:010d}"
    replayed = store.path_exists(spark, batch)
    if not replayed:
        loaded = _of_all_batches(spark, work, "files", load.LOADED_FILES)
        copies = load.pending_copies(stage_lines, stage.TASK_LOG_PREFIX, loaded).persist()
        parsed = stage.parse_task_log_lines(
            stage_lines.join(copies.select(*stage.COPY_KEY), stage.COPY_KEY, "left_semi")).persist()
        winners = load.upsert_winners(parsed.where("ok"), list(TASK_LOG_KEY), LOG_COLUMNS)
        persisted = [winners, parsed, copies]
        try:
            if copies.isEmpty():
                return
            current = read_partitioned_log(spark, work)
            replaced = load.replaced_rows(current, winners)
            persisted.append(replaced)
            store.commit_folder(spark, batch, {
                "dates": _touched_dates(current, winners, replaced).repartition("task_date"),
                "rejects": parsed.where(~F.col("ok")).select(*load.QUARANTINE.fieldNames()),
                "files": copies,
            })
        finally:
            for rows in persisted:
                rows.unpersist()
    if store.path_exists(spark, f"{batch}/dates"):
        dates = spark.read.schema(_STORED).parquet(f"{batch}/dates")
        store.write_partitions(dates.repartition("task_date"), f"{work}/table/log", ["task_date"])
        # Renamed first, so that a removal stopped half way is never taken for the dates' rows.
        store.rename(spark, f"{batch}/dates", f"{batch}/_applied")
        if not replayed:
            store.remove(spark, f"{batch}/_applied")


def _touched_dates(current: DataFrame, winners: DataFrame, replaced: DataFrame) -> DataFrame:
    """All rows, after ``winners`` took the place of ``replaced``, of every date that gains, changes or loses a row."""
    key = list(TASK_LOG_KEY)
    dates = replaced.select("task_date").unionByName(winners.select("task_date")).distinct()
    touched = [r[0] for r in dates.collect()]
    in_touched = F.col("task_date").isin([d for d in touched if d is not None])
    if None in touched:
        in_touched = in_touched | F.col("task_date").isNull()
    rows = current.where(in_touched).join(replaced.select(*key), key, "left_anti").unionByName(winners)
    markers = current.sparkSession.createDataFrame([(d,) for d in touched], "task_date date").withColumn(MARKER, F.lit(True))
    return rows.unionByName(markers, allowMissingColumns=True).select(*_STORED.fieldNames())


def ingest_task_log_stream(spark: SparkSession, landing_dir: str, work: str, task_log: DataFrame,
                           available_now: bool = True):
    """Start (or resume) the ingestion query; with ``available_now`` it drains what has landed and stops."""
    start_partitioned_log(spark, task_log, work)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_drop(spark, batch, batch_id, work)

    w = read_stage_stream(spark, landing_dir).writeStream.foreachBatch(apply).option(
        "checkpointLocation", f"{work}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_ingest_task_log(spark: SparkSession, landing_dir: str, work: str, task_log: DataFrame) -> DataFrame:
    """Drain the landing folder into the task log under ``work`` and return the resulting log."""
    ingest_task_log_stream(spark, landing_dir, work, task_log)
    return read_partitioned_log(spark, work)


def quarantine(spark: SparkSession, work: str) -> DataFrame:
    """Rejected lines of every applied micro-batch."""
    return _of_all_batches(spark, work, "rejects", load.QUARANTINE)
