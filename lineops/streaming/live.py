"""Live boards kept current by Structured Streaming as task-log files land.

Both boards are stateful streaming aggregations with no watermark: a row for
an earlier date that arrives late still counts, and nothing is dropped. The
state lives in the query's checkpoint folder, so a restarted query resumes
from its last committed micro-batch without counting a file twice. Between
micro-batches executors keep it in RocksDB on their disks, because the daily
output remembers every finished bike and would outgrow their memory. Each
micro-batch replaces the board table with the complete, current result as a
new committed version (an idempotent write keyed by the board, so replaying a
batch after a failure writes the same table again).

The boards are small (one row per date, or per date and task), so complete
output mode is the right fit; the large input is only ever read incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineops.functions import facts
from lineops.sources import store
from lineops.sources.tables import TASK_LOG

KEPT_VERSIONS = 3

_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
}


def read_log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The task-log Parquet files under ``landing_dir`` as a stream, in arrival order."""
    return (
        spark.readStream.schema(TASK_LOG)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def daily_output_stream(log: DataFrame, final_task: str = facts.FINAL_TASK) -> DataFrame:
    """Streaming distinct bikes at the final step per date: deduplicate ``(date, bike)``, then count."""
    return (
        log.where(F.col("task_id") == final_task)
        .select(F.col("task_date").alias("ds"), "bike_unit_id")
        .dropDuplicates(["ds", "bike_unit_id"])
        .groupBy("ds")
        .agg(F.count(F.lit(1)).alias("y"))
    )


def task_on_time_stream(log: DataFrame) -> DataFrame:
    """Streaming on-time, late and open counts per date and task ID as stored."""
    return log.groupBy("task_date", "task_id").agg(
        F.count(F.lit(1)).alias("task_rows"),
        facts.on_time_count().alias("on_time"),
        facts.late_count().alias("late"),
        facts.open_count().alias("open_rows"),
    ).select("*", facts.rounded_percent("on_time", "task_rows").alias("on_time_pct"))


def run_board(spark: SparkSession, board: DataFrame, board_dir: str, checkpoint_dir: str,
              available_now: bool = True):
    """Run a board query that rewrites ``board_dir`` with the complete result after each micro-batch.

    The last few versions that the run wrote stay, for readers that have just opened one.

    With ``available_now`` the query processes everything that has landed and
    stops (a scheduled run); otherwise it keeps running every few seconds.
    """

    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        made.append(store.commit_version(spark, board_dir, {"data": batch}))
        if len(made) > KEPT_VERSIONS:
            store.remove(spark, made.pop(0))

    w = board.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with store.settings(spark, STATE_ON_DISK):
        q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_board(spark: SparkSession, board_dir: str) -> DataFrame | None:
    """The latest committed version of a board."""
    return store.read_table_version(spark, board_dir)


def stream_daily_output(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run the daily-output board over everything landed so far and return it."""
    log = read_log_stream(spark, landing_dir, files_per_batch)
    run_board(spark, daily_output_stream(log), f"{work}/board", f"{work}/checkpoint")
    return read_board(spark, f"{work}/board").select("ds", "y")


def stream_task_on_time_by_day(spark: SparkSession, landing_dir: str, work: str, files_per_batch: int = 1) -> DataFrame:
    """Run the on-time floor board over everything landed so far and return it."""
    log = read_log_stream(spark, landing_dir, files_per_batch)
    run_board(spark, task_on_time_stream(log), f"{work}/board", f"{work}/checkpoint")
    return read_board(spark, f"{work}/board").select(
        "task_date", "task_id", "task_rows", "on_time", "late", "open_rows", "on_time_pct"
    )
