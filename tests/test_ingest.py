"""The streamed load of the task log, stopped at each of its steps and started again."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lineops.sources import load, store
from lineops.sources.tables import STAGE_LINES, TASK_LOG, load_tables
from lineops.streaming import ingest, live
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir


class Stop(Exception):
    pass


@pytest.fixture(scope="module")
def drops(spark, tmp_path_factory):
    """Two landed files of stage lines, and the log and quarantine that the batch load makes of them."""
    folder = str(tmp_path_factory.mktemp("drops"))
    t = load_tables(spark, data_dir("odd"))
    times = [r[0] for r in t.stage_lines.select("staged_at").distinct().orderBy("staged_at").collect()]
    late = F.col("staged_at") >= F.lit(times[len(times) // 2])
    for name, rows in (("a", t.stage_lines.where(~late)), ("b", t.stage_lines.where(late))):
        rows.coalesce(1).write.parquet(f"{folder}/landing/{name}")
    start = t.task_log.where("task_date >= '2023-12-18'")
    log = load.load_task_log_files(spark, f"{folder}/batch", t.stage_lines, start)
    rejects = store.read_part(spark, store.current_version_path(spark, f"{folder}/batch"), "quarantine")
    return f"{folder}/landing", start, rows_of_spark(log), rows_of_spark(rejects)


@pytest.mark.parametrize(("step", "call", "after"), [
    ("rename", 1, False), ("rename", 2, False), ("rename", 2, True), ("write_partitions", 1, True), ("rename", 3, True)],
    ids=["start not written", "batch not written", "batch not applied", "dates kept", "dates not removed"])
def test_stopped_load_goes_on(spark, drops, tmp_path, monkeypatch, step, call, after):
    landing, task_log, log, rejects = drops
    work = f"{tmp_path}/work"
    real, calls = getattr(store, step), []

    def stopping(*args):
        calls.append(args)
        if len(calls) == call and not after:
            raise Stop
        done = real(*args)
        if len(calls) == call:
            raise Stop
        return done

    with monkeypatch.context() as m:
        m.setattr(store, step, stopping)
        with pytest.raises((Stop, StreamingQueryException)):
            ingest.stream_ingest_task_log(spark, landing, work, task_log)
    assert_same_rows(rows_of_spark(ingest.stream_ingest_task_log(spark, landing, work, task_log)), log, "log")
    assert_same_rows(rows_of_spark(ingest.quarantine(spark, work)), rejects, "quarantine")


def test_rows_without_a_bike_or_date_are_kept(spark, drops, tmp_path):
    landing, task_log, log, _ = drops
    odd = task_log.limit(1).withColumn("bike_unit_id", F.lit(None).cast("string")).withColumn("task_id", F.lit("T1"))
    odd = odd.unionByName(odd.withColumn("task_date", F.lit(None).cast("date")))
    got = ingest.stream_ingest_task_log(spark, landing, f"{tmp_path}/work", task_log.unionByName(odd))
    assert_same_rows(rows_of_spark(got), log + rows_of_spark(odd), "log")


def test_backlog_is_one_batch_in_staged_order(spark, tmp_path):
    # Made-up lines for one bike: the file staged last lands first.
    log = spark.createDataFrame([(dt.date(2024, 1, 1), 0, 60, 60, "T1", "old", "b")], TASK_LOG)
    for hour in (3, 2, 1):
        line = f"2024-01-02,08:00:00,08:10:00,08:09:00,T1,staged at {hour},b"
        rows = [("task_log/x.csv", dt.datetime(2024, 1, 2, hour), 2, line)]
        spark.createDataFrame(rows, STAGE_LINES).coalesce(1).write.parquet(f"{tmp_path}/landing/{3 - hour}")
    got = ingest.stream_ingest_task_log(spark, f"{tmp_path}/landing", f"{tmp_path}/work", log)
    assert [r.employee_id for r in got.collect()] == ["staged at 3"]
    assert len(store.list_names(spark, f"{tmp_path}/work/batches")) == 1


def test_boards_keep_their_state_on_disk(spark, tmp_path):
    rows = [(dt.date(2024, 1, 1), 0, 60, 60, "T14", "e", bike) for bike in ("a", "a", "b")]
    spark.createDataFrame(rows, TASK_LOG).write.parquet(f"{tmp_path}/landing")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    assert live.stream_daily_output(spark, f"{tmp_path}/landing", f"{tmp_path}/work", 99).first().y == 2
    assert "RocksDB" in spark.read.text(f"{tmp_path}/work/checkpoint/offsets/0", wholetext=True).first()[0]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
