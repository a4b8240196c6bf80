"""Matching by key when only few rows match: exact results, and the other rows are not shuffled."""

from pyspark.sql import functions as F

from lineops.functions import keys
from lineops.sources import load
from lineops.sources.tables import TASK_LOG


def numbered(spark, n):
    """Rows ``a, b, n`` with a text and a null in some keys."""
    return spark.range(n).select(F.concat(F.lit("k"), F.col("id")).alias("a"),
                                 F.when(F.col("id") % 7 != 0, F.col("id") % 5).alias("b"), F.col("id").alias("n"))


def test_rows_are_told_apart_exactly(spark):
    rows = numbered(spark, 2000).unionByName(numbered(spark, 50))
    for wanted in (rows.where("n % 10 = 3"), rows.where("n < 0"), rows):
        some = wanted.select("a", "b")
        for kept, how in ((keys.rows_with(rows, some), "left_semi"), (keys.rows_without(rows, some), "left_anti")):
            assert sorted(r.n for r in kept.collect()) == sorted(r.n for r in rows.join(some, ["a", "b"], how).collect())


def test_full_bit_table_changes_no_result(spark):
    rows = numbered(spark, 500)
    close = keys.may_occur([rows["a"], rows["b"]], rows.where("n < 400").select("a", "b"), most=64)
    assert {r.n for r in rows.where(close).collect()} >= set(range(400))


def test_few_other_rows_are_taken(spark):
    rows = numbered(spark, 20000)
    close = keys.may_occur([rows["a"], rows["b"]], rows.where("n < 1000").select("a", "b"))
    assert 1000 <= rows.where(close).count() < 2500


def test_few_other_rows_are_taken_with_more_keys_than_bits(spark):
    """14 tasks for each of 400 new bikes fill a table of 4,096 bits; the bikes alone do not."""
    rows = spark.range(14000).selectExpr("concat('old', id div 14) AS bike", "id % 14 AS task")
    new = spark.range(5600).selectExpr("concat('new', id div 14) AS bike", "id % 14 AS task")
    assert keys.close_rows(rows, new, most=4096).count() < 2100
    both = new.unionByName(rows.where("task = 3"))
    assert keys.close_rows(rows, both, most=4096).where("task = 3").count() == 1000


def test_load_leaves_other_log_rows_in_place(spark, tmp_path):
    """Also when the staged keys are too many to be sent to every task, the other rows are in no shuffle."""
    day = F.lit("2023-05-02").cast("date")
    row = lambda n: [day, F.lit(100), F.lit(200), F.lit(150), F.lit("T1"), F.lit("100-1"), F.concat(F.lit("BU-"), n)]
    columns = lambda n: [c.cast(f.dataType).alias(f.name) for c, f in zip(row(n), TASK_LOG)]
    spark.range(20000).select(*columns(F.col("id"))).write.parquet(f"{tmp_path}/log")
    log = spark.read.parquet(f"{tmp_path}/log")
    # Lines made up for this test.
    lines = spark.range(1, 301).select(
        F.lit("task_log/2023-05-03/a.csv").alias("file_name"), F.lit("2023-05-03 20:00:00").cast("timestamp").alias("staged_at"),
        F.col("id").cast("int").alias("line_no"), F.concat(F.lit("2023-05-03,06:00:00,07:00:00,06:30:00,T1,100-1,BU-"), "id").alias("line"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = load.plan_task_log_load(log, lines, spark.createDataFrame([], load.LOADED_FILES))
        table = plan.table.collect()
        assert len(table) == 20000 and sum(str(r.task_date) == "2023-05-03" for r in table) == 299
        place = [int(r.bike_unit_id[3:]) for r in table]
        assert sum(b < a for a, b in zip(place, place[1:])) < 2000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        for rows in plan.persisted:
            rows.unpersist()
