"""Versions of employee records: what a record was, from when and until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineops.sources.tables import EMPLOYEE

COLUMNS = [f.name for f in EMPLOYEE.fields]


def employee_history(employee: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every employee's record with ``valid_from`` and ``valid_to``.

    ``changes`` has the employee columns and ``staged_at, file_name, line_no``; of several changes to an employee at
    one moment the last in that order counts. Records of ``employee`` held from the beginning (``valid_from`` null); an
    employee with several differing records starts with all of them. A change ends every current record that differs
    from it and starts a new version unless one equals it. Current versions have no ``valid_to``.
    """
    record = F.struct(*COLUMNS)
    order = F.struct("file_name", "line_no", record.alias("record"))
    events = changes.groupBy("employee_id", "staged_at").agg(F.max(order)["record"].alias("record"))
    in_time = Window.partitionBy("employee_id").orderBy("staged_at")
    before = F.lag("record").over(in_time)
    # Changes that repeat the record before them change nothing; the others follow one another without gaps.
    versions = (events.withColumn("new", before.isNull() | ~F.col("record").eqNullSafe(before)).where("new")
                .withColumn("valid_to", F.lead("staged_at").over(in_time))
                .withColumn("number", F.row_number().over(in_time)))

    first = versions.where("number = 1").select(
        F.col("employee_id").alias("of"), F.col("record").alias("change"), F.col("staged_at").alias("changed_at"), F.col("valid_to").alias("until"))
    start = employee.select(record.alias("record")).distinct().join(first, F.col("record.employee_id") == F.col("of"), "left")
    goes_on = F.col("record").eqNullSafe(F.col("change"))
    kept = start.select("record", F.lit(None).cast("timestamp").alias("valid_from"),
                        F.when(goes_on, F.col("until")).otherwise(F.col("changed_at")).alias("valid_to"), goes_on.alias("goes_on"))
    known = kept.where("goes_on").select(F.col("record.employee_id").alias("employee_id"), F.lit(1).alias("number"))
    begun = versions.join(known, ["employee_id", "number"], "left_anti").select("record", F.col("staged_at").alias("valid_from"), "valid_to")
    return kept.drop("goes_on").unionByName(begun).select("record.*", "valid_from", "valid_to")
