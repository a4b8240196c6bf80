"""Tables written by the jobs: whole-table versions, partitioned histories and named registration.

A *versioned table* is a folder of numbered versions. A writer stages the new
version under a unique hidden name and then renames it to the next number; a
directory rename is atomic on HDFS and local file systems, so readers, who
always open the highest number, see either the old or the new table and never
a half-written one. Earlier versions are kept, which also lets a failed job be
rerun from the state it started with.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disks, HDFS and object stores that Spark can write.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{10})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    return bool(fs.rename(s, d))


def remove(spark: SparkSession, made: str) -> None:
    """Remove a folder that the caller wrote earlier in the same run."""
    fs, p = _fs(spark, made)
    fs.delete(p, True)


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    out = []
    for name in list_names(spark, table_dir):
        m = _VERSION.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    v = versions(spark, table_dir)
    return f"{table_dir}/v{v[-1]:010d}" if v else None


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Session settings that hold inside the ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _open_files(spark: SparkSession, most: int = 24):
    """Lets a task write up to ``most`` partitions side by side, so it need not sort, and spill, its rows first."""
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": most})


def commit_folder(spark: SparkSession, target: str, parts: dict[str, DataFrame],
                  partition_by: dict[str, list[str]] | None = None) -> None:
    """Write named DataFrames into sub-folders of ``target``, which appears whole, by one rename, or not at all."""
    parent = target.rpartition("/")[0]
    stage = f"{parent}/_staging-{uuid.uuid4().hex}"
    for name, df in parts.items():
        w = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            with _open_files(spark):
                w.partitionBy(*cols).parquet(f"{stage}/{name}")
        else:
            w.parquet(f"{stage}/{name}")
    # Renaming onto a folder that another writer made meanwhile would put this one inside it.
    lost = path_exists(spark, target) or not rename(spark, stage, target)
    if lost or path_exists(spark, f"{target}/{stage.rpartition('/')[2]}"):
        raise RuntimeError(f"could not commit {target}; another writer may have committed it first")


def commit_version(spark: SparkSession, table_dir: str, parts: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None) -> str:
    """Write named DataFrames as one new version of ``table_dir`` and commit it with one rename.

    ``parts`` maps a sub-folder name to its DataFrame, so a table and its
    bookkeeping (for example the list of loaded files) change together.
    """
    existing = versions(spark, table_dir)
    target = f"{table_dir}/v{(existing[-1] + 1) if existing else 1:010d}"
    commit_folder(spark, target, parts, partition_by)
    return target


def read_part(spark: SparkSession, version_path: str, name: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(f"{version_path}/{name}")


def replace_table(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Replace a versioned table as a whole and return it read back from the committed version."""
    path = commit_version(spark, table_dir, {"data": df})
    return read_part(spark, path, "data")


def read_table_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version_path(spark, table_dir)
    return None if path is None else read_part(spark, path, "data")


def register_table(spark: SparkSession, namespace: str, name: str, location: str) -> None:
    """Expose a Parquet folder as ``namespace.name`` in the session catalog, replacing an earlier definition."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
    spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{location}'")


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into a partitioned Parquet folder, replacing only the partitions it holds.

    Dynamic partition overwrite rewrites the partitions present in ``df`` and
    leaves every other partition as it is, so appending a run or refreshing a
    set of dates never rewrites the rest of the table; a retried write
    replaces its own partial output.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def run_id(ts_col: str = "run_timestamp"):
    """A path-safe partition value for a run timestamp, exact to the microsecond."""
    return F.date_format(F.col(ts_col), "yyyyMMdd'T'HHmmssSSSSSS")
