"""Spark session settings and the shared work folder of the jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned around: adaptive execution re-plans joins and
# coalesces partitions at run time, and splits skewed join partitions (the
# shared kiosk account holds a tenth of the log). Times are zone-free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Target size of a shuffle partition after coalescing; with adaptive execution a cluster run can
    # start from many shuffle partitions and let Spark merge them to about this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app: str = "lineops", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster leave ``master`` unset."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh folder
    under the machine's temporary directory is created and registered; on a
    cluster the setting is required, since a machine-local folder would not
    be visible to executors or survive their loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    root = tempfile.mkdtemp(prefix="lineops-ckpt-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job, under the checkpoint root; a new one unless ``run_id`` is given."""
    return f"{checkpoint_root(spark)}/lineops/{job}/{run_id or uuid.uuid4().hex}"
