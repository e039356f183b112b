"""Spark session construction and the shared working folder."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_intermediate: set[str] = set()

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Pages shrink tenfold in a shuffle and take long to parse, so small partitions are worth their task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courtbook",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster pass no master and let spark-submit decide; the local master
    is only a convenience for development.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Up to this number of partitions, Spark writes a shuffle without holding a task's rows in memory.
UNBUFFERED_PARTITIONS = 200


def tasks_for(spark: SparkSession, shares: int) -> int:
    """How many tasks take these shares of rows: one each, at least one a core.

    Very many shares go up to ten to a task before there are more than ``UNBUFFERED_PARTITIONS``.
    """
    return max(min(shares, UNBUFFERED_PARTITIONS), shares // 10, spark.sparkContext.defaultParallelism)


def work_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, stream state and intermediate tables.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as is. Only when the setting is absent (a local development session) is a
    fresh local folder made and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="courtbook-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """Path of a new sub-folder of the working folder for one run of a job.

    Only the path is chosen here; Spark's file system makes the folder when something is written.
    """
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


#: Rows of text that go to Python at once. Spark's own 10,000 take tens of megabytes in both processes.
TEXT_ROWS = 1000


def limit_text_batches(spark: SparkSession) -> None:
    """From now on, rows of this session go to Python at most ``TEXT_ROWS`` at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXT_ROWS:
        spark.conf.set(setting, TEXT_ROWS)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder under the working folder and read it back.

    Cuts the lineage: later branches and retries read the files instead of recomputing. The shuffle
    files of the write go with it. Pass the result to ``release`` when nothing reads it any more;
    what is left goes when the process ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    _intermediate.add(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored.intermediate_path = path
    return stored


def release(stored: DataFrame) -> None:
    """Delete the files of an intermediate table made by ``materialize`` in this process."""
    path = getattr(stored, "intermediate_path", None)
    if path in _intermediate:
        _delete(stored.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
    _intermediate.discard(path)


@atexit.register
def _release_all() -> None:
    spark = SparkSession.getActiveSession()
    for path in list(_intermediate) if spark else ():
        _delete(spark, path)
