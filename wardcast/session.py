"""Spark session helpers shared by the jobs."""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "wardcast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the planning jobs.

    Adaptive query execution re-plans joins and partition counts at run time,
    so broadcast choices follow measured sizes rather than estimates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate tables that the driver and all executors share.

    This is ``spark.checkpoint.dir``.  A session that doesn't set it uses a folder
    in its warehouse, which Spark also expects on shared storage.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        own = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or own)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder name for the results of one job run, under the shared folder."""
    return f"{checkpoint_root(spark)}/wardcast-runs/{job}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session's JVM may have ended
        jvm = spark._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, removed when this Python process ends."""
    path = f"{checkpoint_root(spark)}/wardcast-scratch/{name}-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    return path


def keep_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written table, so they don't compute it again and
    losing an executor costs none of it.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parquet_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path`` read with ``schema``, or None when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
