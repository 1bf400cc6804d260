"""Session helpers: a configured SparkSession and lineage cuts to shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Lets a query delete its shuffle files when it ends, instead of whenever the driver next collects garbage.
RELEASE_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, converts joins to broadcast joins from measured sizes and splits
# skewed join partitions.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of a module by value when they are sent to executors.

    Functions that run inside tasks (``mapInPandas`` bodies) then need nothing
    from this package installed on the executors.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def build_session(app_name: str = "chargeready", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The folder must be on storage every executor and the driver can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder (for example on HDFS or object storage)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Later stages read the written files, so a lost executor costs a re-read,
    not a recomputation of everything upstream. The shuffles that led to them
    are deleted at once, so that a job of many steps holds the disk of one.
    """
    checkpoint_dir(df.sparkSession)
    with _releasing_shuffles(df.sparkSession):
        # The setting counts for frames made under it, and ``df`` was made before.
        return df.select("*").checkpoint(eager=True)


def compact_checkpoint(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Like :func:`reliable_checkpoint`, for many rows of few columns: written as Parquet, they take a fraction of the disk.

    ``folder`` is one of :func:`passing_folder`, for steps that only the next ones read.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:12]}" if folder else job_folder(df.sparkSession, name)
    with _releasing_shuffles(df.sparkSession):
        df.select("*").write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for steps of a job, deleted at the end of the block."""
    path = job_folder(spark, name)
    try:
        yield path
    finally:
        own = spark._jvm.org.apache.hadoop.fs.Path(path)
        own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


@contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(RELEASE_CONF, "false")
    spark.conf.set(RELEASE_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_CONF, before)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, inside the shared checkpoint folder."""
    import posixpath

    return posixpath.join(checkpoint_dir(spark), "chargeready", f"{name}-{uuid.uuid4().hex[:12]}")
