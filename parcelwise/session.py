"""Session helpers: a tuned local session, and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.parcelwise.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "parcelwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    On a cluster, size ``shuffle_partitions`` so that one shuffle partition is
    roughly 128-256 MB of shuffle data; adaptive execution coalesces small ones.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    """Whether all tasks run in this process; ``local-cluster`` has executors of its own."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local (tests, laptops), a
    fresh private folder is created for this run. On a cluster the setting is
    required, because executors must all see the folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="parcelwise-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def output_dir(spark: SparkSession, job: str) -> str:
    """Folder where a job writes its side outputs (models, scores, files).

    A new sub-folder per job and run, so that no earlier output is ever
    replaced. It lies under ``spark.parcelwise.outputDir`` when set, else under
    the checkpoint folder: executors write these files and others read them
    back, so a folder of one machine will not do.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or checkpoint_dir(spark)
    return os.path.join(base, job, f"run-{uuid.uuid4().hex[:12]}")


def removed_at_exit(spark: SparkSession, path: str) -> str:
    """Have a folder that this run makes removed when the session's JVM ends; returns its path."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    system.mkdirs(folder)  # only a folder that exists can be marked
    system.deleteOnExit(folder)
    return path


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a result is read by several later steps: it is computed once,
    the read-back plan is a plain scan (lineage cut, so plans stay small),
    and the files survive lost executors. One write, unlike
    ``DataFrame.checkpoint``, which computes its input twice when not cached.
    The folder is removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    removed_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
