"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs are designed around.  They are all safe to
# change on a live session; cluster-level sizing (executors, memory,
# shuffle partitions) is left to whoever launches the application.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Shuffles start with many partitions, which adaptive execution merges up to a small size.
# So a task's hash tables stay small, even if the session asks for few partitions. Up to 200
# partitions Spark writes shuffle files without sorting the rows in memory.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
LEAST_PARTITIONS = 200


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (AQE, skew joins, UTC)."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tablewash",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A single-machine session for development, tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach; it
    is read from the session.  Only when it is unset (a bare local session)
    is a private folder created and registered in its place.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the setting.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("on a cluster, spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tablewash-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, small_tasks: bool = False) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Cuts the lineage: a lost executor costs nothing that was stored, and every
    later reader sees the same rows. The shuffle files behind the rows have then
    served their purpose, so Spark is told to delete them at the end of the write.

    ``small_tasks`` is for rows that pass several large aggregates: their shuffles
    are cut finer during the write (:data:`SMALL_TASKS`).
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    settings = {SHUFFLE_CLEANUP: "true"}
    if small_tasks:
        partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
        settings |= {**SMALL_TASKS, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe identifier that no earlier run has used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
