"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations


from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics are on in Spark 4, so
# operators use try_* functions; timestamps are read as stored wall-clock
# values, which only holds with a fixed UTC session zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Samples of up to this many rows per group are cut before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # Streams remember every request id, which outgrows a heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

STORE_CONF = "spark.cohortlens.store.dir"


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, as a path string.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Jobs
    that cut lineage write there, never to a machine-local folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return found


def store_root(spark: SparkSession) -> str:
    """Folder for stored tables and models.

    ``spark.cohortlens.store.dir`` if set, else ``cohortlens-store`` inside
    the configured shared checkpoint folder.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return base.rstrip("/") + "/cohortlens-store"


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system (HDFS, S3, local) of ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    folder, fs = file_system(spark, path)
    return bool(fs.exists(folder))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, which may receive more files."""
    folder, fs = file_system(spark, path)
    return bool(fs.exists(folder) and fs.getFileStatus(folder).isDirectory())
