"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps are NTZ and the session
# time zone is pinned so that nothing depends on the host's zone.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # A JSON object that repeats a key is valid.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def ship_python_code() -> None:
    """Send lakeforge's Python functions to workers by value.

    Python workers may not have the package installed (a notebook, a local
    run from a checkout); pickling its functions by value makes UDFs work
    either way.
    """
    import lakeforge
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(lakeforge)


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    ship_python_code()
    return spark


def local_session(app_name: str = "lakeforge", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local-mode session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="lakeforge-warehouse-"))
    )
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_python_code()
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the cluster's ``spark.checkpoint.dir``.

    Spark adds a folder of its own for each application below it; jobs use the
    named folder itself, so that models and metrics outlive the application.
    On a cluster this setting must name shared storage. Only a local-mode
    session without the setting gets a fresh private folder, so that tests and
    laptops work without configuration.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lakeforge jobs")
        root = tempfile.mkdtemp(prefix="lakeforge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(source_dir, f"{name}.parquet")
