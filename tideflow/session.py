"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Runtime options every job relies on: UTC for all epoch/timestamp
# conversions, adaptive execution for runtime re-planning (partition
# coalescing, skew-join splitting, broadcast switching).
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options this library needs to an existing session."""
    for key, value in RUNTIME_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_LOCAL_DIR_CONF = "tideflow.local.dir"
_SHIPPED_CONF = "tideflow.pyfiles.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Functions that run in Python workers (pandas folds, table functions,
    stateful stream functions) are resolved by module name there, so the
    package is zipped once per session and added with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="tideflow-pyfiles-"), "tideflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tideflow")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Without it, a session on this machine
    alone gets a fresh local folder; on a cluster that is an error, as
    executors could not read each other's files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_DIR_CONF, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="tideflow-")
        spark.conf.set(_LOCAL_DIR_CONF, base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one job run."""
    return f"{shared_dir(spark)}/tideflow/{name}-{uuid.uuid4().hex[:12]}"
