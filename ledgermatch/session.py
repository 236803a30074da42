"""Session helpers: building a session for command-line use and finding the
shared folder that jobs may write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "ledgermatch",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Adaptive query execution re-plans joins, splits skewed partitions and
    coalesces small ones from runtime sizes (aiming at 128 MiB per shuffle
    partition); the session time zone is UTC because stored execution times
    and report formats are defined in UTC; streaming state lives in RocksDB
    so per-key reconciliation state may exceed executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               # Expression building skips capturing Python call sites.
               .config("spark.python.sql.dataFrameDebugging.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write restartable intermediate tables and streaming progress below
    it. The setting is read from the session, never invented here, so that a
    job on a cluster never falls back to a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/ledgermatch/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable by the executors' Python workers.

    Jobs that run Python inside tasks (workbook decoding and encoding) call
    this once per Spark context; it zips the package on the driver and hands
    it to ``addPyFile``, which distributes it with the job. Deployments that
    already install the package on every executor lose nothing.
    """
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    key = (id(spark.sparkContext), package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-py-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as bundle:
        for root, _, files in os.walk(package_dir):
            for file in files:
                if file.endswith(".py") or file.endswith(".sql"):
                    full = os.path.join(root, file)
                    bundle.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
