"""Session settings every job relies on.

All jobs compute in UTC and read their reporting cut-off (``as_of``) from an
argument or from the session configuration, never from the wall clock.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

AS_OF_CONF = "spark.opsanalytics.asOf"
# Cut-off used when neither the caller nor the session names one: the end of
# the first reporting quarter of 2026, the period the shipped jobs cover.
DEFAULT_AS_OF = "2026-04-01 00:00:00"

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "opsanalytics",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create a session with the settings the jobs assume (UTC, adaptive execution, no UI).

    ``driver_memory`` applies when this call starts the JVM (local runs, where the driver
    also runs the tasks)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the UTC and adaptive-execution settings to a session made elsewhere."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def as_of(spark: SparkSession, value: str | dt.datetime | None = None) -> dt.datetime:
    """The reporting cut-off as a naive UTC datetime."""
    if value is None:
        value = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return dt.datetime.fromisoformat(str(value).replace("Z", "")).replace(tzinfo=None)


_LOCAL_ROOTS: dict[str, str] = {}


def state_root(spark: SparkSession) -> str:
    """Root folder for job state: ``spark.checkpoint.dir`` of the cluster (a shared file
    system). Only when it is unset in local mode (local runs and tests) a temporary folder
    is taken, once per application; on a cluster an unset folder is an error."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            # Executors on other machines cannot read a folder on this one.
            raise RuntimeError("set spark.checkpoint.dir to a folder on a file system all executors share")
        root = tempfile.mkdtemp(prefix="opsanalytics-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for job state (stream checkpoints, stored tables) under :func:`state_root`."""
    return os.path.join(state_root(spark).rstrip("/"), name)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the job state root, unique per call."""
    base = work_dir(spark, name)
    return f"{base}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per
    application. Needed only by jobs that run Python code on executors."""
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="opsanalytics-pkg-"), "opsanalytics")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir), base_dir="opsanalytics")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
