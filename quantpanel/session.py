"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Heap for local-mode sessions, where the driver JVM runs every task.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, app_name: str = "quantpanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and Arrow transfer on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the folder must be configured; a machine-local folder is
    only created as a fallback when the session runs in local mode.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="quantpanel-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where an intermediate is read several times (scalar subqueries,
    repeated joins): later stages read the stored result instead of
    re-planning and recomputing the whole chain, and a lost executor only
    costs the stored partitions.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package's functions usable in the executors' Python workers.

    Grouped pandas functions run in Python workers on the executors.  By
    default their code is sent by reference (module and name), which only
    works where the package is installed.  Registering the package with
    PySpark's serializer sends the functions it defines by value instead, so
    the workers need only PySpark, pandas and NumPy, and no file has to be
    staged anywhere.
    """
    import quantpanel

    cloudpickle.register_pickle_by_value(quantpanel)
