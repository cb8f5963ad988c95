"""Session helpers: the settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "gridwx", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time, adaptive execution with partition coalescing and skew-join
    splitting, Arrow transfer for the few pandas steps, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def require_utc(spark: SparkSession) -> None:
    """All instants in the tables are UTC; day, year and month keys are taken in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


#: Most rows of payloads, such as station files, that a scan decodes or a Python worker gets at
#: once. Spark's defaults of thousands of them would need gigabytes a task.
PAYLOAD_BATCH_ROWS = 32

_BATCH_SETTINGS = ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")


def bound_payload_batches(spark: SparkSession) -> None:
    """Lower the session's batch sizes to ``PAYLOAD_BATCH_ROWS`` where they are larger or unlimited."""
    for setting in _BATCH_SETTINGS:
        if not 0 < int(spark.conf.get(setting)) <= PAYLOAD_BATCH_ROWS:
            spark.conf.set(setting, str(PAYLOAD_BATCH_ROWS))


#: Bytes of code beyond which the JVM interprets a method instead of compiling it.
JVM_METHOD_BYTES = 8000


def compile_wide_rows(spark: SparkSession) -> None:
    """Have Spark split generated code that the JVM would leave uncompiled, as for rows of many parsed columns."""
    setting = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(setting)) > JVM_METHOD_BYTES:
        spark.conf.set(setting, str(JVM_METHOD_BYTES))


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location is read from ``spark.checkpoint.dir`` (or the context's current
    checkpoint folder). Only a local-mode session that names none, such as a test
    session, gets a fresh temporary folder registered as its checkpoint folder; a
    cluster session without one is an error, since executors would not share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            configured = tempfile.mkdtemp(prefix="gridwx-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    path = root
    for part in parts:
        path = path.rstrip("/") + "/" + part.strip("/")
    return path


def local_path(uri: str) -> str:
    """File-system path of a ``file:`` URI (paths without a scheme pass unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder under the shared location, unique to this call."""
    base = shared_dir(spark, *parts)
    suffix = os.urandom(6).hex()
    return base.rstrip("/") + "/run-" + suffix
