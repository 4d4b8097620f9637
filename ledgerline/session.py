"""Session settings and the shared working folder.

Jobs that write tables (staging, clean layers, issue log, published versions,
stream checkpoints) put them under one *workspace* folder.  On a cluster that
folder must be shared storage, so it is taken from the session:

* ``ledgerline.workspace`` if set, else
* ``<spark.checkpoint.dir>/ledgerline``.

Only a ``local[...]`` session with neither setting gets a fresh temporary
folder (and its checkpoint directory is pointed there too).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "ledgerline.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job relies on; applied with ``configure`` when unset.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the UI off."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    b = b.config("spark.sql.catalogImplementation", "in-memory")
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Dates, hours and weekdays are defined in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  A
    local session without one gets a new temporary folder; a cluster session
    without one is an error, because executors need shared storage.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)")
    current = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(current)
    spark.conf.set(CHECKPOINT_CONF, current)
    return current


def workspace(spark: SparkSession, *parts: str) -> str:
    """Path of a folder under the workspace; see the module docstring."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = checkpoint_dir(spark).rstrip("/") + "/ledgerline"
    else:
        checkpoint_dir(spark)
    return "/".join([root.rstrip("/"), *parts]) if parts else root
