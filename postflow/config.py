"""Session settings and the shared work folder.

Jobs that write tables, checkpoints or models put them under a shared folder
taken from the session: ``spark.postflow.workDir`` when set, else the
cluster's ``spark.checkpoint.dir``. Only a local-mode session with neither
setting gets a fresh temporary folder, so no job ever writes machine-local
paths on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.postflow.workDir"


def session(app_name: str = "postflow", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs are written for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, checkpoints and models."""
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.postflow.workDir) to a shared folder")
    path = tempfile.mkdtemp(prefix="postflow-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    spark.conf.set(WORK_DIR_KEY, path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the work folder."""
    return os.path.join(work_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "checkpoints"))


JDBC_PREFIX = "spark.postflow.jdbc."
KAFKA_PREFIX = "spark.postflow.kafka."


def settings_under(spark: SparkSession, prefix: str) -> dict[str, str]:
    """The session's settings that start with ``prefix``, without it."""
    return {k[len(prefix):]: v for k, v in spark.conf.getAll.items() if k.startswith(prefix)}


def jdbc_settings(spark: SparkSession) -> dict | None:
    """JDBC connection options from the session (``spark.postflow.jdbc.url``,
    ``.driver``, ``.user``, ``.password`` and any other option), or None."""
    opts = settings_under(spark, JDBC_PREFIX)
    return opts if "url" in opts else None
