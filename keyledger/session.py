"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock (all record times are UTC),
# adaptive execution for skew and partition coalescing, Arrow for the few
# pandas-backed operators.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "keyledger",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's base settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage-cutting tables.

    Read from ``spark.checkpoint.dir`` as the cluster configures it. Jobs
    never invent a machine-local folder: if it is unset, that is an error
    the caller must fix (tests set it to their own scratch folder).
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
