"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_local_session(
    app: str = "tidemark",
    cores: int | str = "*",
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only expect ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is configured.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    always wins. Only a local session without one gets a fresh temporary folder;
    on a cluster that would not be shared, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not (configured or fallback or re.match(r"local(\[|$)", sc.master)):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    target = configured or fallback or tempfile.mkdtemp(prefix="tidemark-ckpt-")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and drop its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path below the session's warehouse folder, where jobs keep saved tables."""
    root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, *parts)
