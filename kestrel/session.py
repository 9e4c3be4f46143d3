"""Session-level helpers: the shared work folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # a Spark Connect session has no context; the setting is all there is
        return None


def _master(spark: SparkSession) -> str:
    try:
        return spark.sparkContext.master or ""
    except Exception:
        return spark.conf.get("spark.master", "") or ""


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and intermediate tables.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder, which is then also set as its checkpoint folder; a cluster
    session without a shared folder is an error, since a machine-local
    folder would be invisible to the other executors.
    """
    base = _configured_checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    if not _master(spark).startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    base = tempfile.mkdtemp(prefix="kestrel-")
    try:
        spark.sparkContext.setCheckpointDir(base)
    except Exception:  # a session without a context keeps the folder in its settings instead
        spark.conf.set("spark.checkpoint.dir", base)
    return base


def work_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/kestrel/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written to the shared folder and read back: computed once, and safe from lost executors."""
    path = work_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
