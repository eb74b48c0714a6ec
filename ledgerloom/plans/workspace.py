"""Where jobs write: folders under the cluster's shared checkpoint location."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_SETTING = "spark.ledgerloom.workspace"


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs may write to.

    ``spark.ledgerloom.workspace`` wins when set; otherwise the session's checkpoint folder
    (``spark.checkpoint.dir``, or the one set on the SparkContext) is used.
    """
    root = spark.conf.get(WORKSPACE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or spark.ledgerloom.workspace) on the session"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, never reused by another run."""
    return f"{shared_root(spark)}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as parquet into a fresh shared folder and read it back.

    Used where one intermediate result feeds several jobs: it is computed once, and its
    lineage is cut, so a lost executor re-reads files instead of recomputing the chain.
    """
    location = new_run_folder(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
