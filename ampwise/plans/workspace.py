"""Where jobs keep what they write: under the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs never fall back to a machine-local temporary folder. Every run writes
into a fresh sub-folder, so a job never removes or overwrites what another
run (or a user) put there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Makes DataFrame.checkpoint() usable with the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``."""
    return f"{shared_root(spark)}/ampwise-runs/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Writes the result once to the shared checkpoint folder and cuts its
    lineage, so exporting it and returning it do not compute it twice."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
