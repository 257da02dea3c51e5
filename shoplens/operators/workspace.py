"""Shared folders for checkpoints, intermediate tables and job outputs.

On a cluster the session names a shared folder in ``spark.checkpoint.dir``; every job
that writes intermediate or output data puts it under that folder, so the data survives
the loss of an executor and is readable from every node.  Only a local session without
that setting falls back to a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, configured on first use."""
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured and sc.getCheckpointDir():
        # Set on the context directly (SparkContext.setCheckpointDir) rather than as a setting.
        return sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shoplens-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder shared by all nodes; "
        "shoplens keeps checkpoints and job outputs there"
    )


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this run, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "shoplens", job, uuid.uuid4().hex)


def lasting_folder(spark: SparkSession, job: str) -> str:
    """The job's own output folder, the same in every run of it, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "shoplens", "output", job)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a table of this run and read from there, which cuts its lineage.

    A checkpoint keeps the planner's size estimate, which every join multiplies: in a loop its digits
    double each round, until planning takes longer than the work.  A table has the size of its files.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
