"""Where jobs keep their output, checkpoints and materialised tables.

Jobs never pick a machine-local temporary folder: everything a job writes for
itself goes under the shared folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder per run, so executors on any
host can read it and a lost executor's work can be recomputed from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/tagstream-runs/{label}-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the context's reliable checkpoints at ``spark.checkpoint.dir``.

    The setting reaches the context only when given at session start; one
    set later on the session is applied here.  Raises when neither names a
    folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    spark.sparkContext.setCheckpointDir(work_root(spark))
    return spark.sparkContext.getCheckpointDir()
