"""Where the jobs keep the tables they write and their stream checkpoints.

Every written table and stream checkpoint goes under the shared folder named
by the session's ``spark.checkpoint.dir``, which a cluster points at storage
every executor can reach. A job never falls back to a machine-local folder.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return root


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]+", "_", text.strip("/")) or "root"


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder of the tables the jobs maintain for the data under ``source_dir``."""
    return os.path.join(checkpoint_root(spark), "atmpulse", _slug(source_dir))


def run_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A fresh folder for one run of ``job`` (never reused, never removed)."""
    return os.path.join(warehouse_dir(spark, source_dir), "runs",
                        f"{_slug(job)}-{uuid.uuid4().hex[:12]}")


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for an intermediate table."""
    return os.path.join(checkpoint_root(spark), "atmpulse-stage", f"{_slug(name)}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage of a result that later steps read more than once, so it
    is computed a single time and survives the loss of an executor. Each
    call writes a new folder.
    """
    spark = df.sparkSession
    path = stage_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
