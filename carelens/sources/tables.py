"""Named Parquet tables and the folder a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach, so outputs written here survive the loss of any
    executor.  The session must set it; nothing falls back to a local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return f"{base.rstrip('/')}/carelens-jobs/{job}-{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the checkpoint folder and read it back: cuts lineage and survives lost executors."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
