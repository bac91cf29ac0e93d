"""A patient master with its history, kept current over successive roster imports.

Every import writes one new folder: the versions it closed, and all current ones.
Closed versions are never read or written again by later imports, so an import costs
as much as the current patients, however long the history.  Nothing is overwritten; an
import that fails leaves a folder that no later step refers to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.roster import drop_blank_keys, proper_case_names

DETAILS = ["first_name", "last_name", "address_line1", "address_line2", "city", "state", "zip", "primary_insurance"]
VERSION = "mrn string, from_import int, to_import int, " + ", ".join(f"{c} string" for c in DETAILS)


def latest_details(roster: DataFrame) -> DataFrame:
    """``mrn`` and its ``new`` details: those of its last row in the import."""
    return proper_case_names(drop_blank_keys(roster)).groupBy("mrn").agg(F.max_by(F.struct(*DETAILS), "row_seq").alias("new"))


def apply_import(current: DataFrame, roster: DataFrame, number: int) -> DataFrame:
    """The current versions after import ``number``, and those that it closed (``to_import`` set).

    Details are compared in every column, NULL being equal to NULL only.  Patients missing from
    the import keep their version.
    """
    old = current.select("mrn", "from_import", F.struct(*DETAILS).alias("old"))

    def version(start: Column, end: Column, details: str) -> Column:
        return F.struct(start.cast("int").alias("from_import"), end.cast("int").alias("to_import"), F.col(details).alias("details"))

    kept = version(F.col("from_import"), F.lit(None), "old")
    closed = version(F.col("from_import"), F.lit(number), "old")
    opened = version(F.lit(number), F.lit(None), "new")
    versions = (
        F.when(F.col("new").isNull() | F.col("old").eqNullSafe(F.col("new")), F.array(kept))
        .when(F.col("old").isNull(), F.array(opened))
        .otherwise(F.array(closed, opened))
    )
    changed = old.join(latest_details(roster), "mrn", "full").select("mrn", F.explode(versions).alias("v"))
    return changed.select("mrn", "v.from_import", "v.to_import", "v.details.*")


def _versions(spark: SparkSession, master_dir: str, steps: list[str], kind: str) -> DataFrame:
    if not steps:
        return spark.createDataFrame([], VERSION)
    read = spark.read.schema(f"{VERSION}, step string, kind string").option("basePath", master_dir)
    return read.parquet(*[f"{master_dir}/step={s}" for s in steps]).where(F.col("kind") == kind).drop("step", "kind")


def update_master(spark: SparkSession, master_dir: str, applied: list[str], roster: DataFrame, number: int) -> list[str]:
    """Apply one import to the master in ``master_dir``; ``applied`` names its earlier steps, and the result one more."""
    step = f"{number}-{uuid.uuid4().hex}"
    kind = F.when(F.col("to_import").isNull(), F.lit("current")).otherwise(F.lit("closed"))
    after = apply_import(_versions(spark, master_dir, applied[-1:], "current"), roster, number)
    after.withColumn("kind", kind).write.partitionBy("kind").parquet(f"{master_dir}/step={step}")
    return [*applied, step]


def master_history(spark: SparkSession, master_dir: str, applied: list[str]) -> DataFrame:
    """Every version of every patient; ``to_import`` is NULL for the current one."""
    current = _versions(spark, master_dir, applied[-1:], "current")
    return current.unionByName(_versions(spark, master_dir, applied, "closed"))
