"""Approximate reach and heavy-hitter jobs over ``proc_claims``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.operators import sketches as ops
from carelens.sources import read_table


def approx_distinct_patients_per_procedure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per procedure code."""
    return ops.approx_distinct_patients_per_procedure(read_table(spark, tables_dir, "proc_claims"))


def approx_patients_per_diagnosis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per principal diagnosis."""
    return ops.approx_patients_per_diagnosis(read_table(spark, tables_dir, "proc_claims"))


def approx_top_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Procedure codes on at least one percent of coded claim rows."""
    return ops.approx_top_procedures(read_table(spark, tables_dir, "proc_claims"))
