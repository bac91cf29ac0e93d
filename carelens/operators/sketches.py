"""Mergeable sketches for reach and heavy-hitter reporting at scale.

Distinct patients per code use theta sketches: exact while a group holds
fewer than ``2**lg_nominal_entries`` distinct values and within about
``1/sqrt(2**lg_nominal_entries)`` relative error beyond.  Heavy hitters use a
frequent-items sketch whose count error is at most ``3.5 / max_items`` of
the rows.  Both are partial aggregates, so a hot code costs one sketch per
task rather than one row per claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.audit import principal_diagnosis


def approx_distinct_per_group(df: DataFrame, group: str, value: str, out: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct ``value`` per non-NULL ``group``; the set of groups is exact."""
    return df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.col(value), lg_nominal_entries)).cast("double").alias(out)
    )


def approx_distinct_patients_per_procedure(claims: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct patients per procedure code."""
    return approx_distinct_per_group(claims, "procedure_code", "patient_id", "patients_estimate", lg_nominal_entries)


def approx_patients_per_diagnosis(claims: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct patients per principal diagnosis code."""
    principal = principal_diagnosis(claims.select("patient_id", "diagnosis_codes"))
    return approx_distinct_per_group(
        principal, "principal_diagnosis_code", "patient_id", "patients_estimate", lg_nominal_entries
    )


def approx_heavy_hitters(
    df: DataFrame, col: str, min_share: float = 0.01, max_items: int = 10000, out: str = "count_estimate"
) -> DataFrame:
    """Values holding at least ``min_share`` of the non-NULL rows, with estimated counts.

    One global aggregate builds the sketch and counts the rows; values are
    listed when their estimate reaches three quarters of the threshold, which
    with the sketch's error bound lists every value at the threshold and none
    below half of it.
    """
    k = int(2 / min_share)
    summary = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k(`{col}`, {k}, {max_items})").alias("_top"),
        F.count(F.col(col)).alias("_n"),
    )
    items = summary.select("_n", F.explode("_top").alias("_item"))
    return items.where(F.col("_item.count") >= F.lit(0.75 * min_share) * F.col("_n")).select(
        F.col("_item.item").alias(col), F.col("_item.count").cast("long").alias(out)
    )


def approx_top_procedures(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Procedure codes holding at least one percent of coded claim rows."""
    return approx_heavy_hitters(claims.select("procedure_code"), "procedure_code", min_share)
